"""Publish, land, audit and analyse vehicle location events with Spark."""

__version__ = "0.1.0"
