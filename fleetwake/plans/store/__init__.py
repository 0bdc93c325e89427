"""Maintenance, audit, data quality and summary jobs for the stored table."""
