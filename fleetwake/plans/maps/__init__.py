"""Spatial analytics: map tiles, geofence zones, hotspot regions and travel times."""
