"""Track jobs over each device's time-ordered positions: legs, trips, stops and encounters."""
