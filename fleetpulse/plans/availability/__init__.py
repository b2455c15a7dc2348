"""Device availability: the percentage of time each device reported data."""
