"""Sample aggregation and loading into the store."""
