"""Data sources and sinks: input tables, raw file folders and the table store."""
