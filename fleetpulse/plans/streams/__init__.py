"""Streaming queries that read tables until all available data is processed."""
