"""Structured Streaming jobs that incrementally update stored tables.

Rows can arrive weeks late and must still be processed, so watermarks are only used to bound Spark's state.
Late data is reconciled against stored tables, and each micro-batch reads only the parts it affects.
Each job takes a stream, a store and a `StreamConfig`, and returns the started query.
"""
