"""Batch jobs that write to a store. Each is safe to rerun, even after a partial failure."""
