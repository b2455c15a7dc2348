"""File ingestion: routing, decoding, logs and audits."""
