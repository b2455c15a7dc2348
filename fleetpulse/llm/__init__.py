"""Text corpus preparation for language model training: filtering, deduplication, tokenisation, packing and storage."""
