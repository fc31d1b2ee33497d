"""Record ingestion: identity keys, deduplication, failure isolation and run statistics."""
