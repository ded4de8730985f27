"""Structured Streaming versions of the counting, dedup, summary, store and ingest jobs."""
