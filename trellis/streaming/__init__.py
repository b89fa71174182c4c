"""Structured Streaming versions of the ingest and maintenance jobs."""
