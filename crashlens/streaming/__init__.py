"""Structured Streaming versions of ingest and of the crash analyses."""
