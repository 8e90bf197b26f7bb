"""Incremental ingest of the gridded sources with Structured Streaming."""
