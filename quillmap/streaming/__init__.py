"""Incremental ingest of landed feed entries with Structured Streaming."""
