"""Incremental ingest of landed lines with Structured Streaming."""
