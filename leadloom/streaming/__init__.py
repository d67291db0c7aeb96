"""Incremental Structured Streaming jobs for continuously arriving data."""
