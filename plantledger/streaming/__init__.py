"""Incremental ledgers on Structured Streaming."""
