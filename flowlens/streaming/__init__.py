"""Incremental processing of a log directory with Structured Streaming."""
