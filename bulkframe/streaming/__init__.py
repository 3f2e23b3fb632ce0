"""Incremental loads and lookups using Structured Streaming."""
