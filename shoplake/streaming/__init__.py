"""Incremental loading of newly landed files with Structured Streaming."""
