"""Structured Streaming jobs over arriving query-result documents."""
