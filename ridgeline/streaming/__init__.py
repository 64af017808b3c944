"""Structured Streaming jobs over landed quote log files."""
