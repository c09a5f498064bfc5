"""Structured Streaming jobs over arriving raw batch files."""
