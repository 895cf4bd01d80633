"""Structured Streaming jobs over arriving sale insert lines."""
