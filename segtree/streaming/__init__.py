"""Structured Streaming jobs over arriving admission loads and matrix lines."""
