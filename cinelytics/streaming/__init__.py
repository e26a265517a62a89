"""Structured Streaming jobs over landed rating files."""
