"""Structured Streaming jobs over arriving raw event files."""
