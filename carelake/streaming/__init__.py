"""Structured Streaming jobs over extract files landing in a folder."""
