"""Structured Streaming jobs over the friendship change log."""
