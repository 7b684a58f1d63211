"""Structured Streaming jobs over the rating feed and arriving dump files."""
