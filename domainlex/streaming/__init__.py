"""Structured Streaming jobs over landed review lines."""
