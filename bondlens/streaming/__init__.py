"""Structured Streaming jobs over landing folders of the capture tables."""
