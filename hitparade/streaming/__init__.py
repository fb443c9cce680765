"""Structured Streaming jobs over chart lines and entries as they arrive."""
