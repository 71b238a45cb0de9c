"""Structured Streaming jobs over landed feed files and customer edit requests."""
