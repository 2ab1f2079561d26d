"""Structured Streaming jobs over landed CSV drop files."""
