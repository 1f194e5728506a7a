"""Structured Streaming jobs: the fill feed and landing claim files."""
