"""Structured Streaming jobs over arriving captures and annotations."""
