"""Structured Streaming jobs over the calls table read as a stream."""
