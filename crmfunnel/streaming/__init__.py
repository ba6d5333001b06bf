"""Structured Streaming and incremental jobs over arriving call and lead exports."""
