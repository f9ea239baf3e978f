"""Structured Streaming jobs that incrementally update the quad store, counters and search index."""
