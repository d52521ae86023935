"""Structured Streaming jobs that incrementally update tables as edges and trials arrive."""
