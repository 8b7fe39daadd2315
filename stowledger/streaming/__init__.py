"""Structured Streaming jobs that incrementally update tables as catalog rows arrive."""
