"""Structured Streaming jobs that incrementally update stored tables as raw rows arrive."""
