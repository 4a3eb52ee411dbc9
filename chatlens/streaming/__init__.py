"""Structured Streaming jobs that update tables incrementally and can be restarted at any time."""
