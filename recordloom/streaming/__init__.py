"""Structured Streaming jobs that incrementally update tables without dropping late data."""
