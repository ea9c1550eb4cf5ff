"""Structured Streaming jobs that incrementally update tables from new matches and weather readings."""
