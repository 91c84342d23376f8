"""Structured Streaming jobs over raw rows as they land."""
