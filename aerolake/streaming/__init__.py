"""Structured Streaming jobs that keep lake tables current as records and files land."""
