"""Structured Streaming jobs that keep results current as extracts arrive."""
