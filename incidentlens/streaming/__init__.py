"""Structured Streaming jobs that keep incident tables current as records arrive."""
