"""Structured Streaming jobs that keep per-movie tables current as rows arrive."""
