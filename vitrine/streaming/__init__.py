"""Structured Streaming jobs that keep deduplicated tables and their aggregates current as feed rows arrive."""
