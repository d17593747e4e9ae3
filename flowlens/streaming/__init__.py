"""Structured Streaming versions of the deduplication, totals and audit jobs."""
