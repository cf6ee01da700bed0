"""Structured Streaming versions of the rating, co-view, loading and scoring jobs."""
