"""Structured Streaming versions of the market jobs."""
