"""Structured Streaming versions of the assignment and recommendation jobs."""
