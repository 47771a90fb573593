"""Structured Streaming versions of the cleaning and summary jobs."""
