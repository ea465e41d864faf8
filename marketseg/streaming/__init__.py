"""Structured Streaming versions of the offer jobs."""
