"""Structured Streaming versions of the Silver and monthly cost jobs."""
