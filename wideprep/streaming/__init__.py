"""Structured Streaming versions of the profile, scoring and ingest jobs."""
