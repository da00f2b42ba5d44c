"""Structured Streaming versions of the ingest and running-total jobs."""
