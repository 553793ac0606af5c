"""Structured Streaming versions of the event ingest and of two aggregates."""
