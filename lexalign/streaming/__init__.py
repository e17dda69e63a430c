"""Structured Streaming jobs over the report change feed."""
