"""Structured Streaming feeds into the raw tables and the listing intake stream."""
