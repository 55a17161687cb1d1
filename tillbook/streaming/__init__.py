"""Structured Streaming queries that keep the store and its summary tables up to date."""
