"""Structured Streaming jobs over the search-record topic."""
