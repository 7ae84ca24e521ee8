"""Structured Streaming jobs that keep the catalog, the state table, candidates and alerts current."""
