"""Structured Streaming jobs: counters kept current from streams, and continuous ingest."""
