"""Structured Streaming jobs: incremental ingest, live predictions, request scoring, API landing."""
