"""Structured Streaming jobs: feed ingest, stateful live views and keyed upserts."""
