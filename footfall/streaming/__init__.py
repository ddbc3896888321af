"""Structured Streaming jobs: topic ingest, user actions, live sessions and keyed change streams."""
