"""Structured Streaming jobs: ingest from the topic and landed files, and scoring."""
