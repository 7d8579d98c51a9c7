"""Structured Streaming jobs: transaction ingest, hourly volume, customer features, scoring."""
