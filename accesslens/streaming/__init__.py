"""Structured Streaming jobs: ingest, curation, metrics and anomaly scoring."""
