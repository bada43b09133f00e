"""Structured Streaming jobs: incremental ingest, fraud scoring and live counters."""
