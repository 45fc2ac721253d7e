"""Structured Streaming jobs: Bronze ingest, delay windows, latest status and alerts."""
