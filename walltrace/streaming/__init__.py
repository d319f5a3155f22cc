"""Structured Streaming jobs: continuous ingest and live record counts."""
