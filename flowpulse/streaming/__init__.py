"""Structured Streaming jobs: continuous ingest and rollup upkeep."""
