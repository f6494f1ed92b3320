"""Structured Streaming jobs: block status upserts, live telemetry, continuous ingest."""
