"""Structured Streaming jobs: feed ingest, per-symbol series and minute bars."""
