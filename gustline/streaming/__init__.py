"""Structured Streaming jobs: ingest, monitors and live reports."""
