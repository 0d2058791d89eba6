"""Structured Streaming jobs: running totals, snapshot publication, feed ingestion."""
