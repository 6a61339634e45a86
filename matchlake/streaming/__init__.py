"""Streaming ingestion and live aggregates over arriving event files."""
