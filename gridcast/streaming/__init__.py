"""Incremental ingestion and readiness on Structured Streaming."""
