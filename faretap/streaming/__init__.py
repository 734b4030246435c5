"""Structured Streaming ingestion and continuously updated reports."""
