"""Composite jobs: the daily full refresh and incremental day rebuilds."""
