"""Incremental maintenance: keyed tables with idempotent merges and Structured Streaming jobs."""
