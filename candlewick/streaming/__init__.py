"""Structured Streaming jobs: lake archives, stateful candles and running boards."""
