"""Structured Streaming jobs. All retain late data and process replayed batches idempotently."""
