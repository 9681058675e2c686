"""Structured Streaming jobs: incremental write-back of priced lines."""
