"""Structured Streaming jobs: topic sources, live boards, keyed state with TTL, and the trainer."""
