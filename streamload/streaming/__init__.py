"""Structured Streaming jobs: the users load, windowed counts, sessions and redelivery dedupe."""
