"""Structured Streaming jobs: landing feeds, de-duplication, windows and upserts."""
