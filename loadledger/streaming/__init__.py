"""Structured Streaming jobs that update the store as files arrive."""
