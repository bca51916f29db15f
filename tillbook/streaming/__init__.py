"""Structured Streaming jobs that incrementally update tables as bill files arrive."""
