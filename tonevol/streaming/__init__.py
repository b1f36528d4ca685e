"""Structured Streaming jobs that incrementally update tables as new feed files arrive."""
