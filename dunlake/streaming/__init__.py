"""Structured Streaming jobs that incrementally update tables as snapshot files arrive."""
