"""Structured Streaming jobs that incrementally update tables as annotations and files arrive."""
