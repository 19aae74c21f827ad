"""Streaming jobs that incrementally update stored tables as score files arrive."""
