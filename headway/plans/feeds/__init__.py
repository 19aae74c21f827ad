"""Ingest uploads, corrections and program reports into stored tables."""
