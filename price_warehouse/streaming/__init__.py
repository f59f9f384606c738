"""Structured Streaming jobs over landed pages: the strict ingest and the quarantine of bad records."""
