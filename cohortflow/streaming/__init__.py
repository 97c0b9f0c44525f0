"""Structured Streaming jobs that keep hourly series and first-event tables current."""
