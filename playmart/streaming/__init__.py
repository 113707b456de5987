"""Structured Streaming jobs that keep tables up to date, no matter how late an event arrives."""
