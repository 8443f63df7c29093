"""Structured Streaming jobs that keep tables up to date and resume safely after a restart."""
