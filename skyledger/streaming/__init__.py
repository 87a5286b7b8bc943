"""Structured Streaming jobs that keep a warehouse up to date as responses and live messages arrive."""
