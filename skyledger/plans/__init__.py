"""Batch jobs that write to a warehouse: ingestion, mart builds, the daily run, backfills and repairs."""
