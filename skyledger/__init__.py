"""Skyledger: ingestion, marts, quality checks and analytics for hourly city weather, on Apache Spark."""

__version__ = "0.1.0"
