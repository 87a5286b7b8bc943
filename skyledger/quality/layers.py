"""Spot checks for manually verifying that data reached each layer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.combine import join_aggregates
from skyledger.operators.ranking import top_rows
from skyledger.schemas import DAY_KEY


def count_layers(audit: DataFrame, raw: DataFrame, daily: DataFrame) -> DataFrame:
    """Return row counts and time ranges per city (including null) across the audit, raw and daily layers."""
    audit_aggregates = {
        "audit_rows": "count(*)",
        "audit_first_at": "min(recorded_at)",
        "audit_last_at": "max(recorded_at)",
    }
    daily_aggregates = {
        "daily_rows": "count(*)",
        "daily_first_date": "min(record_date)",
        "daily_last_date": "max(record_date)",
    }
    return join_aggregates(
        ["city"],
        (audit, audit_aggregates),
        (raw, {"raw_rows": "count(*)"}),
        (daily, daily_aggregates),
    ).fillna(0)


def label_frequencies(staged: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` weather label counts in staging, ordered by city and descending frequency."""
    counts = staged.groupBy("city", "weather_description").agg(F.count("*").alias("n"))
    return top_rows(counts, ["city", F.desc("n"), "weather_description"], limit)


def latest_days(daily: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` daily rows, ordered by city and descending date."""
    preview = daily.select(
        *DAY_KEY, "avg_temp_c", "total_precipitation_mm", "dominant_weather"
    )
    return top_rows(preview, ["city", F.desc("record_date"), "country"], limit)
