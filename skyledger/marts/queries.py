"""Queries that build the staging view and the marts from the tables in a data directory.

Marts are written to a new scratch warehouse and read back; the data directory is never modified.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.marts.daily import (
    DAILY,
    daily_from_raw,
    read_daily,
    summarise_days_as_of,
)
from skyledger.marts.extreme import EXTREME, find_extreme_days
from skyledger.marts.profile import PROFILE, profile_cities
from skyledger.marts.staging import publish_staging, stage_window
from skyledger.marts.weekly import WEEKLY, trend_weeks
from skyledger.sources.inputs import read_raw
from skyledger.sources.tables import Warehouse

WINDOW_END = date(2025, 2, 15)
AS_OF_TIMESTAMPS = (datetime(2025, 2, 1), datetime(2025, 2, 15), datetime(2025, 2, 28))


def staged_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging view, on which all marts are built.

    Return the latest version per city and hour, cleaned and rounded to three decimals, with date parts and a label.
    """
    return publish_staging(read_raw(spark, data_dir))


def rolling_window_extract(
    spark: SparkSession,
    data_dir: str,
    end_date: date = WINDOW_END,
    start_date: date | None = None,
) -> DataFrame:
    """Return staged readings for a date range, by default the 31 days ending on ``end_date``.

    Use it to query recent data without processing the full history. Late-arriving versions are still included.
    """
    return stage_window(read_raw(spark, data_dir), end_date, start_date)


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily mart, which aggregates hourly readings to one row per city, country and date.

    It contains means, extremes, total precipitation, the most frequent weather and the heat index.
    """
    return Warehouse.in_scratch(spark).publish(
        DAILY, daily_from_raw(read_raw(spark, data_dir), bulk=True)
    )


def daily_summary_as_of(
    spark: SparkSession, data_dir: str, moments: Sequence[datetime] = AS_OF_TIMESTAMPS
) -> DataFrame:
    """Return point-in-time snapshots of the daily mart.

    One row per as-of timestamp, city, country and date. Use it to reproduce past reports or to build model inputs
    without leakage from later corrections.
    """
    return summarise_days_as_of(read_raw(spark, data_dir), moments)


def city_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the profile mart, the baseline for evaluating a city's daily weather.

    One row per city and country with its all-time means, extremes and percentage of rainy days.
    """
    return Warehouse.in_scratch(spark).publish(
        PROFILE, profile_cities(read_daily(spark, data_dir))
    )


def extreme_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the extreme-day mart, the source of severe-weather alerts.

    It contains the daily rows with at least one flag set, scored by the number of flags.
    """
    return Warehouse.in_scratch(spark).publish(
        EXTREME, find_extreme_days(read_daily(spark, data_dir))
    )


def weekly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the weekly mart, which tracks each city's weather trends.

    One row per city, country and ISO week, with deltas from the city's previous row and a rolling mean over its last
    four rows.
    """
    return Warehouse.in_scratch(spark).publish(
        WEEKLY, trend_weeks(read_daily(spark, data_dir))
    )
