"""Freshness checks for the raw store, overall and per city."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from skyledger.functions.expressions import (
    SqlExpr,
    as_column_map,
    first_matching_case,
    comma_separated,
    literal,
    aliased_columns,
)
from skyledger.functions.times import hours_between

# Warn after one missed daily run and error after two, each with a one-hour grace period.
WARN_AFTER_HOURS = 25
ERROR_AFTER_HOURS = 49


def freshness_status(age_hours: SqlExpr, if_unknown: str = "error") -> SqlExpr:
    conditions = {
        "pass": f"{age_hours} <= {WARN_AFTER_HOURS}",
        "warn": f"{age_hours} <= {ERROR_AFTER_HOURS}",
    }
    return first_matching_case(
        {**conditions, "error": f"{age_hours} IS NOT NULL"},
        otherwise=literal(if_unknown),
    )


def table_freshness(raw: DataFrame, check_times: Sequence[datetime]) -> DataFrame:
    """Return the age and status of the latest load at each UTC check time; an empty store has status 'error'."""
    return (
        raw.selectExpr("max(ingested_at) AS last_ingested_at")
        .selectExpr(
            f"explode(array({comma_separated(map(literal, check_times))})) AS checked_at",
            "last_ingested_at",
        )
        .withColumns(
            as_column_map(age_hours=hours_between("last_ingested_at", "checked_at"))
        )
        .withColumns(as_column_map(status=freshness_status("age_hours")))
    )


def freshness_by_city(
    raw: DataFrame, cities: DataFrame, check_time: datetime
) -> DataFrame:
    """Check freshness for each listed or stored city, since the table-level check can mask a stale city."""
    latest_loads = (
        raw.filter("city IS NOT NULL")
        .groupBy("city")
        .agg(*aliased_columns(last_ingested_at="max(ingested_at)"))
    )
    return (
        cities.selectExpr("city", "true AS is_listed")
        .join(latest_loads, "city", "full")
        .fillna({"is_listed": False})
        .withColumns(
            as_column_map(
                age_hours=hours_between("last_ingested_at", literal(check_time))
            )
        )
        .withColumns(
            as_column_map(
                status=freshness_status("age_hours", if_unknown="never_loaded")
            )
        )
    )
