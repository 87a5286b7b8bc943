"""Revision tracking across overlapping loads: value history per hour and change counts per load date."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.exact import round_float
from skyledger.functions.expressions import struct
from skyledger.functions.times import FETCH_WINDOW_DAYS
from skyledger.operators import history
from skyledger.operators.combine import anti_join, join_aggregates, union_all, semi_join
from skyledger.operators.days import CITY_DAY
from skyledger.operators.versions import HAS_HOUR_KEY, latest_versions
from skyledger.schemas import HOUR_KEY, METRICS

# Skew threshold: a city-day with more rows than this is too large for a single task.
CROWDED_DAY_ROWS = 1_000_000


def value_history(raw: DataFrame) -> DataFrame:
    """Return one row per city, hour and validity period during which the values were unchanged."""
    periods = _apply_history_operator(raw, history.validity_periods)
    return periods.selectExpr(
        *HOUR_KEY, "revision", "valid_from", "valid_to", "load_count", "measured.*"
    )


def changes_by_load_date(raw: DataFrame) -> DataFrame:
    """Count the new, revised, unchanged, surplus, unusable and late rows for each load date.

    A version is late if its record date was already outside the fetch window when it was ingested.
    """
    versions = _apply_history_operator(raw, history.with_previous)
    load_date = "date(ingested_at) AS load_date"
    row_aggs = {
        "total_rows": "count(*)",
        "unusable_rows": f"count_if(NOT {HAS_HOUR_KEY})",
    }
    version_aggs = {
        "first_versions": "count_if(previous IS NULL)",
        "unchanged_versions": "count_if(measured = previous)",
        "revised_versions": "count_if(measured != previous)",
        "late_versions": f"count_if(datediff(date(ingested_at), date(recorded_at)) > {FETCH_WINDOW_DAYS})",
    }
    counts = join_aggregates(
        ["load_date"],
        (raw.selectExpr("*", load_date), row_aggs),
        (versions.selectExpr("*", load_date), version_aggs),
    )
    surplus = "total_rows - unusable_rows - first_versions - unchanged_versions - revised_versions AS surplus_rows"
    return counts.fillna(0).selectExpr("load_date", *row_aggs, surplus, *version_aggs)


def _apply_history_operator(
    raw: DataFrame, operator: Callable[..., DataFrame]
) -> DataFrame:
    """Apply a :mod:`history` operator to every hour, using a single shuffle for all but the skewed days."""
    df = raw.filter(HAS_HOUR_KEY).selectExpr("*", "date(recorded_at) AS record_date")
    skewed_days = F.broadcast(
        df.groupBy(*CITY_DAY)
        .count()
        .filter(f"count > {CROWDED_DAY_ROWS}")
        .drop("count")
    )
    subsets = {
        False: anti_join(df, skewed_days).repartition(*CITY_DAY),
        True: semi_join(df, skewed_days),
    }
    return union_all(
        operator(
            _deduplicate_per_load(subset), (*HOUR_KEY, "record_date"), crowded=is_skewed
        )
        for is_skewed, subset in subsets.items()
    )


def _deduplicate_per_load(raw: DataFrame) -> DataFrame:
    measured = struct(
        **{metric: round_float(metric, 3) for metric in METRICS},
        weather_code="weather_code",
    )
    versions = latest_versions(raw, per=["record_date", "ingested_at"], by_day=False)
    return versions.selectExpr(
        *HOUR_KEY, "record_date", "ingested_at", f"{measured} AS measured"
    )
