"""Hourly completeness and gap detection per city.

Each day's hours are aggregated into a 24-bit mask. This deduplicates readings within an hour without a
distinct count and leaves one small row per city and day to shuffle.
"""

from datetime import date

from pyspark.sql import DataFrame

from skyledger.functions.expressions import (
    SqlExpr,
    as_column_map,
    literal,
    aliased_columns,
    struct,
    window_spec,
)
from skyledger.functions.times import (
    add_hours,
    truncate_to_hour,
    fetch_window_start,
    whole_hours_between,
    year_month,
)
from skyledger.operators.versions import HAS_HOUR_KEY

_FULL_DAY_MASK = 2**24 - 1

# Maps each output count to the column that must be non-null for an hour to be counted.
_HOUR_COUNTS = {
    "present_hours": "recorded_at",
    "temperature_hours": "temperature_c",
    "humidity_hours": "humidity_pct",
    "precipitation_hours": "precipitation_mm",
    "wind_hours": "wind_speed_kmh",
    "code_hours": "weather_code",
}


def monthly_completeness(staged: DataFrame) -> DataFrame:
    """Count expected and present hours per city and month, from the city's first reading to its last."""
    hours_per_day = {
        name: f"bit_count({_non_null_hours_mask(column)})"
        for name, column in _HOUR_COUNTS.items()
    }
    hours_per_month = {name: f"sum({name})" for name in _HOUR_COUNTS}
    monthly_counts = (
        staged.groupBy("city", "record_date")
        .agg(
            *aliased_columns(
                first_at="min(recorded_at)", last_at="max(recorded_at)", **hours_per_day
            )
        )
        .groupBy("city", *aliased_columns(stored_month="trunc(record_date, 'month')"))
        .agg(
            *aliased_columns(
                first_at="min(first_at)", last_at="max(last_at)", **hours_per_month
            )
        )
    )

    # Fill gaps by exploding each month with readings into itself and the empty months that follow it.
    city_window = window_spec(["city"])
    next_stored_month = (
        f"lead(stored_month) OVER {window_spec(['city'], 'stored_month')}"
    )
    span_columns = as_column_map(
        span_start=truncate_to_hour(f"min(first_at) OVER {city_window}"),
        span_end=add_hours(truncate_to_hour(f"max(last_at) OVER {city_window}"), 1),
        empty_months=f"coalesce(int(months_between({next_stored_month}, stored_month)) - 1, 0)",
    )
    month = "CAST(add_months(stored_month, months_on) AS TIMESTAMP_NTZ)"
    expected = whole_hours_between(
        f"greatest({month}, span_start)",
        f"least({month} + INTERVAL '1' MONTH, span_end)",
    )
    counts = {name: f"if(months_on = 0, {name}, 0)" for name in _HOUR_COUNTS}
    return (
        monthly_counts.withColumns(span_columns)
        .selectExpr("*", "explode(sequence(0, empty_months)) AS months_on")
        .select(
            "city",
            *aliased_columns(
                record_yyyymm=year_month(month), expected_hours=expected, **counts
            ),
        )
        .selectExpr("*", "100 * present_hours / expected_hours AS coverage_pct")
    )


def find_gaps(readings: DataFrame, next_run: date) -> DataFrame:
    """Find ranges of missing hours between readings and flag those that start before the next fetch window.

    An hour is present if any version of it exists, so ``readings`` can be the raw store without deduplication.
    """
    daily_masks = (
        readings.filter(HAS_HOUR_KEY)
        .groupBy("city", *aliased_columns(record_date="date(recorded_at)"))
        .agg(*aliased_columns(mask=_non_null_hours_mask("recorded_at")))
    )

    def build_hour_range(first: SqlExpr | int, last: SqlExpr | int) -> SqlExpr:
        return struct(
            first_hour=add_hours("record_date", first),
            last_hour=add_hours("record_date", last),
        )

    single_hours = f"transform(filter(sequence(0, 23), h -> getbit(mask, h) = 1), h -> {build_hour_range('h', 'h')})"
    gap_columns = aliased_columns(
        gap_end=add_hours("first_hour", -1),
        missing_hours=whole_hours_between("gap_start", "first_hour"),
        needs_backfill=f"date(gap_start) < {literal(fetch_window_start(next_run))}",
    )
    return (
        daily_masks.selectExpr(
            "city",
            f"inline(if(mask = {_FULL_DAY_MASK}, array({build_hour_range(0, 23)}), {single_hours}))",
        )
        .withColumns(
            as_column_map(
                gap_start=add_hours(
                    f"lag(last_hour) OVER {window_spec(['city'], 'first_hour')}", 1
                )
            )
        )
        .filter("gap_start < first_hour")
        .select("city", "gap_start", *gap_columns)
    )


def _non_null_hours_mask(column: str) -> SqlExpr:
    """Build an aggregate expression for the bitmask of hours of the day in which ``column`` is non-null."""
    return f"bit_or(shiftleft(int({column} IS NOT NULL), hour(recorded_at)))"
