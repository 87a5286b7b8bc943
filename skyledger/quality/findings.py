"""Identify rows, weather codes and city names with data quality issues."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from skyledger.functions.conditions import UNKNOWN
from skyledger.functions.exact import exact_difference
from skyledger.functions.expressions import (
    SqlExpr,
    any_of,
    as_column_map,
    comma_separated,
    literal,
    aliased_columns,
    unpivot_variants,
    value_if,
    struct,
    sum_of,
    window_spec,
)
from skyledger.functions.names import normalise_name
from skyledger.functions.times import MICROS_PER_HOUR, year_month
from skyledger.marts.daily import DAILY
from skyledger.marts.extreme import FLAG_THRESHOLDS, score_days
from skyledger.marts.profile import PROFILE
from skyledger.marts.weekly import WEEKLY
from skyledger.operators.combine import union_all
from skyledger.operators.series import (
    BLOCK_DAYS,
    block_window,
    first_and_last_of_hours,
    split_blocks_by_hour_offset,
    in_time_blocks,
    range_frame,
)
from skyledger.schemas import DAY_KEY, HOUR_KEY, METRICS, LOCATION_KEY
from skyledger.session import materialize

# The minimum and maximum physically plausible values of each metric.
PLAUSIBLE_RANGES = {
    "temperature_c": (-90, 60),
    "humidity_pct": (0, 100),
    "precipitation_mm": (0, 400),
    "wind_speed_kmh": (0, 400),
}
SPIKE_DEGREES = 10
STUCK_HOURS = 12

# Failure conditions, keyed by (metric, check name).
_IS_SPIKE = f"above_last * above_next > 0 AND least(abs(above_last), abs(above_next)) > {SPIKE_DEGREES}"
_VALUE_CHECKS = {
    **{
        (name, "range"): f"{name} NOT BETWEEN {low} AND {high}"
        for name, (low, high) in PLAUSIBLE_RANGES.items()
    },
    ("temperature_c", "spike"): _IS_SPIKE,
}
_RUN_CHECKS = {("temperature_c", "stuck"): f"run_hours >= {STUCK_HOURS}"}


def failing_keys(daily: DataFrame, weekly: DataFrame, profile: DataFrame) -> DataFrame:
    """Find the cities and periods that fail the not-null or unique tests, which even correctly built marts can fail.

    Temperatures are null when a city reported none, and keys are duplicated when a city changed country.
    """
    periods = union_all(
        df.select(
            "city",
            *aliased_columns(
                model=literal(mart.name), period_start=period, temp=temperature
            ),
        )
        for df, mart, period, temperature in [
            (daily, DAILY, "record_date", "avg_temp_c"),
            (weekly, WEEKLY, "week_start_date", "avg_temp_c"),
            (profile, PROFILE, "first_record_date", "overall_avg_temp_c"),
        ]
    )
    duplicate_count = value_if(
        f"total > 1 AND model != {literal(PROFILE.name)}", "total"
    )
    tests = unpivot_variants(
        "test",
        {
            "not_null": {"failing_rows": "total - filled"},
            "unique": {"failing_rows": duplicate_count},
        },
    )
    return (
        periods.groupBy("model", "city", "period_start")
        .agg(*aliased_columns(total="count(*)", filled="count(temp)"))
        .selectExpr("*", tests)
        .filter("failing_rows > 0")
        .select("model", "test", "city", "period_start", "failing_rows")
    )


def find_missed_extreme_days(daily: DataFrame) -> DataFrame:
    """Find days that breach a threshold but are missing from the extreme-day mart because another value is null.

    ``least_score`` counts the flags that are true; ``unknown_flags`` lists those that are null.
    """
    flag_summary = aliased_columns(
        least_score=sum_of(f"int({flag} IS TRUE)" for flag in FLAG_THRESHOLDS),
        set_flags=f"concat_ws(',', {comma_separated(value_if(flag, literal(flag)) for flag in FLAG_THRESHOLDS)})",
        unknown_flags=f"concat_ws(',', {comma_separated(value_if(f'{flag} IS NULL', literal(flag)) for flag in FLAG_THRESHOLDS)})",
    )
    return (
        score_days(daily)
        .filter(f"severity_score IS NULL AND {any_of(FLAG_THRESHOLDS)}")
        .select(*DAY_KEY, *flag_summary)
    )


def unknown_codes(staged: DataFrame) -> DataFrame:
    """Summarise by month the unmapped codes that default to 'Unknown', a label the accepted-values test allows."""
    is_unknown = f"weather_description = {literal(UNKNOWN)}"
    # Readings with a known code form one group per month, used only to compute the monthly total.
    group_keys = aliased_columns(
        record_yyyymm=year_month("record_date"),
        is_unknown=is_unknown,
        weather_code=value_if(is_unknown, "weather_code"),
    )
    aggregates = aliased_columns(
        readings="count(*)",
        city_count=f"count(DISTINCT {value_if(is_unknown, 'city')})",
        first_recorded_at="min(recorded_at)",
    )
    return (
        staged.groupBy(*group_keys)
        .agg(*aggregates)
        .selectExpr(
            "*",
            f"100 * readings / sum(readings) OVER {window_spec(['record_yyyymm'])} AS share_pct",
        )
        .filter("is_unknown")
        .select(
            "record_yyyymm",
            "weather_code",
            "readings",
            "city_count",
            "share_pct",
            "first_recorded_at",
        )
    )


def suspect_values(staged: DataFrame, block_days: int = BLOCK_DAYS) -> DataFrame:
    """Return one row per reading, metric and failed check ('range', or 'spike' or 'stuck' for temperature).

    Window sizes stay bounded regardless of how many readings a city has per hour.
    The spike check compares readings exactly an hour apart, so it partitions by offset within the hour. Stuck runs
    are consecutive readings, so the first and last reading of each hour are enough to extend or break a run.
    """
    readings = staged.select(*HOUR_KEY, *METRICS)
    offset_blocks = split_blocks_by_hour_offset(
        _padded_blocks(readings, block_days), lane_micros=1
    )
    boundary_readings = _padded_blocks(first_and_last_of_hours(readings), block_days)
    stuck = _failed_checks(_with_run_hours(boundary_readings), _RUN_CHECKS)
    return _failed_checks(
        _with_temperature_deltas(offset_blocks), _VALUE_CHECKS
    ).unionByName(stuck)


def identity_conflicts(raw: DataFrame) -> DataFrame:
    """List the stored identities (spelling, country and coordinates) of each city that has more than one.

    Names are matched after trimming spaces and normalising Unicode form and case.
    """
    identity_columns = (*LOCATION_KEY, "latitude", "longitude")
    usage_stats = {
        "row_count": "count(*)",
        "first_ingested_at": "min(ingested_at)",
        "last_ingested_at": "max(ingested_at)",
    }
    aggregated = (
        raw.filter("city IS NOT NULL")
        .groupBy(*identity_columns)
        .agg(*aliased_columns(**usage_stats))
    )
    identities = materialize(
        aggregated.selectExpr("*", f"{normalise_name('city')} AS name_key"),
        "identities",
    )
    # Count with a groupBy and join instead of a window: coordinate drift can give a city any number of identities.
    counts = (
        identities.groupBy("name_key")
        .agg(*aliased_columns(identity_count="count(*)"))
        .filter("identity_count > 1")
    )
    conflicts = identities.join(materialize(counts, "identity-counts"), "name_key")
    return conflicts.select(
        "name_key", *identity_columns, "identity_count", *usage_stats
    )


def _padded_blocks(readings: DataFrame, block_days: int) -> DataFrame:
    # Pad enough that a run truncated at the edge of the padding still reaches STUCK_HOURS.
    return in_time_blocks(readings, STUCK_HOURS - 1, STUCK_HOURS - 1, block_days)


def _with_temperature_deltas(blocks: DataFrame) -> DataFrame:
    """Add each reading's temperature difference from the readings exactly one hour before and after it."""

    def delta_at_offset(hours: int) -> SqlExpr:
        offset_window = block_window(
            range_frame(hours * MICROS_PER_HOUR, hours * MICROS_PER_HOUR)
        )
        return exact_difference(
            "temperature_c", f"max(temperature_c) OVER {offset_window}"
        )

    return blocks.withColumns(
        as_column_map(above_last=delta_at_offset(-1), above_next=delta_at_offset(1))
    )


def _with_run_hours(blocks: DataFrame) -> DataFrame:
    """Add the length of each reading's run of consecutive hours with the same temperature."""
    ordered_window = block_window()
    continues_run = (
        f"temperature_c = lag(temperature_c) OVER {ordered_window} "
        f"AND instant = lag(instant) OVER {ordered_window} + {MICROS_PER_HOUR}"
    )
    return (
        blocks.withColumns(as_column_map(repeats=continues_run))
        .withColumns(
            as_column_map(run=f"count_if(repeats IS NOT TRUE) OVER {ordered_window}")
        )
        .withColumns(
            as_column_map(
                run_hours=f"count(*) OVER {window_spec(['city', 'block', 'run'])}"
            )
        )
    )


def _failed_checks(
    blocks: DataFrame, checks: Mapping[tuple[str, str], SqlExpr]
) -> DataFrame:
    check_results = comma_separated(
        struct(
            metric=literal(metric),
            check_name=literal(check),
            metric_value=metric,
            failed=condition,
        )
        for (metric, check), condition in checks.items()
    )
    failing_readings = blocks.filter(f"is_own AND {any_of(checks.values())}")
    return (
        failing_readings.selectExpr(*HOUR_KEY, f"inline(array({check_results}))")
        .filter("failed")
        .drop("failed")
    )
