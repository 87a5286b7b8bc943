"""Rainfall analytics across day boundaries: wet and dry spells, rain events and peak accumulations."""

from collections.abc import Sequence
from functools import partial
from itertools import product

from pyspark.sql import DataFrame

from skyledger.functions.exact import SCALE, exact_sum, to_thousandths
from skyledger.functions.expressions import (
    SqlExpr,
    as_column_map,
    first_matching_case,
    comma_separated,
    aliased_columns,
    unpivot_variants,
    struct,
    window_spec,
)
from skyledger.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    truncate_to_second,
)
from skyledger.marts.daily import IS_RAINY_DAY
from skyledger.marts.extreme import HEAVY_RAIN_MM
from skyledger.operators.combine import union_all
from skyledger.operators.series import (
    BLOCK_DAYS,
    block_window,
    date_runs,
    split_blocks_by_hour_offset,
    in_time_blocks,
    number_sessions,
    range_frame,
)
from skyledger.schemas import DAY_KEY, HOUR_KEY, LOCATION_KEY

ACCUMULATION_HOURS = (1, 3, 6, 24, 72)

_SUM_COLUMNS = ("rain", "readings")
_CUMULATIVE_WINDOW = block_window(range_frame(None, 0))


def compute_spell_statistics(daily: DataFrame) -> DataFrame:
    """Compute the count and duration of wet and dry spells per city. Missing rainfall ends a spell."""
    spell_columns = aliased_columns(
        kind=first_matching_case({"wet": IS_RAINY_DAY, "dry": f"NOT {IS_RAINY_DAY}"}),
        is_last_day=f"record_date = max(record_date) OVER {window_spec(LOCATION_KEY)}",
    )
    classified_days = daily.select(*DAY_KEY, *spell_columns).filter("kind IS NOT NULL")
    aggregations = aliased_columns(
        spell_count="count(*)",
        mean_days="avg(day_count)",
        longest_days="max(day_count)",
        longest_start_date="min_by(start_date, struct(-day_count, start_date))",
        current_days="max(if(is_running, day_count, 0))",
    )
    return (
        date_runs(
            classified_days, (*LOCATION_KEY, "kind"), is_running="bool_or(is_last_day)"
        )
        .groupBy(*LOCATION_KEY, "kind")
        .agg(*aggregations)
    )


def group_rain_events(staged: DataFrame, max_dry_hours: int = 6) -> DataFrame:
    """Sessionize wet readings at most ``max_dry_hours`` apart into events, so storms are not split at midnight."""
    # The minimum struct is the wettest reading, with ties broken by earliest timestamp.
    peak = struct(
        merit="-precipitation_mm", peak_mm="precipitation_mm", peak_at="recorded_at"
    )
    bucket_aggregations = aliased_columns(
        first_at="min(recorded_at)",
        last_at="max(recorded_at)",
        wet_readings="count(*)",
        total_mm=exact_sum("precipitation_mm"),
        peak=f"min({peak})",
    )
    event_aggregations = aliased_columns(
        started_at="min(first_at)",
        ended_at="max(last_at)",
        wet_readings="sum(wet_readings)",
        total_mm=exact_sum("total_mm"),
        peak_mm="min(peak).peak_mm",
        peak_at="min(peak).peak_at",
        is_heavy=f"{exact_sum('total_mm')} > {HEAVY_RAIN_MM}",
    )
    wet_readings = staged.filter("precipitation_mm > 0")
    buckets = wet_readings.groupBy(
        "city",
        "record_date",
        *aliased_columns(part_of_day=f"record_hour div {max_dry_hours}"),
    ).agg(*bucket_aggregations)
    return (
        number_sessions(buckets, ["city"], max_dry_hours)
        .groupBy("city", "session")
        .agg(*event_aggregations)
        .drop("session")
    )


def peak_accumulations(
    staged: DataFrame,
    window_hours: Sequence[int] = ACCUMULATION_HOURS,
    block_days: int = BLOCK_DAYS,
) -> DataFrame:
    """Return each city's peak rolling rainfall for each window length, over windows ending at one of its readings.

    Window partitions do not grow with the number of readings a city has per hour.
    Rolling totals are first computed on per-second aggregates. These are inexact only in the two seconds where a
    reading's window starts and ends, which share a sub-partition (the same offset within the hour). Each second's
    negated total is unioned with its readings, so the rolling sum in that sub-partition is the exact correction.
    """
    readings = _select_rain_readings(staged)
    total_columns = [
        f"{column}_{hours}" for column, hours in product(_SUM_COLUMNS, window_hours)
    ]
    assign_blocks = partial(
        in_time_blocks, hours_back=max(window_hours), block_days=block_days
    )
    per_second_totals = readings.groupBy(
        "city", *aliased_columns(recorded_at=truncate_to_second("recorded_at"))
    ).agg(*aliased_columns(rain="sum(rain)", readings="sum(readings)"))
    negated_totals = (
        _with_rolling_totals(assign_blocks(per_second_totals), window_hours)
        .filter("is_own")
        .select(
            *HOUR_KEY,
            *aliased_columns(
                rain="-rain",
                readings="-readings",
                rough=f"struct({comma_separated(total_columns)})",
            ),
        )
    )
    subpartitions = split_blocks_by_hour_offset(
        assign_blocks(union_all([readings, negated_totals])),
        lane_micros=MICROS_PER_SECOND,
    )
    rolling_totals = (
        _with_rolling_totals(
            subpartitions,
            window_hours,
            rough=f"last(rough) IGNORE NULLS OVER {_CUMULATIVE_WINDOW}",
        )
        .filter("is_own AND readings > 0")
        .withColumns(
            as_column_map(**{name: f"rough.{name} + {name}" for name in total_columns})
        )
    )
    return _find_wettest_windows(rolling_totals, window_hours)


def _select_rain_readings(staged: DataFrame) -> DataFrame:
    readings = staged.filter("precipitation_mm IS NOT NULL")
    return readings.select(
        *HOUR_KEY,
        *aliased_columns(rain=to_thousandths("precipitation_mm"), readings="1L"),
    )


def _with_rolling_totals(
    blocks: DataFrame, window_hours: Sequence[int], **extra_exprs: SqlExpr
) -> DataFrame:
    """Add rolling rainfall totals and reading counts for each window length, such as ``rain_24``.

    Each is the difference of two cumulative sums, so its cost does not grow with the window length.
    ``extra_exprs`` are evaluated in the same pass as the cumulative sums.
    """
    cumulative_exprs, rolling_exprs = {}, {}
    for column, hours in product(_SUM_COLUMNS, (0, *window_hours)):
        cumulative_window = block_window(range_frame(None, -hours * MICROS_PER_HOUR))
        cumulative_exprs[f"{column}_until_{hours}"] = (
            f"coalesce(sum({column}) OVER {cumulative_window}, 0)"
        )
        rolling_exprs[f"{column}_{hours}"] = (
            f"{column}_until_0 - {column}_until_{hours}"
        )
    return blocks.withColumns(
        as_column_map(**cumulative_exprs, **extra_exprs)
    ).withColumns(as_column_map(**rolling_exprs))


def _find_wettest_windows(
    rolling_totals: DataFrame, window_hours: Sequence[int]
) -> DataFrame:
    # The minimum struct is the wettest window, with ties broken by earliest end time.
    ranking_structs = {
        f"span_{hours}": struct(
            merit=f"-rain_{hours}", ended_at="recorded_at", readings=f"readings_{hours}"
        )
        for hours in window_hours
    }
    return (
        rolling_totals.groupBy("city")
        .agg(
            *aliased_columns(
                **{name: f"min({expr})" for name, expr in ranking_structs.items()}
            )
        )
        .selectExpr(
            "city",
            unpivot_variants(
                "window_hours",
                {hours: {"peak": f"span_{hours}"} for hours in window_hours},
            ),
        )
        .selectExpr(
            "city",
            "window_hours",
            f"-peak.merit / {SCALE} AS peak_mm",
            "peak.ended_at",
            "peak.readings",
        )
    )
