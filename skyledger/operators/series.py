"""Time series operators that avoid putting a city's entire hourly history in one window partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skyledger.functions.expressions import (
    SqlExpr,
    as_column_map,
    comma_separated,
    aliased_columns,
    window_spec,
)
from skyledger.functions.times import (
    MICROS_PER_HOUR,
    truncate_to_hour,
    epoch_micros,
    micros_between,
)
from skyledger.schemas import HOUR_KEY

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

# Long enough to keep padding overhead low, and short enough to fit in one task even at one row per second.
BLOCK_DAYS = 28


def in_time_blocks(
    readings: DataFrame,
    hours_back: int = 0,
    hours_ahead: int = 0,
    block_days: int = BLOCK_DAYS,
) -> DataFrame:
    """Split each city's readings into time blocks, padded with the lookback and lookahead rows a window needs.

    Adds ``instant`` (epoch microseconds), ``block`` and ``is_own``, which is false for padding rows. Compute over
    :func:`block_window`, then filter on ``is_own``, which is true in exactly one block per reading.
    """

    def block_id_expr(offset_hours: int) -> SqlExpr:
        return f"(instant + {offset_hours * MICROS_PER_HOUR}) div {block_days * 24 * MICROS_PER_HOUR}"

    return (
        readings.withColumns(as_column_map(instant=epoch_micros("recorded_at")))
        .withColumns(
            as_column_map(
                block=f"explode(sequence({block_id_expr(-hours_ahead)}, {block_id_expr(hours_back)}))"
            )
        )
        .withColumns(as_column_map(is_own=f"block = {block_id_expr(0)}"))
    )


def split_blocks_by_hour_offset(blocks: DataFrame, lane_micros: int) -> DataFrame:
    """Subdivide the blocks from :func:`in_time_blocks` by offset within the hour, into buckets ``lane_micros`` wide.

    Readings a whole number of hours apart share a bucket, and bucket size stays bounded at any sampling rate.
    """
    bucket = f"pmod(instant, {MICROS_PER_HOUR}) div {lane_micros}"
    return blocks.withColumns(
        as_column_map(block=f"block * {MICROS_PER_HOUR} + {bucket}")
    )


def first_and_last_of_hours(readings: DataFrame) -> DataFrame:
    """Return the first and last reading per city and clock hour, or a single row if they are identical."""
    value_columns = [column for column in readings.columns if column not in HOUR_KEY]
    reading_struct = f"struct(recorded_at, {comma_separated(value_columns)})"
    return (
        readings.groupBy("city", *aliased_columns(hour=truncate_to_hour("recorded_at")))
        .agg(
            *aliased_columns(
                ends=f"array_distinct(array(min({reading_struct}), max({reading_struct})))"
            )
        )
        .selectExpr("city", "inline(ends)")
    )


def block_window(frame: SqlExpr = "") -> SqlExpr:
    return window_spec(["city", "block"], "instant", frame)


def number_sessions(
    intervals: DataFrame, keys: Sequence[str], max_gap_hours: int
) -> DataFrame:
    """Sessionise intervals per key: those that overlap or are at most ``max_gap_hours`` apart share a ``session``.

    An interval runs from ``first_at`` to ``last_at``. Pre-aggregate events into one interval per period no longer
    than the maximum gap. This preserves session boundaries and limits the window to a few rows per day and key.
    """
    max_previous_end = f"max(last_at) OVER {window_spec(keys, 'first_at, last_at', PRECEDING_ROWS_FRAME)}"
    gap_micros = micros_between(max_previous_end, "first_at")
    return (
        intervals.withColumns(
            as_column_map(opens=f"{gap_micros} > {max_gap_hours * MICROS_PER_HOUR}")
        )
        .withColumns(
            as_column_map(
                session=f"count_if(opens) OVER {window_spec(keys, 'first_at, last_at')}"
            )
        )
        .drop("opens")
    )


def date_runs(
    daily_df: DataFrame, keys: Sequence[str], **aggregates: SqlExpr
) -> DataFrame:
    """Return one row per key and maximal run of consecutive dates (gaps and islands).

    Each row has ``start_date``, ``end_date``, ``day_count`` and any additional ``aggregates``.
    """
    return (
        daily_df.withColumns(
            as_column_map(
                run=f"unix_date(record_date) - row_number() OVER {window_spec(keys, 'record_date')}"
            )
        )
        .groupBy(*keys, "run")
        .agg(
            *aliased_columns(
                start_date="min(record_date)",
                end_date="max(record_date)",
                day_count="count(*)",
                **aggregates,
            )
        )
        .drop("run")
    )


def calendar_window(keys: Sequence[str], start: int | None, end: int) -> SqlExpr:
    """Build a per-key date window from ``start`` (None for unbounded) to ``end`` days relative to the current row."""
    return window_spec(keys, "unix_date(record_date)", range_frame(start, end))


def range_frame(start: int | None, end: int) -> SqlExpr:
    """Build a RANGE frame from offset ``start`` (None for unbounded) to ``end``, relative to the current row."""

    def format_bound(offset: int | None) -> SqlExpr:
        if offset is None:
            return "UNBOUNDED PRECEDING"
        return (
            f"{abs(offset)} {'FOLLOWING' if offset > 0 else 'PRECEDING'}"
            if offset
            else "CURRENT ROW"
        )

    return f"RANGE BETWEEN {format_bound(start)} AND {format_bound(end)}"
