"""Separate unique readings from possible duplicates without shuffling either set."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.expressions import SqlExpr, aliased_columns

# Maximum number of 64-bit slots in the bitmap of flagged days, regardless of data size. Must be a power of two.
# Only populated slots are broadcast. With too few, hash collisions would be frequent at around 100,000 cities.
MARK_SLOTS = 2**21


def split_possible_duplicates(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split readings into (unique, possible duplicates) by ``city`` and ``recorded_at``. Both keys must be non-null.

    A city-day with multiple readings in one clock hour is flagged in a hashed bitmap, and all its readings count
    as possible duplicates. Hash collisions cause false positives but no false negatives: the unique set shrinks
    as the bitmap fills up, but never contains a duplicate.
    """
    duplicate_days = (
        readings.groupBy("city", *aliased_columns(record_date="date(recorded_at)"))
        .agg(
            *aliased_columns(
                readings="count(*)", hour_bits="bit_or(shiftleft(1, hour(recorded_at)))"
            )
        )
        .filter("readings > bit_count(hour_bits)")
    )
    slot, bit = _bitmap_slot_and_bit("record_date")
    bitmap = duplicate_days.groupBy(*aliased_columns(mark_slot=slot)).agg(
        *aliased_columns(mark_bits=f"bit_or(shiftleft(1L, {bit}))")
    )
    slot, bit = _bitmap_slot_and_bit("date(recorded_at)")
    bitmap = F.broadcast(bitmap)
    is_flagged = F.expr(f"mark_slot = {slot} AND getbit(mark_bits, {bit}) = 1")
    return readings.join(bitmap, is_flagged, "left_anti"), readings.join(
        bitmap, is_flagged, "left_semi"
    )


def _bitmap_slot_and_bit(date_expr: SqlExpr) -> tuple[SqlExpr, SqlExpr]:
    return (
        f"(hash(city, shiftright(unix_date({date_expr}), 6)) & {MARK_SLOTS - 1})",
        f"(unix_date({date_expr}) & 63)",
    )
