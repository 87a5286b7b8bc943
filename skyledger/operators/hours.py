"""Deduplicate to one row per city and hour while keeping the hours of a day in the same partition.

Partitioning by timestamp sends each hour to a different task: the shuffle compresses poorly, and a daily aggregation
needs a second shuffle. Partitioning by date alone would prevent map-side removal of duplicates before the shuffle.
The key therefore encodes the hour as an array of that many nulls, which distinguishes hours without changing the hash.
Only row placement depends on this hashing behaviour; correctness does not.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skyledger.functions.expressions import SqlExpr, as_column_map
from skyledger.functions.times import add_hours, micros_past_hour
from skyledger.operators.ranking import keep_top_per_group

_TIME_PARTS = {
    "key_date": "date(recorded_at)",
    "key_hour": "array_repeat(boolean(NULL), hour(recorded_at))",
    "key_micros": micros_past_hour("recorded_at"),
}
_TIME = f"{add_hours('key_date', 'size(key_hour)')} + INTERVAL '0.000001' SECOND * key_micros"


def deduplicate_hours(
    readings: DataFrame, order_by: Sequence[SqlExpr], extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row by ``order_by`` for each combination of ``city``, ``recorded_at`` and ``extra_keys``."""
    keyed_df = readings.withColumns(as_column_map(**_TIME_PARTS)).drop("recorded_at")
    deduplicated_df = keep_top_per_group(
        keyed_df, ("city", *_TIME_PARTS, *extra_keys), order_by
    )
    return deduplicated_df.withColumns(as_column_map(recorded_at=_TIME)).selectExpr(
        *readings.columns
    )
