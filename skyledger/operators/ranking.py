"""Top-N selection, per group or overall.

Spark plans the per-group variants as a group limit on both sides of the shuffle: each map task emits only its
local top N rows per key, so a skewed key does not overload a reducer. Nulls sort as the lowest values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.expressions import SqlExpr, comma_separated, window_spec


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[SqlExpr], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group in the given order, with a 1-based ``rank`` column."""
    return df.selectExpr(
        "*", f"row_number() OVER {window_spec(keys, comma_separated(order_by))} AS rank"
    ).filter(f"rank <= {n}")


def keep_top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[SqlExpr], n: int = 1
) -> DataFrame:
    """Return the result of :func:`top_per_group` without the ``rank`` column."""
    return top_per_group(df, keys, order_by, n).drop("rank")


def top_rows(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows overall, with a 1-based ``row_no`` as the first column.

    The limit is applied first, so only those rows pass through the single-partition window.
    """
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("row_no"), "*"
    )
