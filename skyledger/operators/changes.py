"""Row-level change detection between two snapshots of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skyledger.functions.expressions import first_matching_case, comma_separated


def with_change_type(
    before_df: DataFrame, after_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add a ``change_type`` of 'inserted', 'updated' or 'unchanged' to ``after_df``. Value comparison is null-safe."""
    value_struct = f"struct({comma_separated(column for column in after_df.columns if column not in key)})"
    change_type = first_matching_case(
        {"inserted": "earlier IS NULL", "updated": f"earlier != {value_struct}"},
        "'unchanged'",
    )
    return after_df.join(
        before_df.selectExpr(*key, f"{value_struct} AS earlier"), list(key), "left"
    ).selectExpr(*after_df.columns, f"{change_type} AS change_type")
