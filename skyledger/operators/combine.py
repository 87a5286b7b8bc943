"""Union and join helpers for DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from skyledger.functions.expressions import SqlExpr, aliased_columns


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_aggregates(
    key: Sequence[str], *agg_specs: tuple[DataFrame, Mapping[str, SqlExpr]]
) -> DataFrame:
    """Aggregate each DataFrame and combine the results into one row per key, with nulls where an input lacks the key.

    Equivalent to a null-safe full outer join of the aggregates, in a single shuffle.
    """
    unioned_df = union_all(
        df.groupBy(*key).agg(*aliased_columns(**aggregates))
        for df, aggregates in agg_specs
    )
    return unioned_df.groupBy(*key).agg(
        *aliased_columns(
            **{name: f"max({name})" for _, names in agg_specs for name in names}
        )
    )


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that match a row of ``keys_df``, joining on all columns of ``keys_df``."""
    return df.join(keys_df, keys_df.columns, "left_semi").selectExpr(*df.columns)


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` with no match in ``keys_df``; the complement of :func:`semi_join`."""
    return df.join(keys_df, keys_df.columns, "left_anti").selectExpr(*df.columns)


def never_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for an input whose size Spark underestimates, such as hourly keys that Parquet compresses heavily."""
    return df.hint("merge")
