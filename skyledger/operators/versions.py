"""Deduplicate the versions of hourly readings produced by overlapping loads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skyledger.functions.expressions import (
    SqlExpr,
    as_column_map,
    comma_separated,
    aliased_columns,
    value_if,
    window_spec,
)
from skyledger.operators.hours import deduplicate_hours
from skyledger.operators.ranking import keep_top_per_group
from skyledger.operators.repeats import split_possible_duplicates
from skyledger.schemas import HOUR_KEY, METRICS, RAW_READINGS, READING_VALUES

HAS_HOUR_KEY = "(city IS NOT NULL AND recorded_at IS NOT NULL)"

# Larger magnitudes are treated as sensor or transmission errors.
MAX_METRIC_MAGNITUDE = 1_000_000
_CLEANED_METRICS = {
    metric: value_if(f"abs({metric}) <= {MAX_METRIC_MAGNITUDE}", metric)
    for metric in METRICS
}

# The latest ingestion time takes precedence. The other columns break ties, so results never depend on row order.
VERSION_PRECEDENCE = (
    "ingested_at",
    "country",
    "latitude",
    "longitude",
    *READING_VALUES,
)


def clean_versions(raw: DataFrame) -> DataFrame:
    """Drop rows with a null city or timestamp, and replace NaN and out-of-range metrics with nulls."""
    return raw.filter(HAS_HOUR_KEY).withColumns(as_column_map(**_CLEANED_METRICS))


def nullify_unused_columns(raw: DataFrame, *required_columns: str) -> DataFrame:
    """Set columns to null if they are neither in ``required_columns`` nor able to affect their deduplicated values.

    Ties are broken column by column, so versions still tied after the last required column are equivalent to the
    caller. Spark cannot infer this and would read and shuffle every column; null literals let it prune them.
    """
    unused_columns = VERSION_PRECEDENCE[
        max(map(VERSION_PRECEDENCE.index, required_columns)) + 1 :
    ]
    null_exprs = {
        column: f"CAST(NULL AS {RAW_READINGS[column].dataType.simpleString()})"
        for column in unused_columns
    }
    return raw.withColumns(as_column_map(**null_exprs))


def latest_versions(
    raw: DataFrame, per: Sequence[str] = (), by_day: bool = True, bulk: bool = False
) -> DataFrame:
    """Return the full row of the latest version for each city, hour and combination of the ``per`` columns.

    With ``by_day``, all hours of a city-day end up in the same partition. Otherwise rows are partitioned by city
    and timestamp, which saves a shuffle if a join or window on those keys follows.

    Set ``bulk`` if the input may be large and is cheap to rescan. Days with no duplicate hours then skip the
    shuffle, since they need no deduplication.
    """
    order_by = [f"{column} DESC" for column in VERSION_PRECEDENCE if column not in per]

    def deduplicate(versions: DataFrame) -> DataFrame:
        return (
            deduplicate_hours(versions, order_by, per)
            if by_day
            else keep_top_per_group(versions, (*HOUR_KEY, *per), order_by)
        )

    if not bulk:
        return deduplicate(clean_versions(raw))
    unique_readings, possible_duplicates = split_possible_duplicates(
        clean_versions(raw)
    )
    return unique_readings.unionByName(deduplicate(possible_duplicates))


def latest_versions_sql(raw_table: str) -> SqlExpr:
    """Build the SQL equivalent of :func:`latest_versions` for a named table."""
    cleaned_columns = comma_separated(
        f"{_CLEANED_METRICS.get(column, column)} AS {column}"
        for column in RAW_READINGS.names
    )
    version_window = window_spec(
        HOUR_KEY, comma_separated(f"{column} DESC" for column in VERSION_PRECEDENCE)
    )
    cleaned_query = f"SELECT {cleaned_columns} FROM {raw_table} WHERE {HAS_HOUR_KEY}"
    return f"SELECT * FROM (SELECT *, row_number() OVER {version_window} AS rank FROM ({cleaned_query})) WHERE rank = 1"


def merge_versions(raw: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return the same rows as :func:`latest_versions`, plus ``merged_rows``, the input row count per key.

    The ``passthrough_columns`` take their values from the selected version.
    """
    return (
        clean_versions(raw)
        .groupBy(*HOUR_KEY)
        .agg(
            *aliased_columns(
                winner=f"max(struct({comma_separated((*VERSION_PRECEDENCE, *passthrough_columns))}))",
                merged_rows="count(*)",
            )
        )
        .selectExpr(*HOUR_KEY, "winner.*", "merged_rows")
    )
