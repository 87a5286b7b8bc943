"""Version history operators. A version is a row with an ``ingested_at`` and a ``measured`` struct.

A key has at most one version per ``ingested_at``, but its version count is unbounded. To handle skew, the operators
bucket versions by minute, and key-wide windows see only one row per minute. This takes several shuffles. Keys known not
to be skewed (``crowded=False``) use a single window, which needs no shuffle if their versions are already co-located.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skyledger.functions.expressions import (
    as_column_map,
    aliased_columns,
    struct,
    window_spec,
)
from skyledger.functions.times import MICROS_PER_SECOND, epoch_micros
from skyledger.operators.combine import union_all

_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def with_previous(
    versions: DataFrame, key: Sequence[str], crowded: bool = True
) -> DataFrame:
    """Add a ``previous`` column with the preceding version's ``measured`` struct; null for a key's first version."""
    if not crowded:
        return _with_lag(versions, key)
    minute_key = (*key, "load_minute")
    last_value = f"last(measured) OVER {window_spec(minute_key, 'ingested_at', _UNBOUNDED_FRAME)}"
    lagged_df = _with_lag(_with_load_minute(versions), minute_key).withColumns(
        as_column_map(closing=last_value)
    )
    previous_minute_value = f"lag(closing) OVER {window_spec(key, 'load_minute')}"
    first_versions_df = lagged_df.filter("previous IS NULL").withColumns(
        as_column_map(previous=previous_minute_value)
    )
    return (
        lagged_df.filter("previous IS NOT NULL")
        .unionByName(first_versions_df)
        .drop("load_minute", "closing")
    )


def validity_periods(
    versions: DataFrame, key: Sequence[str], crowded: bool = True
) -> DataFrame:
    """Build an SCD Type 2 history, with one row per key and run of consecutive versions with equal ``measured`` values.

    Each run has a ``revision`` number, a ``valid_from``, a ``valid_to`` (null for the latest run) and
    its number of versions as ``load_count``.
    """
    if not crowded:
        load_count = "coalesce(following.number, versions + 1) - number"
        period_cols = aliased_columns(
            revision="piece",
            valid_from="ingested_at",
            valid_to="following.at",
            load_count=load_count,
        )
        return _find_run_starts(versions, key).select(*key, "measured", *period_cols)
    minute_key = (*key, "load_minute")
    runs_df = _find_run_starts(_with_load_minute(versions), minute_key)
    first_runs_df = _link_runs_across_minutes(runs_df.filter("piece = 1"), key)
    minute_offsets_df = first_runs_df.filter("pieces > 1").select(
        *minute_key, "earlier_runs", "beyond"
    )
    later_runs_df = runs_df.filter("piece > 1").join(
        minute_offsets_df, list(minute_key)
    )
    period_cols = aliased_columns(
        revision="int(earlier_runs + piece)",
        valid_from="ingested_at",
        valid_to="coalesce(following, beyond).at",
        load_count="coalesce(following, beyond).number - number",
    )
    return union_all([first_runs_df.filter("opens_run"), later_runs_df]).select(
        *key, "measured", *period_cols
    )


def _find_run_starts(versions: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Return the first version of each run (``piece``) per partition, with its row ``number`` and the ``following`` run's start."""
    ordered_window = window_spec(partition_cols, "ingested_at")
    full_window = window_spec(partition_cols, "ingested_at", _UNBOUNDED_FRAME)
    version_cols = as_column_map(
        number=f"bigint(row_number() OVER {ordered_window})",
        versions=f"count(*) OVER {full_window}",
    )
    run_cols = as_column_map(
        piece=f"row_number() OVER {ordered_window}",
        pieces=f"count(*) OVER {full_window}",
        closing=f"last(measured) OVER {full_window}",
        following=f"lead({struct(number='number', at='ingested_at')}) OVER {ordered_window}",
    )
    changes_df = (
        _with_lag(versions, partition_cols)
        .withColumns(version_cols)
        .filter("measured IS DISTINCT FROM previous")
    )
    return changes_df.withColumns(run_cols)


def _link_runs_across_minutes(
    first_runs_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Flag whether each minute begins with a new run, and add the start of the first run after that minute as ``beyond``."""
    ordered_window = window_spec(key, "load_minute")
    full_window = window_spec(key, "load_minute", _UNBOUNDED_FRAME)
    position_cols = as_column_map(
        opens_run=f"measured IS DISTINCT FROM lag(closing) OVER {ordered_window}",
        before=f"sum(versions) OVER {ordered_window} - versions",
        total=f"sum(versions) OVER {full_window}",
    )
    next_start_number = f"lead(before + if(opens_run, 1, following.number)) IGNORE NULLS OVER {ordered_window}"
    next_start_at = f"lead(if(opens_run, ingested_at, following.at)) IGNORE NULLS OVER {ordered_window}"
    link_cols = as_column_map(
        earlier_runs=f"sum(pieces - int(NOT opens_run)) OVER {ordered_window} - pieces",
        beyond=struct(
            number=f"coalesce({next_start_number}, total + 1) - before",
            at=next_start_at,
        ),
    )
    return first_runs_df.withColumns(position_cols).withColumns(link_cols)


def _with_load_minute(versions: DataFrame) -> DataFrame:
    return versions.withColumns(
        as_column_map(
            load_minute=f"{epoch_micros('ingested_at')} div {60 * MICROS_PER_SECOND}"
        )
    )


def _with_lag(versions: DataFrame, key: Sequence[str]) -> DataFrame:
    return versions.withColumns(
        as_column_map(previous=f"lag(measured) OVER {window_spec(key, 'ingested_at')}")
    )
