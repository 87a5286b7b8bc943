"""The transformation job: publish staging and build the marts in dependency order."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from skyledger.functions.expressions import literal, aliased_columns
from skyledger.marts.catalog import DERIVED_MARTS
from skyledger.marts.daily import DAILY, daily_from_raw, summarise_days
from skyledger.marts.extreme import EXTREME
from skyledger.marts.profile import PROFILE
from skyledger.marts.staging import STAGING_VIEW, publish_staging
from skyledger.marts.weekly import WEEKLY
from skyledger.operators.combine import union_all
from skyledger.operators.days import touched_days
from skyledger.plans.incremental import refresh_marts
from skyledger.session import run_concurrently
from skyledger.sources.stores import RAW
from skyledger.sources.tables import REWRITE_LOAD, TableLayout, Warehouse

LAYERS = ("staging", "marts")

# Metadata key that tracks which raw store writes have been applied to all four marts.
_BUILT_FROM = "marts"

# The start and end date columns of each model.
_COVERAGE = {
    STAGING_VIEW: ("record_date", "record_date"),
    DAILY.name: ("record_date", "record_date"),
    PROFILE.name: ("first_record_date", "last_record_date"),
    EXTREME.name: ("record_date", "record_date"),
    WEEKLY.name: ("week_start_date", "week_start_date"),
}


def transform(
    warehouse: Warehouse,
    raw: DataFrame | None = None,
    layers: Sequence[str] = LAYERS,
    incremental: bool = False,
    staged: DataFrame | None = None,
) -> None:
    """Build staging, the marts or both from ``raw``, which defaults to the warehouse's raw store.

    With ``incremental``, only the days loaded since the last build are refreshed, provided the source is the
    warehouse's raw store and it has only been appended to since. Otherwise the marts are fully rebuilt, reusing
    the ``staged`` readings if given.
    """
    if not set(layers) <= set(LAYERS):
        raise ValueError(f"Layers must be among {LAYERS}, not {layers!r}.")
    store = warehouse[RAW]
    writes = store.writes() if raw is None else None
    raw = store.read() if raw is None else raw
    if "staging" in layers:
        publish_staging(raw)
    if "marts" not in layers:
        return

    processed_writes = warehouse.notes.read_note(_BUILT_FROM).get("writes")
    new_load_ids = {
        write.partition("/")[0]
        for write in set(writes or ()).difference(processed_writes or ())
    }
    if (
        incremental
        and None not in (processed_writes, writes)
        and REWRITE_LOAD not in new_load_ids
    ):
        with touched_days(store.read_loads(*new_load_ids)) as affected_days:
            refresh_marts(warehouse, affected_days)
    else:
        warehouse.notes.write_note(_BUILT_FROM, {})
        rebuild_marts(warehouse, raw, tuple(DERIVED_MARTS), staged)
    warehouse.notes.write_note(_BUILT_FROM, {"writes": writes})


def rebuild_marts(
    warehouse: Warehouse,
    raw: DataFrame,
    derived: Sequence[TableLayout] = tuple(DERIVED_MARTS),
    staged: DataFrame | None = None,
) -> None:
    """Overwrite the daily mart, then rebuild the ``derived`` marts from it so that staging runs only once."""
    daily = warehouse.publish(
        DAILY,
        daily_from_raw(raw, bulk=True) if staged is None else summarise_days(staged),
    )

    def rebuild(mart: TableLayout) -> None:
        warehouse[mart].replace(DERIVED_MARTS[mart](daily))

    run_concurrently(warehouse.spark, *[partial(rebuild, mart) for mart in derived])


def model_coverage(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and date range per city for the staging view and each mart."""
    date_ranges = union_all(
        models[model].select(
            "city",
            *aliased_columns(
                model=literal(model), since=start_column, until=end_column
            ),
        )
        for model, (start_column, end_column) in _COVERAGE.items()
    )
    aggregates = aliased_columns(
        row_count="count(*)", first_date="min(since)", last_date="max(until)"
    )
    return date_ranges.groupBy("model", "city").agg(*aggregates)
