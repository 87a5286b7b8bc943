"""The audit and raw stores of hourly readings, which use opposite conflict resolution strategies.

The audit trail is first-write-wins: it keeps one immutable, fixed-precision row per city and hour.
The raw store is last-write-wins: it keeps every version, and readers select the latest.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from skyledger.functions.exact import to_decimal
from skyledger.functions.expressions import (
    any_of,
    as_column_map,
    generate_ids_after,
    literal,
)
from skyledger.functions.times import group_dates_by_month, in_date_range
from skyledger.operators.combine import never_broadcast, anti_join
from skyledger.operators.days import IS_ON_THE_HOUR, complete_days
from skyledger.operators.hours import deduplicate_hours
from skyledger.operators.ranking import keep_top_per_group
from skyledger.schemas import (
    AUDIT_READINGS,
    HOUR_KEY,
    LONG,
    METRICS,
    RAW_READINGS,
    STRING,
    schema,
    column_types,
)
from skyledger.session import run_concurrently
from skyledger.sources.tables import IMPORT_LOAD, LOAD_ID, TableLayout, Table, Warehouse

RAW = TableLayout(
    "raw_weather",
    RAW_READINGS,
    order_by=HOUR_KEY,
    split_on="recorded_at",
    appended=True,
)

# source_id identifies the response or message that a row came from.
_AUDIT_COLUMNS = schema(**column_types(AUDIT_READINGS), source_id=LONG)
AUDIT = TableLayout(
    "audit_weather",
    _AUDIT_COLUMNS,
    order_by=HOUR_KEY,
    split_on="recorded_at",
    appended=True,
)
AUDIT_DECIMALS = column_types(AUDIT_READINGS, "latitude", "longitude", *METRICS)

# Unusable raw rows quarantined by a maintenance job.
READING_QUARANTINE = TableLayout(
    "set_aside_readings",
    schema(**column_types(RAW_READINGS), reason=STRING),
    HOUR_KEY,
    appended=True,
)

# True for scanned rows written by a regular load rather than the initial import.
IS_NOT_IMPORTED = f"{LOAD_ID} != {literal(IMPORT_LOAD)}"

_ID_METADATA_KEY = "ids"


def import_raw(warehouse: Warehouse, df: DataFrame) -> None:
    """Bootstrap the raw store from an existing table, partitioned by month and otherwise unchanged."""
    warehouse[RAW].append_once(df, IMPORT_LOAD, bulk=True)


def import_audit(warehouse: Warehouse, df: DataFrame) -> None:
    """Bootstrap the audit trail from an existing one, preserving its ids."""
    if warehouse[AUDIT].notes.read_note(_ID_METADATA_KEY):
        raise ValueError(
            "The audit trail has taken loads already; an import now could repeat its hours and ids."
        )
    warehouse[AUDIT].append_once(
        df.withColumns(as_column_map(source_id="NULL")), IMPORT_LOAD, bulk=True
    )


def insert_first_writes(
    warehouse: Warehouse, readings: DataFrame, tiebreakers: Sequence[str], load_id: str
) -> None:
    """Insert the earliest reading for each city and hour missing from the audit trail.

    ``tiebreakers`` orders readings with equal ingestion times and must start with the source id. Only dates covered
    by ``readings`` are compared. The insert is idempotent: a retry adds only what is still missing. Loads overlap, so
    most readings fall on days that are already complete in the audit trail; these are dropped before the shuffle.
    """
    audit = warehouse[AUDIT].prepare()
    dates, max_id = run_concurrently(
        warehouse.spark, lambda: audit.dates_of(readings), lambda: _get_max_id(audit)
    )
    if not dates:
        return
    stored_keys = stored_hours(audit, dates)
    decimal_casts = {
        column: to_decimal(column, data_type)
        for column, data_type in AUDIT_DECIMALS.items()
    }
    audit_columns = as_column_map(
        id=generate_ids_after(max_id), source_id=tiebreakers[0], **decimal_casts
    )
    months = sorted({day.replace(day=1).isoformat() for day in dates})
    with complete_days(stored_keys) as days:
        incoming, existing = (
            days.other_readings(df, only=IS_ON_THE_HOUR)
            for df in (readings, stored_keys)
        )
        new_rows = anti_join(
            keep_top_per_group(incoming, HOUR_KEY, ["ingested_at", *tiebreakers]),
            never_broadcast(existing),
        )
        audit.notes.write_note(
            _ID_METADATA_KEY, {"highest_id": max_id, "months": months}
        )
        audit.append(
            new_rows.sortWithinPartitions(*HOUR_KEY).withColumns(audit_columns), load_id
        )


def first_writes(audit: DataFrame) -> DataFrame:
    """Return one row per city and hour, resolving imported duplicates by earliest ingestion time, then lowest id."""
    return deduplicate_hours(audit, ["ingested_at NULLS LAST", "id"])


def stored_hours(store: Table, dates: Sequence[date]) -> DataFrame:
    """Return a store's keys from the first to the last of ``dates`` in each month, pruning all other months."""
    in_ranges = any_of(
        in_date_range("recorded_at", month[0], month[-1])
        for month in group_dates_by_month(dates)
    )
    return store.read(dates).filter(in_ranges).select(*HOUR_KEY)


def audit_as_raw(audit: DataFrame, run_time: datetime) -> DataFrame:
    """Convert audit rows to the raw schema, defaulting a null ``ingested_at`` to ``run_time``."""
    return RAW.conform(
        audit.withColumns(
            as_column_map(ingested_at=f"coalesce(ingested_at, {literal(run_time)})")
        )
    )


def _get_max_id(audit: Table) -> int:
    """Return the highest audit id.

    Each insert first records the current maximum id and its target months, so the next scans only those partitions.
    """
    metadata = audit.notes.read_note(_ID_METADATA_KEY)
    months = (
        [date.fromisoformat(month) for month in metadata["months"]]
        if metadata
        else None
    )
    scanned_max_id = audit.read(months).selectExpr("max(id)").first()[0]
    return max(scanned_max_id or 0, metadata.get("highest_id", 0))
