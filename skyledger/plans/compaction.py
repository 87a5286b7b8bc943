"""Compact the raw store to the latest version of each hourly reading to reduce storage and scan time."""

from pyspark.sql import DataFrame

from skyledger.operators.versions import HAS_HOUR_KEY, merge_versions
from skyledger.schemas import LONG, RAW_READINGS, schema, column_types
from skyledger.session import run_concurrently
from skyledger.sources.stores import RAW, READING_QUARANTINE
from skyledger.sources.tables import LOAD_ID, Dates, TableLayout, Warehouse

COMPACTED = TableLayout(
    "raw_compacted",
    schema(**column_types(RAW_READINGS), merged_rows=LONG),
    RAW.order_by,
    RAW.split_on,
)

_LOAD_ID = "compaction"


def write_compacted_copy(warehouse: Warehouse, raw: DataFrame) -> None:
    """Compact ``raw`` into a separate table partitioned by month.

    The input is never modified, so an interrupted run loses no data.
    """
    run_concurrently(
        warehouse.spark,
        lambda: warehouse[COMPACTED].replace(merge_versions(raw)),
        lambda: _quarantine_null_keys(warehouse, raw),
    )


def compact_in_place(warehouse: Warehouse, dates: Dates = None) -> None:
    """Compact the raw store's monthly partitions that contain ``dates``, or all partitions by default.

    All versions of a reading share a partition, so partitions can be compacted independently. The store switches to
    the new files only once they are fully written, and the staged readings are unchanged. Retained rows keep their
    load IDs, so rerunning a load does not duplicate them.
    """
    raw_table = warehouse[RAW].prepare()
    raw = raw_table.scan(dates)
    _quarantine_null_keys(warehouse, raw)
    raw_table.replace(merge_versions(raw, LOAD_ID), dates)


def _quarantine_null_keys(warehouse: Warehouse, raw: DataFrame) -> None:
    null_key_rows = raw.filter(f"NOT {HAS_HOUR_KEY}").selectExpr(
        "*", "'missing_key' AS reason"
    )
    warehouse[READING_QUARANTINE].append_once(null_key_rows, _LOAD_ID)
