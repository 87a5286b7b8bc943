"""Ingestion job: quarantine invalid responses and load the rest into the audit trail, then the raw store."""

from pyspark.sql import DataFrame

from skyledger.functions.expressions import SqlExpr, literal
from skyledger.operators.combine import join_aggregates
from skyledger.schemas import RESPONSES, STRING, schema, column_types
from skyledger.session import cached
from skyledger.sources.responses import (
    accepted_readings,
    validate_responses,
    rejected_responses,
)
from skyledger.sources.stores import AUDIT, RAW, insert_first_writes
from skyledger.sources.tables import LOAD_ID, TableLayout, Warehouse

_QUARANTINE_COLUMNS = schema(**column_types(RESPONSES), reason=STRING)
QUARANTINE = TableLayout(
    "response_quarantine", _QUARANTINE_COLUMNS, order_by=("response_id",), appended=True
)


def create_stores(warehouse: Warehouse) -> None:
    """Create empty audit and raw stores if they do not exist. Existing rows are preserved."""
    warehouse[AUDIT].prepare()
    warehouse[RAW].prepare()


def quarantine_rejected(
    warehouse: Warehouse, validated_responses: DataFrame, load_id: str
) -> None:
    warehouse[QUARANTINE].append_once(rejected_responses(validated_responses), load_id)


def insert_into_audit(warehouse: Warehouse, readings: DataFrame, load_id: str) -> None:
    insert_first_writes(warehouse, readings, ("response_id", "hour_index"), load_id)


def append_to_raw(warehouse: Warehouse, readings: DataFrame, load_id: str) -> None:
    warehouse[RAW].append_once(readings, load_id, bulk=True)


def ingest(
    warehouse: Warehouse,
    responses: DataFrame,
    cities: DataFrame,
    load_id: str,
    only: SqlExpr = "true",
) -> None:
    """Load the readings in ``responses`` that match the ``only`` predicate (all by default), parsing each payload once.

    Idempotent per ``load_id``: a rerun completes a partial load without creating duplicates.
    """
    with cached(validate_responses(responses, cities)) as validated_responses:
        readings = accepted_readings(validated_responses).filter(only)
        quarantine_rejected(warehouse, validated_responses, load_id)
        insert_into_audit(warehouse, readings, load_id)
        append_to_raw(warehouse, readings, load_id)


def build_load_report(
    warehouse: Warehouse, responses: DataFrame, cities: DataFrame, load_id: str
) -> DataFrame:
    """Return a completed load's counts and the current store totals per listed city, computed from the tables."""
    count_for_load = f"count_if({LOAD_ID} = {literal(load_id)})"
    counts = join_aggregates(
        ["city"],
        (cities, {"is_listed": "bool_or(true)"}),
        (responses, {"responses": "count(*)"}),
        (warehouse[QUARANTINE].scan(), {"responses_rejected": count_for_load}),
        (
            warehouse[RAW].scan(),
            {"rows_appended": count_for_load, "raw_rows": "count(*)"},
        ),
        (
            warehouse[AUDIT].scan(),
            {"audit_rows_inserted": count_for_load, "audit_rows": "count(*)"},
        ),
    )
    loaded_count_expr = "responses - responses_rejected AS responses_loaded"
    count_columns = (
        "responses_rejected",
        "rows_appended",
        "audit_rows_inserted",
        "raw_rows",
        "audit_rows",
    )
    return (
        counts.filter("is_listed")
        .fillna(0)
        .selectExpr("city", loaded_count_expr, *count_columns)
    )
