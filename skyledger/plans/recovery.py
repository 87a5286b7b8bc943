"""Restore the raw store from the audit trail, and vice versa."""

import secrets
from datetime import datetime

from pyspark.sql import DataFrame

from skyledger.functions.exact import from_unscaled, overflows, round_float, to_unscaled
from skyledger.functions.expressions import (
    any_of,
    as_column_map,
    first_matching_case,
    literal,
    value_if,
)
from skyledger.operators.combine import never_broadcast, anti_join
from skyledger.operators.ranking import keep_top_per_group
from skyledger.operators.versions import HAS_HOUR_KEY, VERSION_PRECEDENCE
from skyledger.plans.rebuild import transform
from skyledger.schemas import HOUR_KEY, METRICS, RAW_READINGS
from skyledger.sources.stores import (
    AUDIT_DECIMALS,
    RAW,
    READING_QUARANTINE,
    audit_as_raw,
)
from skyledger.sources.tables import LOAD_ID, Dates, Warehouse


def rebuild_from_audit(
    warehouse: Warehouse, audit: DataFrame, run_time: datetime
) -> None:
    """Rebuild the raw store and the marts from the audit trail, which is left unchanged.

    Only first-written values are restored; later revisions are lost with the raw store.
    """
    warehouse[RAW].replace(audit_as_raw(audit, run_time), bulk=True)
    transform(warehouse)


def repair_raw(
    warehouse: Warehouse, audit: DataFrame, run_time: datetime, months: Dates = None
) -> DataFrame:
    """Append the audit readings missing from the raw store and return the appended rows.

    If ``audit`` covers only some months, pass dates in those months as ``months`` to prune raw partitions too.
    """
    raw = warehouse[RAW].prepare()
    existing_keys = never_broadcast(raw.read(months).select(*HOUR_KEY).distinct())
    load_id = f"repair-{secrets.token_hex(8)}"
    raw.append(audit_as_raw(anti_join(audit, existing_keys), run_time), load_id)
    return raw.scan(months).filter(f"{LOAD_ID} = {literal(load_id)}").drop(LOAD_ID)


def derive_audit_trail(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Return the earliest version for each city and hour, rounded to the audit trail's precision.

    Rows with a missing key or values that overflow the audit types are quarantined before deduplication.
    """
    finite_metrics = {
        metric: value_if(f"abs({metric}) < float('Infinity')", round_float(metric, 3))
        for metric in METRICS
    }
    has_overflow = any_of(
        overflows(finite_metrics.get(column, column), dtype)
        for column, dtype in AUDIT_DECIMALS.items()
    )
    reason = first_matching_case(
        {"missing_key": f"NOT {HAS_HOUR_KEY}", "bad_value": has_overflow}
    )
    validated = raw.selectExpr(*RAW_READINGS.names, f"{reason} AS reason")
    warehouse[READING_QUARANTINE].append_once(
        validated.filter("reason IS NOT NULL"), load_id="first-versions"
    )

    # Deduplicate on unscaled integers so that only the retained rows incur the decimal conversion.
    unscaled = {
        column: to_unscaled(column, dtype) for column, dtype in AUDIT_DECIMALS.items()
    }
    rounded = (
        validated.filter("reason IS NULL")
        .withColumns(as_column_map(**finite_metrics))
        .withColumns(as_column_map(**unscaled))
    )
    first_versions = keep_top_per_group(
        rounded.drop("reason"), HOUR_KEY, VERSION_PRECEDENCE
    )
    return first_versions.withColumns(
        as_column_map(
            **{
                name: from_unscaled(name, dtype)
                for name, dtype in AUDIT_DECIMALS.items()
            }
        )
    )
