"""The live feed job: each micro-batch of messages is parsed once and passed to a list of steps."""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.expressions import as_column_map
from skyledger.operators.days import touched_days
from skyledger.operators.ranking import keep_top_per_group
from skyledger.schemas import (
    DOUBLE,
    FEED,
    HOUR_KEY,
    LONG,
    METRICS,
    RAW_READINGS,
    STRING,
    schema,
    column_types,
)
from skyledger.session import cached
from skyledger.sources.messages import (
    validate_messages,
    message_readings,
    rejected_messages,
)
from skyledger.sources.stores import AUDIT, insert_first_writes
from skyledger.sources.tables import TableLayout, Warehouse
from skyledger.streaming.runner import AVAILABLE_NOW, Trigger, start_job

# A step receives the warehouse, a batch of validated messages and the batch's load id.
Step = Callable[[Warehouse, DataFrame, str], None]

MESSAGE_READINGS = schema(
    message_id=LONG, **{**column_types(RAW_READINGS), **dict.fromkeys(METRICS, DOUBLE)}
)

# Partitioning by day within each month lets a step read and rewrite only the few days that a batch affects.
CURRENT_READINGS = TableLayout(
    "current_readings", MESSAGE_READINGS, HOUR_KEY, split_on="recorded_at", by_day=True
)
FEED_READINGS = replace(CURRENT_READINGS, name="feed_readings", appended=True)
FEED_QUARANTINE = TableLayout(
    "feed_quarantine",
    schema(**column_types(FEED), reason=STRING),
    ("message_id",),
    appended=True,
)


def start_feed(
    messages: DataFrame,
    cities: DataFrame,
    warehouse: Warehouse,
    steps: Sequence[Step],
    name: str = "feed",
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Run ``steps``, in order, on each batch of messages."""

    def run_steps(batch: DataFrame, load_id: str) -> None:
        with cached(validate_messages(batch, cities)) as checked:
            for step in steps:
                step(warehouse, checked, load_id)

    layout_by_step = {
        store_readings: FEED_READINGS,
        quarantine_messages: FEED_QUARANTINE,
        audit_messages: AUDIT,
    }
    append_targets = [
        layout for step, layout in layout_by_step.items() if step in steps
    ]
    return start_job(
        messages, warehouse, name, run_steps, trigger, appends_to=append_targets
    )


def store_readings(warehouse: Warehouse, checked: DataFrame, load_id: str) -> None:
    """Feed step: append all valid messages, including duplicates, to the feed's raw table."""
    warehouse[FEED_READINGS].append_once(message_readings(checked), load_id)


def quarantine_messages(warehouse: Warehouse, checked: DataFrame, load_id: str) -> None:
    """Feed step: quarantine each rejected message with its payload and rejection reason."""
    warehouse[FEED_QUARANTINE].append_once(rejected_messages(checked), load_id)


def audit_messages(warehouse: Warehouse, checked: DataFrame, load_id: str) -> None:
    """Feed step: add the first message of each new hour to the audit trail.

    Messages are deduplicated against the audit table itself, so a duplicate is ignored however late it arrives.
    """
    insert_first_writes(warehouse, message_readings(checked), ("message_id",), load_id)


def upsert_current(warehouse: Warehouse, checked: DataFrame, _load_id: str) -> None:
    """Feed step: upsert messages into the current readings table, keeping the latest reading for each hour.

    The first batch to modify a month splits it into daily partitions. After that, only the affected dates are
    rewritten, and within them only the affected cities go through the deduplication shuffle.
    """
    table = warehouse[CURRENT_READINGS].prepare()
    readings = round_metrics(message_readings(checked))
    with touched_days(readings) as days:
        if days.dates:
            existing = table.read(days.dates)
            latest = keep_last_received(
                days.readings_of(existing).unionByName(readings)
            )
            table.replace(days.other_readings(existing).unionByName(latest), days.dates)


def seed_current(warehouse: Warehouse, staged: DataFrame) -> None:
    """Seed the current readings table from staging, partitioned by month. Seeded rows have a null message id."""
    warehouse[CURRENT_READINGS].replace_by_month(
        staged.selectExpr("*", "NULL AS message_id")
    )


def keep_last_received(readings: DataFrame) -> DataFrame:
    """Return the most recently received reading for each hour, breaking ties by highest message id, nulls last."""
    return keep_top_per_group(
        readings, HOUR_KEY, ["ingested_at DESC", "message_id DESC"]
    )


def round_metrics(readings: DataFrame) -> DataFrame:
    """Round the message's original metric values to three decimal places using half-even rounding."""
    return readings.withColumns(
        as_column_map(**{metric: f"bround({metric}, 3)" for metric in METRICS})
    )
