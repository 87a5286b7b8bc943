"""Publish each day's summary once, when the feed's event time passes 06:00 UTC on the following day.

Messages must arrive in ``received_at`` order, which holds when that timestamp is assigned on arrival.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.expressions import comma_separated, aliased_columns
from skyledger.functions.times import add_hours
from skyledger.marts.daily import DAILY, summarise_days
from skyledger.marts.staging import select_staging_columns
from skyledger.schemas import HOUR_KEY, READING_VALUES
from skyledger.session import cached
from skyledger.sources.messages import validate_messages, message_readings
from skyledger.sources.tables import TableLayout, Warehouse
from skyledger.streaming.feed import MESSAGE_READINGS, round_metrics
from skyledger.streaming.runner import (
    AVAILABLE_NOW,
    Trigger,
    start_job,
    state_store_per_core,
)

CLOSING_HOUR_UTC = 6

CLOSED_DAYS = TableLayout(
    "closed_days", DAILY.schema, DAILY.order_by, split_on="record_date", appended=True
)
LATE_READINGS = TableLayout(
    "late_readings",
    MESSAGE_READINGS,
    order_by=HOUR_KEY,
    split_on="recorded_at",
    appended=True,
)

# The latest closed date when a message arrived, and the number of daily cutoffs left until its own date closes.
_LAST_CLOSED_DATE = f"date({add_hours('ingested_at', -24 - CLOSING_HOUR_UTC)})"
_CLOSINGS_LEFT = f"datediff(date(recorded_at), {_LAST_CLOSED_DATE})"
_IS_LATE = f"{_CLOSINGS_LEFT} <= 0"


def start_daily_close(
    messages: DataFrame,
    cities: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append each day's summary when it closes, and route messages for closed days to the late readings table."""

    def publish_batch(batch: DataFrame, load_id: str) -> None:
        with cached(batch):
            warehouse[LATE_READINGS].append_once(batch.filter(_IS_LATE), load_id)
            on_time_readings = round_metrics(batch.filter(f"NOT {_IS_LATE}"))
            warehouse[CLOSED_DAYS].append_once(
                summarise_days(select_staging_columns(on_time_readings)), load_id
            )

    readings = message_readings(validate_messages(messages, cities))
    output_stream = _deduplicate_at_daily_close(readings).unionByName(
        readings.filter(_IS_LATE)
    )
    with state_store_per_core(messages.sparkSession):
        return start_job(
            output_stream,
            warehouse,
            "daily_close",
            publish_batch,
            trigger,
            appends_to=[LATE_READINGS],
        )


def _deduplicate_at_daily_close(readings: DataFrame) -> DataFrame:
    """Emit the latest on-time message for each hour in the micro-batch that closes its day.

    The event-time column ``tick`` advances once a day, at the cutoff. Each message opens a session window from
    the previous cutoff to the one that closes its day, so an hour's duplicates are partially aggregated before
    the shuffle and merged into one state row. When the watermark reaches that cutoff, Spark emits all of the
    day's hours and evicts their state. Late messages advance the watermark, but their sessions have a
    non-positive gap duration and are dropped.
    """
    struct_fields = (
        "ingested_at",
        "message_id",
        "country",
        "latitude",
        "longitude",
        *READING_VALUES,
    )
    return (
        readings.selectExpr(
            "*", f"timestamp_seconds(unix_date({_LAST_CLOSED_DATE}) * 86400L) AS tick"
        )
        .withWatermark("tick", "0 seconds")
        .groupBy(
            *HOUR_KEY,
            F.session_window(
                "tick", F.make_interval(hours=F.expr(f"24 * {_CLOSINGS_LEFT}"))
            ),
        )
        .agg(*aliased_columns(winner=f"max(struct({comma_separated(struct_fields)}))"))
        .selectExpr(*HOUR_KEY, "winner.*")
    )
