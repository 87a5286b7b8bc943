"""Live feed health monitoring: arrival delays and gaps in each city's activity."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.expressions import as_column_map, aliased_columns, window_spec
from skyledger.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    truncate_to_hour,
    hours_between,
    micros_between,
    observation_time_to_utc,
)
from skyledger.operators.ranking import keep_top_per_group
from skyledger.operators.series import number_sessions
from skyledger.quality.freshness import WARN_AFTER_HOURS, freshness_status
from skyledger.schemas import DOUBLE, LONG, STRING, TIMESTAMP, schema
from skyledger.session import cached
from skyledger.sources.messages import validate_messages, message_readings
from skyledger.sources.tables import TableLayout, Warehouse
from skyledger.streaming.runner import (
    AVAILABLE_NOW,
    Trigger,
    start_job,
    state_store_per_core,
)

LATENESS = TableLayout(
    name="feed_lateness",
    schema=schema(
        country=STRING,
        window_start=TIMESTAMP,
        message_count=LONG,
        late_count=LONG,
        early_count=LONG,
        mean_delay_seconds=DOUBLE,
        max_delay_seconds=DOUBLE,
    ),
    order_by=("country", "window_start"),
    split_on="window_start",
)

# Per-city activity sessions with no gap over the freshness threshold. Unknown senders are grouped under a null city.
ACTIVITY_SESSIONS = TableLayout(
    "feed_contacts",
    schema(city=STRING, first_at=TIMESTAMP, last_at=TIMESTAMP),
    ("city", "first_at"),
)

SILENCES = TableLayout(
    name="feed_silences",
    schema=schema(
        city=STRING,
        silent_from=TIMESTAMP,
        resumed_at=TIMESTAMP,
        silent_hours=DOUBLE,
        status=STRING,
    ),
    order_by=("city", "silent_from"),
)


def start_lateness(
    messages: DataFrame,
    cities: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain delay statistics per country and observation hour. Delays over an hour are late; negative ones, early.

    There is no watermark, because it would drop the late messages being measured. The state is one small row
    per country and hour, regardless of the number of cities and messages.
    """
    delay = micros_between(observation_time_to_utc("recorded_at"), "ingested_at")
    aggregates = aliased_columns(
        message_count="count(*)",
        late_count=f"count_if({delay} > {MICROS_PER_HOUR})",
        early_count=f"count_if({delay} < 0)",
        mean_delay_seconds=f"avg({delay}) / {MICROS_PER_SECOND}",
        max_delay_seconds=f"max({delay}) / {MICROS_PER_SECOND}",
    )
    readings = message_readings(validate_messages(messages, cities))
    stats = readings.groupBy(
        "country", *aliased_columns(window_start=truncate_to_hour("recorded_at"))
    ).agg(*aggregates)

    def upsert_batch(updates: DataFrame, _load_id: str) -> None:
        table = warehouse[LATENESS].prepare()
        with cached(updates):
            if dates := table.dates_of(updates):
                # Counts only increase, so the row with the higher count is the newer one.
                combined = table.read(dates).unionByName(updates)
                table.replace(
                    keep_top_per_group(
                        combined, LATENESS.order_by, ["message_count DESC"]
                    ),
                    dates,
                )

    with state_store_per_core(messages.sparkSession):
        return start_job(
            stats, warehouse, "lateness", upsert_batch, trigger, output_mode="update"
        )


def start_silence_watch(
    messages: DataFrame,
    cities: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Apply the freshness rule to each city's messages, regardless of payload.

    The latest message from any sender defines the current time, so ongoing gaps are reported too. Merging a
    batch into the activity sessions is idempotent, so retries are safe.
    """
    time_bounds = aliased_columns(first_at="min(first_at)", last_at="max(last_at)")

    def process_batch(batch: DataFrame, _load_id: str) -> None:
        activity = (
            batch.groupBy(*aliased_columns(sender="city", heard_on="date(received_at)"))
            .agg(
                *aliased_columns(
                    first_at="min(received_at)", last_at="max(received_at)"
                )
            )
            .join(cities.selectExpr("city AS sender", "city"), "sender", "left")
            .groupBy("city", "heard_on")
            .agg(*time_bounds)
        )
        table = warehouse[ACTIVITY_SESSIONS].prepare()
        sessions = number_sessions(
            table.read().union(ACTIVITY_SESSIONS.conform(activity)),
            ["city"],
            WARN_AFTER_HOURS,
        )
        table.replace(sessions.groupBy("city", "session").agg(*time_bounds))
        warehouse[SILENCES].replace(_find_silences(table.read()))

    return start_job(
        messages.select("city", "received_at"),
        warehouse,
        "silences",
        process_batch,
        trigger,
    )


def _find_silences(sessions: DataFrame) -> DataFrame:
    gap_bounds = aliased_columns(
        silent_from="last_at",
        resumed_at=f"lead(first_at) OVER {window_spec(['city'], 'first_at')}",
    )
    return (
        sessions.filter("city IS NOT NULL")
        .select(
            "city",
            *gap_bounds,
            sessions.selectExpr("max(last_at)").scalar().alias("newest_at"),
        )
        .withColumns(
            as_column_map(
                silent_hours=hours_between(
                    "silent_from", "coalesce(resumed_at, newest_at)"
                )
            )
        )
        .withColumns(as_column_map(status=freshness_status("silent_hours")))
        .filter(f"silent_hours > {WARN_AFTER_HOURS}")
    )
