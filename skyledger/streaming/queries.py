"""Run the streaming jobs until they have processed all available input in a data directory.

Each function returns the final state of its output. Order-sensitive jobs have their input replayed in arrival
order; the others read the input files directly. Every call starts with a new warehouse in scratch space; to
resume a job, call its ``start_`` function with your own warehouse.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.exact import round_float
from skyledger.functions.expressions import aliased_columns
from skyledger.marts.daily import DAILY
from skyledger.marts.staging import stage
from skyledger.operators.combine import never_broadcast, union_all
from skyledger.operators.versions import merge_versions
from skyledger.schemas import HOUR_KEY, LOCATION_KEY, RAW_READINGS, READING_VALUES
from skyledger.sources.inputs import read_audit, read_cities, read_raw
from skyledger.sources.stores import AUDIT, RAW, IS_NOT_IMPORTED, import_audit
from skyledger.sources.tables import TableLayout, Warehouse
from skyledger.streaming import alerts, feed, monitoring
from skyledger.streaming.daily_close import CLOSED_DAYS, start_daily_close
from skyledger.streaming.loads import start_daily_summary, start_response_ingest
from skyledger.streaming.runner import BATCH_BYTES, replay_in_order, stream_input


def stream_response_ingest(
    spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Ingest responses as they arrive, starting from empty stores.

    Returns one row per city and hour with its first and current versions.
    """
    warehouse = Warehouse.in_scratch(spark)
    start_query = partial(
        start_response_ingest, cities=read_cities(spark, data_dir), warehouse=warehouse
    )
    replay_in_order(spark, data_dir, "api_responses", start_query, batch_bytes)

    audit = _read_or_empty(warehouse, AUDIT).alias("audit")
    raw = merge_versions(_read_or_empty(warehouse, RAW)).alias("raw")
    version_columns = aliased_columns(
        version_count="raw.merged_rows",
        first_ingested_at="audit.ingested_at",
        audit_temperature_c="audit.temperature_c",
        last_ingested_at="raw.ingested_at",
        current_temperature_c=round_float("raw.temperature_c", 3),
    )
    return raw.join(never_broadcast(audit), list(HOUR_KEY)).select(
        *HOUR_KEY, *version_columns
    )


def stream_daily_summary(
    spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Maintain the daily mart from a stream of raw versions, including arbitrarily late corrections.

    Returns the mart, which matches a full rebuild.
    """
    warehouse = Warehouse.in_scratch(spark)
    start_daily_summary(
        stream_input(spark, data_dir, "raw_weather", batch_bytes), warehouse
    ).awaitTermination()
    return _read_or_empty(warehouse, DAILY)


def stream_feed_ingest(
    spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Ingest the live feed, storing valid messages as readings and quarantining the rest.

    Returns every message with its status.
    """
    warehouse = Warehouse.in_scratch(spark)
    _run_feed(
        warehouse, data_dir, batch_bytes, feed.store_readings, feed.quarantine_messages
    )
    accepted = _read_or_empty(warehouse, feed.FEED_READINGS).withColumnRenamed(
        "ingested_at", "received_at"
    )
    rejected = _read_or_empty(warehouse, feed.FEED_QUARANTINE).withColumnRenamed(
        "reason", "status"
    )
    return union_all(
        [rejected.drop("payload"), accepted.selectExpr("*", "'accepted' AS status")]
    )


def stream_feed_latest(
    spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Maintain a table of the latest reading for each hour, from staging and the live feed.

    Returns the table; ``from_feed`` flags the hours whose latest reading came from a feed message.
    """
    warehouse = Warehouse.in_scratch(spark)
    feed.seed_current(warehouse, stage(read_raw(spark, data_dir)))
    _run_feed(warehouse, data_dir, batch_bytes, feed.upsert_current)
    return _read_or_empty(warehouse, feed.CURRENT_READINGS).selectExpr(
        *LOCATION_KEY,
        "recorded_at",
        *READING_VALUES,
        "ingested_at",
        "message_id IS NOT NULL AS from_feed"
    )


def stream_feed_audit(
    spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Append to the audit trail from the live feed, inserting only the first message for each new hour.

    Returns the inserted rows.
    """
    warehouse = Warehouse.in_scratch(spark)
    cities = read_cities(spark, data_dir)
    import_audit(warehouse, read_audit(spark, data_dir))
    start_query = partial(
        feed.start_feed, cities=cities, warehouse=warehouse, steps=[feed.audit_messages]
    )
    replay_in_order(spark, data_dir, "reading_feed", start_query, batch_bytes)
    return (
        warehouse[AUDIT]
        .scan()
        .filter(IS_NOT_IMPORTED)
        .selectExpr("source_id AS message_id", *RAW_READINGS.names)
    )


def stream_daily_close(
    spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Publish final daily summaries at 06:00 UTC, for consumers that cannot handle corrections.

    Returns the closed days. Messages that miss their day's cutoff are written to a separate table.
    """
    warehouse = Warehouse.in_scratch(spark)
    start_query = partial(
        start_daily_close, cities=read_cities(spark, data_dir), warehouse=warehouse
    )
    replay_in_order(spark, data_dir, "reading_feed", start_query, batch_bytes)
    return _read_or_empty(warehouse, CLOSED_DAYS)


def stream_extreme_alerts(
    spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Raise extreme weather alerts from the live feed without waiting for the day to end.

    Returns the alerts that remain active after all corrections.
    """
    warehouse = Warehouse.in_scratch(spark)
    _run_feed(
        warehouse,
        data_dir,
        batch_bytes,
        feed.store_readings,
        alerts.update_extreme_alerts,
    )
    return _read_or_empty(warehouse, alerts.EXTREME_ALERTS)


def stream_rolling_rain_alerts(
    spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Raise heavy rain alerts from the live feed over sliding 24-hour windows, not just calendar days.

    Returns one row per city and window that still exceeds the threshold after all corrections.
    """
    warehouse = Warehouse.in_scratch(spark)
    _run_feed(
        warehouse, data_dir, batch_bytes, feed.store_readings, alerts.update_rain_alerts
    )
    return _read_or_empty(warehouse, alerts.RAIN_ALERTS).drop("record_date")


def stream_feed_lateness(
    spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Measure the live feed's delivery latency.

    Returns one row of delay statistics per country and observation hour.
    """
    warehouse = Warehouse.in_scratch(spark)
    cities = read_cities(spark, data_dir)
    messages = stream_input(spark, data_dir, "reading_feed", batch_bytes)
    monitoring.start_lateness(messages, cities, warehouse).awaitTermination()
    return _read_or_empty(warehouse, monitoring.LATENESS)


def stream_feed_silences(
    spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Detect senders that have been inactive for over 25 hours, without waiting for them to resume.

    Returns one row per gap; ``resumed_at`` is null while the gap is ongoing.
    """
    warehouse = Warehouse.in_scratch(spark)
    start_query = partial(
        monitoring.start_silence_watch,
        cities=read_cities(spark, data_dir),
        warehouse=warehouse,
    )
    replay_in_order(spark, data_dir, "reading_feed", start_query, batch_bytes)
    return _read_or_empty(warehouse, monitoring.SILENCES)


def _run_feed(
    warehouse: Warehouse, data_dir: str, batch_bytes: int, *steps: feed.Step
) -> None:
    spark = warehouse.spark
    messages = stream_input(spark, data_dir, "reading_feed", batch_bytes)
    cities = read_cities(spark, data_dir)
    feed.start_feed(messages, cities, warehouse, steps).awaitTermination()


def _read_or_empty(warehouse: Warehouse, layout: TableLayout) -> DataFrame:
    """Read a job's output table, returning an empty DataFrame if no batch wrote to it."""
    return warehouse[layout].prepare().read()
