"""Entry points for the deployed streaming jobs: each streams an input table's directory into a warehouse.

A table supports one writer at a time. Both ``responses`` and ``feed-audit`` write the audit trail, while
``responses``, ``versions`` and the daily run write the raw store. Jobs that share a table must not run
concurrently on the same warehouse. The city list is read at startup, so restart the jobs after adding a city.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skyledger.marts.staging import stage
from skyledger.sources.inputs import read_cities
from skyledger.sources.stores import RAW
from skyledger.sources.tables import Warehouse
from skyledger.streaming import alerts, feed
from skyledger.streaming.daily_close import start_daily_close
from skyledger.streaming.loads import start_daily_summary, start_response_ingest
from skyledger.streaming.monitoring import start_lateness, start_silence_watch
from skyledger.streaming.runner import Trigger, stream_input


def load_responses(
    warehouse: Warehouse, data_dir: str, trigger: Trigger
) -> StreamingQuery:
    """Load responses into the raw and audit stores as they arrive."""
    return start_response_ingest(
        *_read_ordered_inputs(warehouse, data_dir, "api_responses"), warehouse, trigger
    )


def load_versions(
    warehouse: Warehouse, data_dir: str, trigger: Trigger
) -> StreamingQuery:
    """Append raw versions to the raw store as they arrive, and refresh the marts."""
    return start_daily_summary(
        stream_input(warehouse.spark, data_dir, RAW.name), warehouse, trigger
    )


def follow_feed(
    warehouse: Warehouse, data_dir: str, trigger: Trigger
) -> StreamingQuery:
    """Store or quarantine live messages, and update the extreme weather and rain alerts."""
    steps = [
        feed.store_readings,
        feed.quarantine_messages,
        alerts.update_extreme_alerts,
        alerts.update_rain_alerts,
    ]
    return feed.start_feed(
        *_read_unordered_inputs(warehouse, data_dir), warehouse, steps, "feed", trigger
    )


def keep_current(
    warehouse: Warehouse, data_dir: str, trigger: Trigger
) -> StreamingQuery:
    """Upsert live messages into the current readings table, which is seeded from staging."""
    if warehouse[RAW].exists() and not warehouse[feed.CURRENT_READINGS].exists():
        feed.seed_current(warehouse, stage(warehouse[RAW].read()))
    return feed.start_feed(
        *_read_unordered_inputs(warehouse, data_dir),
        warehouse,
        [feed.upsert_current],
        "latest",
        trigger
    )


def audit_feed(warehouse: Warehouse, data_dir: str, trigger: Trigger) -> StreamingQuery:
    """Add the first live message of each new hour to the audit trail."""
    return feed.start_feed(
        *_read_ordered_inputs(warehouse, data_dir),
        warehouse,
        [feed.audit_messages],
        "audit",
        trigger
    )


def close_days(warehouse: Warehouse, data_dir: str, trigger: Trigger) -> StreamingQuery:
    """Publish each day's summary once, at 06:00 UTC the following day."""
    return start_daily_close(
        *_read_ordered_inputs(warehouse, data_dir), warehouse, trigger
    )


def watch_lateness(
    warehouse: Warehouse, data_dir: str, trigger: Trigger
) -> StreamingQuery:
    """Maintain arrival delay statistics for live messages."""
    return start_lateness(
        *_read_unordered_inputs(warehouse, data_dir), warehouse, trigger
    )


def watch_silences(
    warehouse: Warehouse, data_dir: str, trigger: Trigger
) -> StreamingQuery:
    """Report cities whose feed has been inactive for longer than the freshness threshold."""
    return start_silence_watch(
        *_read_ordered_inputs(warehouse, data_dir), warehouse, trigger
    )


STREAMING_JOBS = {
    "responses": load_responses,
    "versions": load_versions,
    "feed": follow_feed,
    "feed-latest": keep_current,
    "feed-audit": audit_feed,
    "daily-close": close_days,
    "lateness": watch_lateness,
    "silences": watch_silences,
}


def _read_unordered_inputs(
    warehouse: Warehouse, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the feed stream, read in size-limited batches, and the cities table."""
    return stream_input(warehouse.spark, data_dir, "reading_feed"), read_cities(
        warehouse.spark, data_dir
    )


def _read_ordered_inputs(
    warehouse: Warehouse, data_dir: str, table: str = "reading_feed"
) -> tuple[DataFrame, DataFrame]:
    """Return a stream of ``table`` and the cities table. Each batch reads all available data to keep arrival order."""
    return stream_input(
        warehouse.spark, data_dir, table, batch_bytes=None
    ), read_cities(warehouse.spark, data_dir)
