"""Registry of built-in queries and warehouse tables, keyed by name."""

import inspect

from skyledger.analytics import queries as analytics
from skyledger.marts import queries as marts
from skyledger.marts.catalog import MARTS
from skyledger.marts.staging import publish_staging
from skyledger.models import queries as models
from skyledger.plans import queries as plans
from skyledger.plans.daily_job import RUN_LOG
from skyledger.plans.ingest import QUARANTINE
from skyledger.quality import queries as quality
from skyledger.quality.suite import RESULTS
from skyledger.sources.stores import AUDIT, RAW, READING_QUARANTINE
from skyledger.sources.tables import DAY, LOAD_ID, Table, Warehouse
from skyledger.streaming import queries as streaming
from skyledger.streaming.alerts import EXTREME_ALERTS, RAIN_ALERTS
from skyledger.streaming.daily_close import CLOSED_DAYS, LATE_READINGS
from skyledger.streaming.feed import CURRENT_READINGS, FEED_QUARANTINE, FEED_READINGS
from skyledger.streaming.monitoring import ACTIVITY_SESSIONS, LATENESS, SILENCES

# Each query takes a Spark session and a data directory.
QUERIES = {
    name: function
    for module in (marts, plans, quality, analytics, models, streaming)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

_BATCH_TABLES = (RAW, AUDIT, QUARANTINE, READING_QUARANTINE, *MARTS, RESULTS, RUN_LOG)
_FEED_TABLES = (
    FEED_READINGS,
    FEED_QUARANTINE,
    CURRENT_READINGS,
    CLOSED_DAYS,
    LATE_READINGS,
)
_MONITORING_TABLES = (
    EXTREME_ALERTS,
    RAIN_ALERTS,
    LATENESS,
    ACTIVITY_SESSIONS,
    SILENCES,
)
TABLES = {
    layout.name: layout
    for layout in (*_BATCH_TABLES, *_FEED_TABLES, *_MONITORING_TABLES)
}


def list_stored_tables(warehouse: Warehouse) -> list[Table]:
    """Return the registered tables that exist in the warehouse."""
    tables = [warehouse[layout] for layout in TABLES.values()]
    return [table for table in tables if table.exists()]


def register_views(warehouse: Warehouse) -> None:
    """Register each stored table as a temporary view under its name, plus a staging view over the raw table.

    Partitioned tables keep their month column, so filtering on ``record_yyyymm`` enables partition pruning.
    """
    for table in list_stored_tables(warehouse):
        table.scan().drop(LOAD_ID, DAY).createOrReplaceTempView(table.layout.name)
        if table.layout == RAW:
            publish_staging(table.read())
