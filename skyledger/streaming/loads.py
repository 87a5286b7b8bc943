"""The batch jobs' work done continuously: loading responses as they land, and keeping the daily mart current."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skyledger.marts.daily import DAILY
from skyledger.operators.days import touched_days
from skyledger.plans.incremental import refresh_marts
from skyledger.plans.ingest import QUARANTINE, ingest
from skyledger.plans.rebuild import rebuild_marts
from skyledger.sources.stores import AUDIT, RAW
from skyledger.sources.tables import Warehouse
from skyledger.streaming.runner import AVAILABLE_NOW, Trigger, start_job


def start_response_ingest(
    responses: DataFrame,
    cities: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Run the ingestion job on each batch of landed responses."""

    def load(batch: DataFrame, load_id: str) -> None:
        ingest(warehouse, batch, cities, load_id)

    return start_job(
        responses,
        warehouse,
        "responses",
        load,
        trigger,
        appends_to=[QUARANTINE, AUDIT, RAW],
    )


def start_daily_summary(
    versions: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Append each batch of raw versions to the raw store and recompute the days that it touches.

    The daily mart is kept current, and so is any other mart that the warehouse has. An hour may be revised
    however late, so the state is the raw store itself: a state store would have to keep every hour for ever.
    """

    def update(batch: DataFrame, load_id: str) -> None:
        warehouse[RAW].append_once(batch, load_id, bulk=True)
        with touched_days(batch) as days:
            refresh_marts(warehouse, days)

    if warehouse[RAW].exists() and not warehouse[DAILY].exists():
        rebuild_marts(warehouse, warehouse[RAW].read(), derived=[])
    warehouse[DAILY].prepare()
    return start_job(
        versions, warehouse, "daily_summary", update, trigger, appends_to=[RAW]
    )
