"""Entry points for the batch jobs that run on the tables in a data directory.

Each job runs in a new temporary warehouse and returns its output. The data directory is read-only: jobs that
append to a store start from a copy partitioned by month.
"""

import zlib
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.expressions import literal
from skyledger.marts.catalog import stored_marts
from skyledger.marts.daily import DAILY, daily_from_raw
from skyledger.marts.extreme import EXTREME, find_extreme_days
from skyledger.marts.profile import PROFILE
from skyledger.marts.publishing import data_dictionary, publish_catalog
from skyledger.marts.staging import STAGING_VIEW, publish_staging
from skyledger.marts.weekly import WEEK_KEY, WEEKLY
from skyledger.operators.changes import with_change_type
from skyledger.operators.days import touched_days
from skyledger.plans import ingest
from skyledger.plans.backfill import backfill, gap_requests
from skyledger.plans.compaction import COMPACTED, write_compacted_copy
from skyledger.plans.daily_job import RUN_LOG, DailyRun, pending_dates
from skyledger.plans.identities import merge_identities
from skyledger.plans.incremental import alert_changes, refresh_marts
from skyledger.plans.landing import outcomes_by_city
from skyledger.plans.rebuild import model_coverage, rebuild_marts, transform
from skyledger.plans.recovery import derive_audit_trail, rebuild_from_audit, repair_raw
from skyledger.schemas import AUDIT_READINGS, DAY_KEY, LOCATION_KEY, RAW_READINGS
from skyledger.session import cached, materialize
from skyledger.sources.inputs import (
    import_stores,
    raw_location,
    read_audit,
    read_cities,
    read_raw,
    read_responses,
)
from skyledger.sources.responses import accepted_readings, validate_responses
from skyledger.sources.stores import (
    AUDIT,
    RAW,
    IS_NOT_IMPORTED,
    first_writes,
    import_audit,
    import_raw,
)
from skyledger.sources.tables import MONTH, TableLayout, Warehouse

LANDED_LOAD_ID = "landed"
RUN_DATE = date(2025, 3, 1)
RECOVERY_TIME = datetime(2025, 3, 1)
LOAD_CUTOFF = datetime(2025, 2, 28)
BACKFILL_START = date(2024, 10, 1)
BACKFILL_END = date(2025, 1, 29)
RETRY_PAUSE_SECONDS = 1.0


def fetch_outcomes(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Summarise the fetch results for each listed city on the run date.

    Returns one row per city. Cities with no readings are flagged so that only those are retried.
    """
    return outcomes_by_city(*_read_responses_and_cities(spark, data_dir), run_date)


def backfill_requests(
    spark: SparkSession, data_dir: str, next_run: date = RUN_DATE
) -> DataFrame:
    """Build the API requests needed to backfill gaps older than the daily fetch window.

    Returns one date range per listed city and month, ready for the fetch job.
    """
    return gap_requests(
        read_raw(spark, data_dir), read_cities(spark, data_dir), next_run
    )


def response_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine landed responses that fail validation.

    Returns one row per rejected response with its first error. The quarantine also keeps the payload for debugging.
    """
    warehouse = Warehouse.in_scratch(spark)
    ingest.quarantine_rejected(
        warehouse,
        validate_responses(*_read_responses_and_cities(spark, data_dir)),
        LANDED_LOAD_ID,
    )
    return (
        warehouse[ingest.QUARANTINE]
        .read()
        .select("response_id", "city", "fetched_at", "reason")
    )


def response_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the accepted responses into readings ready to load into the stores.

    Returns one unrounded row per response and timestamp, with the country and coordinates from the city list.
    """
    return accepted_readings(
        validate_responses(*_read_responses_and_cities(spark, data_dir))
    )


def audit_insert_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the landed readings into the audit trail, skipping (city, hour) keys that already exist.

    Returns the first write for each city and hour; ``inserted`` flags the new rows. Existing duplicates remain
    in the audit trail.
    """
    warehouse = Warehouse.in_scratch(spark)
    import_audit(warehouse, read_audit(spark, data_dir))
    with cached(
        validate_responses(*_read_responses_and_cities(spark, data_dir))
    ) as validated:
        ingest.insert_into_audit(
            warehouse, accepted_readings(validated), LANDED_LOAD_ID
        )
    return first_writes(warehouse[AUDIT].scan()).selectExpr(
        *AUDIT_READINGS.names, f"{IS_NOT_IMPORTED} AS inserted"
    )


def raw_versioned_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all landed readings to the raw store as new versions, without deduplicating.

    Returns the full store with each row's month. Resolving conflicts at read time keeps loads cheap.
    """
    warehouse = Warehouse.in_scratch(spark)
    import_raw(warehouse, read_raw(spark, data_dir))
    ingest.append_to_raw(warehouse, response_readings(spark, data_dir), LANDED_LOAD_ID)
    return warehouse[RAW].scan().select(*RAW_READINGS.names, MONTH)


def ingest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion only, writing to the quarantine, the audit trail and the raw store in that order.

    Returns one row per listed city with accepted, rejected and inserted counts, and the resulting store totals.
    """
    warehouse = _warehouse_with_stores(spark, data_dir)
    responses, cities = _read_responses_and_cities(spark, data_dir)
    ingest.ingest(warehouse, responses, cities, LANDED_LOAD_ID)
    return ingest.build_load_report(warehouse, responses, cities, LANDED_LOAD_ID)


def first_run_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap an empty warehouse.

    Creates the stores, loads the landed responses, builds the four marts and returns the daily mart.
    """
    warehouse = Warehouse.in_scratch(spark)
    ingest.create_stores(warehouse)
    ingest.ingest(
        warehouse, *_read_responses_and_cities(spark, data_dir), LANDED_LOAD_ID
    )
    transform(warehouse)
    return warehouse[DAILY].read()


def marts_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transformation only: staging, the daily mart, then the three downstream marts.

    Returns the row count and date range per model and city.
    """
    warehouse = Warehouse.in_scratch(spark)
    raw = read_raw(spark, data_dir)
    staged = publish_staging(raw, bulk=True)
    transform(warehouse, raw, layers=["marts"])
    return model_coverage({STAGING_VIEW: staged, **stored_marts(warehouse)})


def catalog_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts and register them and staging in the catalog, with descriptions, for SQL access.

    Returns the data dictionary: one row per model and column. Each data directory gets its own schemas.
    """
    warehouse = Warehouse.in_scratch(spark)
    rebuild_marts(warehouse, read_raw(spark, data_dir))
    prefix = f"weather_{zlib.crc32(data_dir.encode()):08x}"
    return data_dictionary(
        spark, publish_catalog(warehouse, prefix, raw_location(spark, data_dir))
    )


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline: ingest the landed responses, then build and test the marts.

    Returns key metrics per city and country from all four marts, and the number of failed tests.
    """
    warehouse = _warehouse_with_stores(spark, data_dir)
    run = DailyRun(warehouse, data_dir, retry_pause_seconds=RETRY_PAUSE_SECONDS)
    run.execute()
    return run.city_report()


def daily_run_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline on existing marts, recomputing only the days affected by the load.

    Returns the same metrics as :func:`daily_run`. Schedule this variant once the history is large.
    """
    warehouse = _warehouse_with_stores(spark, data_dir)
    transform(warehouse)
    run = DailyRun(
        warehouse, data_dir, incremental=True, retry_pause_seconds=RETRY_PAUSE_SECONDS
    )
    run.execute()
    return run.city_report()


def daily_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery, running each fetch date in order and logging row counts after each run.

    The last run is stopped between the audit and raw writes, restarted and then rerun. Its counts must match
    those of an uninterrupted run.
    """
    warehouse = _warehouse_with_stores(spark, data_dir)
    run_dates = pending_dates(warehouse, data_dir)
    for run_date in run_dates:
        run = DailyRun(
            warehouse, data_dir, run_date, retry_pause_seconds=RETRY_PAUSE_SECONDS
        )
        if run_date == run_dates[-1]:
            run.execute(stop_after="audit")
            run.execute()
        run.execute()
        run.log_row_counts()
    return warehouse[RUN_LOG].prepare().read()


def history_backfill(
    spark: SparkSession,
    data_dir: str,
    start_date: date = BACKFILL_START,
    end_date: date = BACKFILL_END,
) -> DataFrame:
    """Backfill historical dates from the landed responses without a full rebuild.

    Returns the refreshed daily rows; ``is_new_day`` flags days that previously had no readings.
    """
    warehouse = _warehouse_with_stores(spark, data_dir)
    warehouse[DAILY].replace(daily_from_raw(read_raw(spark, data_dir), bulk=True))
    return backfill(
        warehouse, *_read_responses_and_cities(spark, data_dir), start_date, end_date
    )


def raw_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compacted copy of the raw table, dropping superseded versions to save space and speed up staging.

    Returns one row per city and hour; ``merged_rows`` is the number of source rows it replaces.
    """
    warehouse = Warehouse.in_scratch(spark)
    write_compacted_copy(warehouse, read_raw(spark, data_dir))
    return warehouse[COMPACTED].scan().select(*RAW_READINGS.names, MONTH, "merged_rows")


def first_version_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the audit trail from the versions in the raw store.

    Returns the earliest version that fits the audit trail's data types for each city and hour.
    """
    return derive_audit_trail(Warehouse.in_scratch(spark), read_raw(spark, data_dir))


def audit_reprocess(
    spark: SparkSession, data_dir: str, run_time: datetime = RECOVERY_TIME
) -> DataFrame:
    """Restore the raw store and the marts from the audit trail alone.

    Returns the daily mart, rebuilt from the first-written values for each hour.
    """
    warehouse = Warehouse.in_scratch(spark)
    rebuild_from_audit(warehouse, read_audit(spark, data_dir), run_time)
    return warehouse[DAILY].read()


def store_repair(
    spark: SparkSession, data_dir: str, run_time: datetime = RECOVERY_TIME
) -> DataFrame:
    """Repair partial loads that failed between the audit and raw writes.

    Appends the audit readings missing from the raw store and returns them.
    """
    warehouse = Warehouse.in_scratch(spark)
    import_raw(warehouse, read_raw(spark, data_dir))
    return repair_raw(warehouse, read_audit(spark, data_dir), run_time)


def city_identity_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map readings with variant spellings or outdated countries or coordinates to their canonical city.

    Returns the rebuilt daily mart; ``repaired_rows`` counts the raw rows that changed.
    """
    return merge_identities(
        Warehouse.in_scratch(spark),
        read_raw(spark, data_dir),
        read_cities(spark, data_dir),
    )


def daily_summary_incremental(
    spark: SparkSession, data_dir: str, cutoff: datetime = LOAD_CUTOFF
) -> DataFrame:
    """Incrementally update the daily mart with the data loaded since ``cutoff``.

    Returns the full mart; ``change_type`` identifies inserted and updated rows.
    """
    return with_change_type(
        *_mart_before_and_after_update(spark, data_dir, cutoff, DAILY), DAY_KEY
    )


def weekly_trends_incremental(
    spark: SparkSession, data_dir: str, cutoff: datetime = LOAD_CUTOFF
) -> DataFrame:
    """Incrementally update the weekly mart with the data loaded since ``cutoff``.

    Returns the full mart with a ``change_type``. A week without new readings can also change, because its trends
    depend on earlier weeks.
    """
    return with_change_type(
        *_mart_before_and_after_update(spark, data_dir, cutoff, WEEKLY), WEEK_KEY
    )


def city_profile_incremental(
    spark: SparkSession, data_dir: str, cutoff: datetime = LOAD_CUTOFF
) -> DataFrame:
    """Incrementally update profiles built before ``cutoff``, using daily rows rather than the hourly history.

    Returns the full mart; ``change_type`` identifies inserted and updated rows.
    """
    return with_change_type(
        *_mart_before_and_after_update(spark, data_dir, cutoff, PROFILE), LOCATION_KEY
    )


def extreme_days_incremental(
    spark: SparkSession, data_dir: str, cutoff: datetime = LOAD_CUTOFF
) -> DataFrame:
    """Update the extreme-day mart with the data loaded since ``cutoff`` and report alert changes for subscribers.

    Returns one row per day whose alert was raised, withdrawn, escalated or eased, with the old and new scores.
    """
    return alert_changes(
        *_mart_before_and_after_update(spark, data_dir, cutoff, EXTREME)
    )


def _mart_before_and_after_update(
    spark: SparkSession, data_dir: str, cutoff: datetime, mart: TableLayout
) -> tuple[DataFrame, DataFrame]:
    """Build the mart from versions loaded before ``cutoff``, apply the later ones, and return both snapshots."""
    warehouse = Warehouse.in_scratch(spark)
    raw = read_raw(spark, data_dir)
    is_before_cutoff = f"ingested_at < {literal(cutoff)}"
    if mart == EXTREME:
        warehouse[EXTREME].replace(
            find_extreme_days(daily_from_raw(raw.filter(is_before_cutoff), bulk=True))
        )
    else:
        rebuild_marts(
            warehouse,
            raw.filter(is_before_cutoff),
            derived=[] if mart == DAILY else [mart],
        )
    before = materialize(warehouse[mart].read(), "before-update")
    with touched_days(raw.filter(f"NOT {is_before_cutoff}")) as affected_days:
        refresh_marts(warehouse, affected_days, raw, since=cutoff)
    return before, warehouse[mart].read()


def _read_responses_and_cities(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_responses(spark, data_dir), read_cities(spark, data_dir)


def _warehouse_with_stores(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.in_scratch(spark)
    import_stores(warehouse, data_dir)
    return warehouse
