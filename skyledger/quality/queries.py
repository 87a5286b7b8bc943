"""Entry points for the data quality checks that run on the tables in a data directory."""

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from skyledger.marts.catalog import DERIVED_MARTS
from skyledger.marts.daily import DAILY, daily_from_raw, read_daily
from skyledger.marts.profile import profile_cities
from skyledger.marts.staging import stage
from skyledger.marts.weekly import summarise_weeks
from skyledger.quality import (
    coverage,
    findings,
    freshness,
    layers,
    reconciliation,
    revisions,
)
from skyledger.quality.suite import record_results
from skyledger.session import materialize
from skyledger.sources.inputs import read_audit, read_cities, read_raw
from skyledger.sources.stores import audit_as_raw
from skyledger.sources.tables import Warehouse

CHECK_TIMES = (
    datetime(2025, 3, 1, 6),
    datetime(2025, 3, 2, 6),
    datetime(2025, 3, 3, 6),
)
NEXT_RUN = date(2025, 3, 1)


def quality_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data quality tests on staging and the four marts, then store and log the results.

    Returns one row for each of the 22 declared tests, with its failure count.
    """
    daily = materialize(read_daily(spark, data_dir), DAILY.name)
    marts = {
        DAILY.name: daily,
        **{mart.name: build(daily) for mart, build in DERIVED_MARTS.items()},
    }
    return record_results(
        Warehouse.in_scratch(spark), read_raw(spark, data_dir), marts
    ).results


def quality_failing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys responsible for test failures.

    Returns one row per model, test type, city and period that has failing rows.
    """
    daily = materialize(read_daily(spark, data_dir, "temperature_c"), DAILY.name)
    return findings.failing_keys(daily, summarise_weeks(daily), profile_cities(daily))


def unscored_extreme_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days that breach a threshold but raise no alert because another input to the score is null.

    Returns one row per day, listing the flags that are true and those that are null.
    """
    return findings.find_missed_extreme_days(read_daily(spark, data_dir))


def source_freshness(
    spark: SparkSession, data_dir: str, check_times: Sequence[datetime] = CHECK_TIMES
) -> DataFrame:
    """Check the freshness of the raw store to detect stalled loads.

    Returns one row per check time with the age of the latest load: a warning after 25 hours, an error after 49.
    """
    return freshness.table_freshness(read_raw(spark, data_dir), check_times)


def city_freshness(
    spark: SparkSession, data_dir: str, check_time: datetime = CHECK_TIMES[0]
) -> DataFrame:
    """Check freshness per city to detect stalled loads that the table-level check would miss.

    Returns one row per listed or stored city.
    """
    raw = read_raw(spark, data_dir)
    cities = read_cities(spark, data_dir)
    return freshness.freshness_by_city(raw, cities, check_time)


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts across the audit trail, the raw store and the daily mart to locate data loss.

    Returns one row per stored city name, including null.
    """
    audit = read_audit(spark, data_dir)
    raw = read_raw(spark, data_dir)
    return layers.count_layers(audit, raw, read_daily(spark, data_dir))


def label_frequency_top(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Preview weather label frequencies in staging for the first cities in alphabetical order."""
    return layers.label_frequencies(stage(read_raw(spark, data_dir)), limit)


def latest_daily_rows(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Preview the latest daily mart rows for the first cities in alphabetical order."""
    return layers.latest_days(read_daily(spark, data_dir), limit)


def unknown_code_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the weather codes missing from the label lookup and how often they occur.

    Returns one row per month and code labelled 'Unknown', with its share of the month's readings.
    """
    return findings.unknown_codes(stage(read_raw(spark, data_dir)))


def suspect_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely sensor faults that could trigger an alert.

    Returns one row per reading, metric and failed check: out of range, a spike, or stuck for at least 12 hours.
    """
    return findings.suspect_values(stage(read_raw(spark, data_dir)))


def city_identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cities that appear to be stored under more than one identity.

    Returns one row per spelling, country and coordinates, with usage statistics to help choose the canonical one.
    """
    return findings.identity_conflicts(read_raw(spark, data_dir))


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the audit trail with the raw store.

    Counts, per city and month, the hours that exist in only one store, match, or were revised after the first write.
    """
    return reconciliation.reconcile_stores(
        read_audit(spark, data_dir), stage(read_raw(spark, data_dir), by_day=False)
    )


def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the accuracy of audit trail values that were forecasts when first written.

    Returns bias, mean absolute error and root mean squared error against the final value, per metric and lead hour.
    """
    return reconciliation.forecast_errors(
        read_audit(spark, data_dir), stage(read_raw(spark, data_dir), by_day=False)
    )


def alert_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the accuracy of alerts raised from first-fetched values, which include forecasts.

    Returns hits, misses and false alarms against the current values, per country and threshold.
    """
    first_written = audit_as_raw(
        read_audit(spark, data_dir), datetime.combine(NEXT_RUN, time.min)
    )
    return reconciliation.verify_alerts(
        daily_from_raw(first_written, bulk=True), read_daily(spark, data_dir)
    )


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the revision history of each hourly reading, for tracing why a metric changed.

    Returns one row per city, hour and validity period; unchanged resends are only counted.
    """
    return revisions.value_history(read_raw(spark, data_dir))


def load_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changes picked up by refetching the rolling 31-day window.

    Returns one row per load date, with counts of first, revised, unchanged, surplus and unusable rows.
    """
    return revisions.changes_by_load_date(read_raw(spark, data_dir))


def metric_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each city's data completeness, overall and per metric.

    Returns one row per city and month from its first reading to its last, including empty months.
    """
    return coverage.monthly_completeness(stage(read_raw(spark, data_dir)))


def missing_hour_gaps(
    spark: SparkSession, data_dir: str, next_run: date = NEXT_RUN
) -> DataFrame:
    """Find gaps in each city's hourly time series.

    Returns one row per range of missing hours; ``needs_backfill`` flags those too old for the next daily fetch.
    """
    return coverage.find_gaps(read_raw(spark, data_dir), next_run)
