"""Data skew tests: a hot key must not change query results or be processed by a single task."""

import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.analytics.geography import cluster_rain_systems
from skyledger.catalog import QUERIES
from skyledger.marts.daily import daily_from_raw
from skyledger.quality import revisions
from skyledger.quality.findings import identity_conflicts
from skyledger.quality.queries import forecast_error_by_lead
from skyledger.sources.inputs import read_raw
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    at,
    run_reference_query,
    get_query_plan,
    run_queries,
    make_raw_row,
    write_input_tables,
)

PER_CITY_QUERIES = [
    "weekly_trends",
    "daily_summary_as_of",
    "raw_compaction",
    "revision_history",
    "load_change_counts",
    "suspect_readings",
    "rain_events",
    "peak_rain_accumulations",
]


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    """Write the edge-case raw table, skewed so that a third of all rows are versions of a single hour."""
    rng = random.Random(3)
    raw_rows = make_edge_case_tables()["raw_weather"]
    load_times = [
        at("2025-02-10 23:50", rng.randrange(2400) / 3600)
        for _ in range(len(raw_rows) // 2)
    ]
    hot_key_rows = [
        make_raw_row("2025-02-10", time, temperature_c=rng.choice([None] + [20.0] * 30))
        for time in load_times
    ]
    return write_input_tables(
        tmp_path_factory.mktemp("skewed"), raw_weather=raw_rows + hot_key_rows
    )


@pytest.fixture(scope="module")
def results(spark, skewed_dir):
    return run_queries(spark, [(name, skewed_dir) for name in PER_CITY_QUERIES])


@pytest.mark.parametrize("name", PER_CITY_QUERIES)
def test_query_matches_reference_with_skewed_city(results, skewed_dir, name):
    assert_same_rows(
        results[name, skewed_dir].result(), run_reference_query(name, skewed_dir)
    )


@pytest.mark.parametrize("name", ["revision_history", "load_change_counts"])
@pytest.mark.parametrize("limit", [0, 100])
def test_splitting_skewed_days_by_minute_preserves_results(
    spark, skewed_dir, monkeypatch, name, limit
):
    monkeypatch.setattr(revisions, "CROWDED_DAY_ROWS", limit)
    assert_same_rows(
        QUERIES[name](spark, skewed_dir).toArrow(),
        run_reference_query(name, skewed_dir),
    )


def test_superseded_versions_are_dropped_before_first_shuffle(spark, skewed_dir):
    plan = get_query_plan(daily_from_raw(read_raw(spark, skewed_dir)))
    assert "row_number(), 1, Partial" in plan.rpartition("Exchange")[2]


def test_hourly_rows_are_never_broadcast(spark, odd_dir):
    assert "Broadcast" not in get_query_plan(forecast_error_by_lead(spark, odd_dir))


@pytest.fixture
def without_broadcast(spark):
    """Return a session with auto-broadcast disabled, where a few thousand rows exceed the AQE skew threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    return session


def assert_group_spread_across_tasks(
    df: DataFrame, size_column: str, group_size: int
) -> None:
    """Assert that all ``group_size`` rows report the group's size and each task produced fewer than half of them."""
    actual = df.withColumn("task", F.spark_partition_id()).toPandas()
    assert actual[size_column].tolist() == [group_size] * group_size
    assert actual["task"].value_counts().max() < group_size / 2


def test_large_rain_system_is_split_across_tasks(without_broadcast):
    location_exprs = (
        "string(id) AS city",
        "'North' AS country",
        "if(id = 0, 2D, 1D) AS lat",
        "30D AS lon",
    )
    cities_df = without_broadcast.range(9000).selectExpr(*location_exprs)
    daily_df = cities_df.selectExpr(
        "city",
        "country",
        "DATE '2025-01-01' AS record_date",
        "30D AS total_precipitation_mm",
    )
    assert_group_spread_across_tasks(
        cluster_rain_systems(daily_df, cities_df), "system_size", 9000
    )


def test_city_with_drifting_coordinates_is_split_across_tasks(without_broadcast):
    location_exprs = (
        "'Alba' AS city",
        "'North' AS country",
        "id / 1e6 AS latitude",
        "30D AS longitude",
    )
    raw_df = without_broadcast.range(9000).selectExpr(
        *location_exprs, "TIMESTAMP_NTZ '2025-01-01' AS ingested_at"
    )
    assert_group_spread_across_tasks(identity_conflicts(raw_df), "identity_count", 9000)
