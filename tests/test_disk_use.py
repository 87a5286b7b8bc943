"""Disk usage tests. Hourly rows are numerous and compress well, so jobs must minimise shuffles and keep tasks small."""

import json
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from skyledger import session
from skyledger.catalog import QUERIES
from skyledger.functions.times import week_start
from skyledger.marts.daily import DAILY, daily_from_raw
from skyledger.marts.staging import stage
from skyledger.operators.combine import semi_join
from skyledger.operators.days import touched_days, prune_superseded_versions
from skyledger.operators.repeats import MARK_SLOTS, split_possible_duplicates
from skyledger.plans.incremental import refresh_marts
from skyledger.plans.rebuild import rebuild_marts
from skyledger.sources.cities import attach_city_to_payloads
from skyledger.sources.inputs import read_cities, read_raw, read_responses
from skyledger.sources.responses import validate_responses
from skyledger.sources.stores import AUDIT, RAW, import_raw, insert_first_writes
from skyledger.streaming.runner import replay_in_order
from tests.support import (
    CITIES,
    assert_files_sorted,
    at,
    bag,
    list_parquet_files,
    make_input_df,
    payload,
    get_query_plan,
    make_response,
    values,
    make_raw_row,
    write_input_tables,
)

CITY_NAMES = [f"Town {i}" for i in range(20)]
STORED_HOURS = 28 * 24

# Maximum total rows each query may shuffle per stored hourly reading.
SHUFFLE_BUDGETS = {
    "revision_history": 1.2,
    "daily_run_restart": 2.2,
    "daily_run_incremental": 4.6,
    "daily_run": 2.2,
    "stream_daily_summary": 1.3,
    "history_backfill": 2,
    "load_change_counts": 1.2,
    "alert_verification": 0.5,
    "catalog_publish": 1.4,
    "daily_summary_incremental": 0.4,
    "quality_tests": 0.5,
    "weekly_trends_incremental": 0.4,
    "city_profile_incremental": 0.4,
    "marts_rebuild": 0.4,
    "audit_insert_ignore": 1.3,
    "extreme_days_incremental": 0.3,
    "daily_summary_as_of": 2.3,
    "city_identity_merge": 1.3,
    "audit_reprocess": 1.3,
    "ingest_run": 1.3,
}


def make_hourly_tables() -> dict[str, list[dict]]:
    """Build synthetic tables: four stored weeks, a late-arriving load of one more day, and responses covering both."""
    timestamps = [at("2025-01-01", hour) for hour in range(STORED_HOURS + 24)]
    existing_rows = [
        make_raw_row(ts, "2025-01-30", city=city)
        for city in CITY_NAMES
        for ts in timestamps[:STORED_HOURS]
    ]
    late_rows = [
        make_raw_row(ts, "2025-02-28 06:00", city=city)
        for city in CITY_NAMES
        for ts in timestamps[STORED_HOURS:]
    ]
    audit_rows = [
        {name: row[name] for name in ("city", "country", "recorded_at")}
        for row in existing_rows
    ]
    body = payload([ts.isoformat(timespec="minutes") for ts in timestamps])
    return {
        "cities": [
            {"city": city, "country": "North", "lat": 1.0, "lon": 30.0}
            for city in CITY_NAMES
        ],
        "raw_weather": existing_rows + late_rows,
        "audit_weather": [
            {**row, "id": i, "latitude": 1, "longitude": 30}
            for i, row in enumerate(audit_rows)
        ],
        "api_responses": [
            make_response(i, body, city=city) for i, city in enumerate(CITY_NAMES)
        ],
    }


@contextmanager
def event_log(spark, folder):
    """Write Spark's event log to ``folder`` for the jobs inside the block."""
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield
        sc.listenerBus().waitUntilEmpty(120_000)
    finally:
        sc.removeSparkListener(listener)
        listener.stop()


def count_shuffled_rows(spark, folder, action) -> int:
    with event_log(spark, folder):
        action()
    with (folder / "events").open() as log_file:
        task_metrics = [
            event["Task Metrics"]
            for event in map(json.loads, log_file)
            if "Task Metrics" in event
        ]
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
        for metrics in task_metrics
    )


@pytest.fixture(scope="module")
def shuffled_rows(spark, tmp_path_factory) -> Counter:
    tables = make_hourly_tables()
    log_dir = tmp_path_factory.mktemp("log")
    data_dirs = {
        name: write_input_tables(tmp_path_factory.mktemp(name), **tables)
        for name in SHUFFLE_BUDGETS
    }

    def run_query(name: str) -> None:
        # AQE would otherwise coalesce small shuffles into one partition, hiding how they distribute the rows.
        isolated_spark = spark.newSession()
        isolated_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
        spark.sparkContext.setLocalProperty("query", name)
        QUERIES[name](isolated_spark, data_dirs[name]).toArrow()

    with event_log(spark, log_dir), ThreadPoolExecutor(6) as pool:
        list(pool.map(run_query, data_dirs))

    query_by_stage, row_counts = {}, Counter()
    with (log_dir / "events").open() as log_file:
        for event in map(json.loads, log_file):
            if event["Event"] == "SparkListenerStageSubmitted":
                query_by_stage[event["Stage Info"]["Stage ID"]] = event[
                    "Properties"
                ].get("query")
            elif event["Event"] == "SparkListenerTaskEnd" and (
                metrics := event.get("Task Metrics")
            ):
                row_counts[query_by_stage.get(event["Stage ID"])] += metrics[
                    "Shuffle Write Metrics"
                ]["Shuffle Records Written"]
    return row_counts


@pytest.mark.parametrize("name", SHUFFLE_BUDGETS)
def test_query_stays_within_shuffle_budget(shuffled_rows, name):
    shuffle_ratio = shuffled_rows[name] / (len(CITY_NAMES) * STORED_HOURS)
    assert 0 < shuffle_ratio <= SHUFFLE_BUDGETS[name]


def test_reading_large_table_only_reduces_partition_size(spark, odd_dir, monkeypatch):
    isolated_spark = spark.newSession()
    max_bytes_key = "spark.sql.files.maxPartitionBytes"
    partitions_key = "spark.sql.shuffle.partitions"
    defaults = isolated_spark.conf.get(max_bytes_key), isolated_spark.conf.get(
        partitions_key
    )
    row_count = read_raw(isolated_spark, odd_dir).count()
    assert (
        isolated_spark.conf.get(max_bytes_key),
        isolated_spark.conf.get(partitions_key),
    ) == defaults

    monkeypatch.setattr(session, "READING_BYTES_PER_TASK", 512)
    assert read_raw(isolated_spark, odd_dir).count() == row_count
    assert isolated_spark.conf.get(max_bytes_key) == "512"
    assert int(isolated_spark.conf.get(partitions_key)) > int(defaults[1])

    isolated_spark.conf.set(max_bytes_key, "256b")
    isolated_spark.conf.set(partitions_key, 100_000)
    read_raw(isolated_spark, odd_dir)
    assert (
        isolated_spark.conf.get(max_bytes_key),
        isolated_spark.conf.get(partitions_key),
    ) == ("256b", "100000")


def test_staging_keeps_day_in_one_partition_and_preserves_timestamps(spark):
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    day_timestamps = [at("2025-03-09", hour) for hour in range(24)]
    edge_timestamps = [
        at(ts)
        for ts in (
            "0001-01-01",
            "1969-12-31 23:59:59.999999",
            "2025-03-10 02:30",
            "9999-12-31 23:59:59",
        )
    ]

    staged_df = stage(
        make_input_df(
            isolated_spark,
            "raw_weather",
            [make_raw_row(ts) for ts in (day_timestamps + edge_timestamps) * 2],
        )
    )

    assert values(staged_df, "recorded_at") == sorted(day_timestamps + edge_timestamps)
    row_partitions = values(
        staged_df.selectExpr("*", "spark_partition_id() AS task"), "recorded_at", "task"
    )
    assert (
        len(
            {
                partition_id
                for ts, partition_id in row_partitions
                if ts in day_timestamps
            }
        )
        == 1
    )


def test_only_days_with_duplicate_hours_are_split_out_for_shuffle(spark):
    rows = [
        make_raw_row(at("1969-12-30", hour), city=city)
        for hour in range(72)
        for city in "AB"
    ]
    raw_df = make_input_df(
        spark, "raw_weather", [*rows, make_raw_row("1969-12-31 05:00", city="B")]
    )
    possible_duplicates = bag(
        raw_df.filter("city = 'B' AND date(recorded_at) = DATE '1969-12-31'")
    )

    assert list(map(bag, split_possible_duplicates(raw_df))) == [
        bag(raw_df) - possible_duplicates,
        possible_duplicates,
    ]


@pytest.mark.parametrize("slots", [1, MARK_SLOTS])
def test_bulk_staging_matches_default_staging_despite_slot_collisions(
    spark, odd_dir, monkeypatch, slots
):
    monkeypatch.setattr("skyledger.operators.repeats.MARK_SLOTS", slots)
    raw_df = read_raw(spark, odd_dir)
    assert bag(stage(raw_df, bulk=True)) == bag(stage(raw_df))


@pytest.mark.parametrize(("broadcast_days", "dropped"), [(100, 72), (2, 72), (0, 0)])
def test_superseded_versions_are_pruned_only_for_fully_reloaded_days(
    spark, monkeypatch, broadcast_days, dropped
):
    monkeypatch.setattr("skyledger.operators.days.MAX_BROADCAST_DAYS", broadcast_days)
    hours = [at("2025-01-01", hour) for hour in range(96)]
    reloaded_at = at("2025-03-01")
    old_rows = [
        make_raw_row(ts, "2025-02-01", city=city)
        for ts in [*hours, at("2025-01-01 05:30"), None]
        for city in "AB"
    ]
    new_rows = [
        make_raw_row(ts, reloaded_at, city="A", temperature_c=-5.0)
        for ts in [*hours[:-1], at("2025-01-04 23:30")]
    ]
    raw_df = make_input_df(spark, "raw_weather", old_rows + new_rows)

    pruned_df = prune_superseded_versions(raw_df, reloaded_at)

    assert raw_df.count() - pruned_df.count() == dropped
    assert bag(stage(pruned_df, bulk=True)) == bag(stage(raw_df))
    assert "SortMergeJoin" not in get_query_plan(pruned_df)


@pytest.mark.parametrize(("enough_rows", "files"), [(10, 2), (1000, 1)])
def test_import_shuffles_only_to_avoid_small_files(
    spark, warehouse, monkeypatch, enough_rows, files
):
    monkeypatch.setattr("skyledger.sources.tables.BULK_FILE_ROWS", enough_rows)
    city_df = make_input_df(
        spark,
        "raw_weather",
        [make_raw_row(at("2025-01-20", -hour)) for hour in range(100)],
    ).coalesce(1)
    raw_df = city_df.union(
        city_df.selectExpr("'Brem' AS city", *city_df.columns[1:])
    ).repartitionByRange(2, "city")

    import_raw(warehouse, raw_df)

    assert bag(warehouse[RAW].read()) == bag(raw_df)
    assert len(list_parquet_files(warehouse[RAW].path)) == files
    assert_files_sorted(warehouse[RAW])


def test_audit_inserts_missing_hours_and_off_hour_readings_of_complete_days(
    spark, warehouse
):
    hours = [at("2025-01-01", hour) for hour in range(48)]
    existing_timestamps = [*hours[:-1], at("2025-01-01 05:30"), at("2025-01-02 23:30")]
    new_timestamps = [at("2025-01-01 06:30"), hours[-1]]

    for load_id, timestamps in {
        "first": existing_timestamps,
        "second": existing_timestamps + new_timestamps,
    }.items():
        readings_df = make_input_df(
            spark, "raw_weather", [make_raw_row(ts) for ts in timestamps]
        ).selectExpr("*", "1L AS sender")
        insert_first_writes(warehouse, readings_df, ["sender"], load_id)

    assert (
        values(warehouse[AUDIT].read_loads("second"), "recorded_at") == new_timestamps
    )


def test_selecting_many_affected_days_for_few_cities_does_not_shuffle_readings(
    spark, monkeypatch
):
    monkeypatch.setattr("skyledger.operators.days.MAX_BROADCAST_DAYS", 20)
    rows = [
        make_raw_row(at("1969-10-01", 24 * day), city=city)
        for day in range(200)
        for city in "AB"
    ]
    load_rows = [row for i, row in enumerate(rows) if i % 3 == 0 or i == 200]
    existing_df = make_input_df(spark, "raw_weather", rows)
    load_df = make_input_df(spark, "raw_weather", load_rows)

    with touched_days(load_df) as days:
        assert bag(days.readings_of(existing_df)) == bag(load_df)
        assert bag(days.other_readings(existing_df)) == bag(existing_df) - bag(load_df)
        assert "SortMergeJoin" not in get_query_plan(days.readings_of(existing_df))


def test_join_with_small_city_table_does_not_shuffle_payloads(spark, odd_dir):
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", 1)
    assert "SortMergeJoin" not in get_query_plan(
        validate_responses(
            read_responses(isolated_spark, odd_dir),
            read_cities(isolated_spark, odd_dir),
        )
    )


def test_replay_compresses_sorted_copy_with_zstd(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "skyledger.streaming.runner.scratch_path", lambda *_args: str(tmp_path)
    )
    replay_in_order(
        spark,
        odd_dir,
        "api_responses",
        lambda _stream: SimpleNamespace(awaitTermination=lambda: None),
    )
    footers = [
        pq.read_metadata(path)
        for path in list_parquet_files(tmp_path)
        if path.is_file()
    ]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}


def test_refresh_does_not_shuffle_readings_of_fully_reloaded_days(
    spark, warehouse, tmp_path
):
    hours = [at("2025-01-01", hour) for hour in range(60 * 24)]
    reloaded_at = at("2025-03-05")
    old_rows = [
        make_raw_row(ts, "2025-03-04") for ts in [*hours, at("2025-01-01 05:30")]
    ]
    new_rows = [make_raw_row(ts, reloaded_at, temperature_c=-5.0) for ts in hours[:-1]]
    raw_df = make_input_df(spark, "raw_weather", old_rows + new_rows)
    rebuild_marts(warehouse, make_input_df(spark, "raw_weather", old_rows), derived=[])

    with touched_days(make_input_df(spark, "raw_weather", new_rows)) as days:
        shuffled_count = count_shuffled_rows(
            spark, tmp_path, lambda: refresh_marts(warehouse, days, raw_df, reloaded_at)
        )

    assert bag(warehouse[DAILY].read()) == bag(daily_from_raw(raw_df))
    assert 0 < shuffled_count < len(hours) / 2


@pytest.mark.parametrize("broadcast_days", [100, 2])
def test_selecting_days_of_affected_weeks_does_not_shuffle_mart(
    spark, monkeypatch, broadcast_days
):
    monkeypatch.setattr("skyledger.operators.days.MAX_BROADCAST_DAYS", broadcast_days)
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", 1)
    rows = [
        make_raw_row(at("2025-01-06", 24 * day), city=city)
        for city in "AB"
        for day in range(28)
    ]

    def make_daily_df(raw_rows):
        return make_input_df(isolated_spark, "raw_weather", raw_rows).selectExpr(
            "city", "date(recorded_at) AS record_date"
        )

    with touched_days(
        make_input_df(isolated_spark, "raw_weather", [rows[0], rows[14], rows[21]])
    ) as week_starts:
        matched_df = week_starts.rows_of(make_daily_df(rows), week_start("record_date"))
        assert "SortMergeJoin" not in get_query_plan(matched_df)
        assert bag(matched_df) == bag(make_daily_df(rows[:7] + rows[14:28]))


@pytest.mark.parametrize("limit", [2, 1])
def test_broadcast_of_affected_cities_depends_on_city_count_not_day_count(
    spark, monkeypatch, limit
):
    monkeypatch.setattr("skyledger.operators.days.MAX_BROADCAST_DAYS", limit)
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", 1)
    existing_df = make_input_df(
        isolated_spark,
        "raw_weather",
        [
            make_raw_row(f"2025-01-0{day}", city=city)
            for day in (1, 2, 3)
            for city in "ABC"
        ],
    )
    load_df = existing_df.filter("city != 'B'")

    with touched_days(load_df) as days:
        matched_df = semi_join(existing_df, days.city_scope)
        assert ("SortMergeJoin" in get_query_plan(matched_df)) == (limit == 1)
        assert bag(matched_df) == bag(load_df)


def test_join_with_250k_cities_does_not_shuffle_payloads(spark, odd_dir):
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", 1)
    cities_df = isolated_spark.range(250_000).selectExpr(
        "concat('Town ', id) AS city", "'North' AS country", "1D lat", "30D lon"
    )
    assert "SortMergeJoin" not in get_query_plan(
        validate_responses(read_responses(isolated_spark, odd_dir), cities_df)
    )


def test_skewed_payloads_span_partitions_when_city_table_is_too_large_to_broadcast(
    spark, monkeypatch
):
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [
        make_response(i, "{}", city=city)
        for i, city in enumerate(["Alba"] * 40 + ["Unlisted", None])
    ]
    responses_df = make_input_df(isolated_spark, "api_responses", rows)
    cities_df = make_input_df(isolated_spark, "cities", CITIES)
    broadcast_join_rows = bag(attach_city_to_payloads(responses_df, cities_df))
    monkeypatch.setattr("skyledger.sources.cities.MAX_BROADCAST_LIST_BYTES", 0)

    shuffle_join_df = attach_city_to_payloads(responses_df, cities_df)

    assert bag(shuffle_join_df) == broadcast_join_rows
    row_partitions = values(
        shuffle_join_df.selectExpr("city", "spark_partition_id() AS task"),
        "city",
        "task",
    )
    assert (
        len({partition_id for city, partition_id in row_partitions if city == "Alba"})
        > 4
    )
