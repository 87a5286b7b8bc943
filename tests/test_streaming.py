"""Tests for streaming jobs across micro-batch boundaries, failures and restarts."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from skyledger.sources import cities as city_lookup
from skyledger.sources import tables
from skyledger.sources.inputs import input_path
from skyledger.sources.stores import AUDIT, RAW
from skyledger.sources.tables import LOAD_ID
from skyledger.streaming import alerts, feed, jobs, runner
from skyledger.streaming.daily_close import CLOSED_DAYS, LATE_READINGS
from skyledger.streaming.monitoring import SILENCES
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    CITIES,
    assert_same_rows,
    at,
    run_reference_query,
    list_parquet_files,
    make_input_df,
    append_input_file,
    make_message,
    run_queries,
    values,
    make_raw_row,
    write_input_tables,
)

QUERIES_BY_SOURCE = {
    "api_responses": ["stream_response_ingest"],
    "raw_weather": ["stream_daily_summary"],
    "reading_feed": [
        "stream_daily_close",
        "stream_feed_latest",
        "stream_rolling_rain_alerts",
        "stream_extreme_alerts",
        "stream_feed_audit",
        "stream_feed_ingest",
        "stream_feed_lateness",
        "stream_feed_silences",
    ],
}


@pytest.fixture(scope="module")
def split_dir(tmp_path_factory):
    """Write each edge-case table as two files of alternating rows and return the directory."""
    data_dir = tmp_path_factory.mktemp("split")
    for table, rows in make_edge_case_tables().items():
        append_input_file(data_dir, table, rows[::2])
        append_input_file(data_dir, table, rows[1::2])
    return str(data_dir)


@pytest.fixture(scope="module")
def results_in_two_batches(spark, split_dir):
    results = {}
    for table, names in QUERIES_BY_SOURCE.items():
        total_bytes = sum(
            path.stat().st_size
            for path in list_parquet_files(input_path(split_dir, table))
        )
        results |= run_queries(
            spark, [(name, split_dir) for name in names], batch_bytes=total_bytes - 1
        )
    return results


@pytest.fixture
def deliver(warehouse, tmp_path):
    """Return a helper that appends messages and runs a job from its checkpoint until all input is processed."""
    data_dir = write_input_tables(tmp_path / "inputs", cities=CITIES)

    def run_job(job, *messages):
        if messages:
            append_input_file(Path(data_dir), "reading_feed", list(messages))
        query = job(warehouse, data_dir, runner.AVAILABLE_NOW)
        query.awaitTermination()
        return query

    return run_job


@pytest.mark.parametrize(
    "name", [name for names in QUERIES_BY_SOURCE.values() for name in names]
)
def test_batch_boundaries_do_not_change_the_result(
    results_in_two_batches, split_dir, name
):
    assert_same_rows(
        results_in_two_batches[name, split_dir].result(),
        run_reference_query(name, split_dir),
    )


def test_batch_replay_after_crash_is_idempotent(warehouse, cities, deliver):
    def make_feed_job(*extra_steps):
        steps = [
            feed.store_readings,
            feed.quarantine_messages,
            feed.audit_messages,
            *extra_steps,
        ]
        return lambda _, data_dir, trigger: feed.start_feed(
            runner.stream_input(warehouse.spark, data_dir, "reading_feed"),
            cities,
            warehouse,
            steps,
            trigger=trigger,
        )

    def crash(*_args):
        raise OSError("power cut")

    with pytest.raises(StreamingQueryException, match="power cut"):
        deliver(
            make_feed_job(crash),
            make_message(1, "2025-03-01T10:00", "2025-03-01"),
            make_message(2, "never", "2025-03-01"),
        )
    deliver(make_feed_job())

    assert values(warehouse[feed.FEED_READINGS].read(), "message_id") == [1]
    assert values(warehouse[feed.FEED_QUARANTINE].read(), "message_id", "reason") == [
        (2, "bad_time")
    ]
    assert values(warehouse[AUDIT].read(), "source_id") == [1]


def test_earlier_batches_are_compacted_once_when_next_batch_crashes(
    warehouse, cities, deliver, monkeypatch
):
    monkeypatch.setattr(runner, "BATCHES_PER_REPACK", 2)
    monkeypatch.setattr(tables, "MANY_FILES", 2)
    load_ids_to_fail = ["feed-2"]

    def crash_once(_warehouse, _validated_df, load_id):
        if load_id in load_ids_to_fail:
            raise OSError(f"power cut in {load_ids_to_fail.pop()}")

    def start_job(_, data_dir, trigger):
        messages_df = runner.stream_input(warehouse.spark, data_dir, "reading_feed")
        return feed.start_feed(
            messages_df,
            cities,
            warehouse,
            [feed.store_readings, crash_once],
            trigger=trigger,
        )

    for message_id in (1, 2):
        deliver(start_job, make_message(message_id, "2025-03-01T10:00", "2025-03-01"))
    with pytest.raises(StreamingQueryException, match="power cut"):
        deliver(start_job, make_message(3, "2025-03-01T10:00", "2025-03-01"))
    deliver(start_job)

    stored_rows = values(warehouse[feed.FEED_READINGS].scan(), "message_id", LOAD_ID)
    assert stored_rows == [(1, "feed-0"), (2, "feed-1"), (3, "feed-2")]
    assert len(list_parquet_files(warehouse[feed.FEED_READINGS].path)) == 1


def test_stateful_streams_match_reference_when_cities_exceed_broadcast_limit(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(city_lookup, "MAX_BROADCAST_CITIES", 0)
    results = run_queries(
        spark, [("stream_daily_close", odd_dir), ("stream_feed_lateness", odd_dir)]
    )
    for (name, _), future in results.items():
        assert_same_rows(future.result(), run_reference_query(name, odd_dir))


def test_upsert_rewrites_only_affected_dates(spark, warehouse, deliver):
    history = [
        make_raw_row("2025-01-05"),
        make_raw_row("2025-02-05"),
        make_raw_row("2025-02-06"),
    ]
    warehouse[RAW].append(make_input_df(spark, "raw_weather", history), "history")
    current_table = warehouse[feed.CURRENT_READINGS]
    unaffected_dates = [date(2025, 1, 5), date(2025, 2, 5)]

    def get_input_files(dates: list[date]) -> list[str]:
        return values(
            current_table.read(dates).selectExpr("input_file_name() AS file"), "file"
        )

    deliver(jobs.keep_current, make_message(1, "2025-02-06T00:00", "2025-03-01"))
    files_before = get_input_files(unaffected_dates)

    deliver(jobs.keep_current, make_message(2, "2025-02-06T00:00", "2025-03-02"))

    assert get_input_files(unaffected_dates) == files_before
    assert values(current_table.read(), "message_id") == [None, None, 2]


def test_correction_retracts_alerts_from_original_reading(warehouse, deliver):
    boundary_messages = [
        make_message(8, "0001-01-01T00:00", "2025-03-01"),
        make_message(9, "9999-12-31T23:00", "2025-03-01"),
    ]
    deliver(
        jobs.follow_feed,
        make_message(1, "2025-03-01T10:00", "2025-03-01 07:00", precipitation_mm=55),
        *boundary_messages,
    )
    assert values(warehouse[alerts.EXTREME_ALERTS].read(), "severity_level") == [
        "Watch"
    ]
    assert values(
        warehouse[alerts.RAIN_ALERTS].read(), "window_start", "rain_level"
    ) == [(at("2025-02-28 11:00", hours), "extreme") for hours in range(24)]

    deliver(
        jobs.follow_feed,
        make_message(2, "2025-03-01T10:00", "2025-03-09 07:00", precipitation_mm=5.5),
    )
    assert warehouse[alerts.EXTREME_ALERTS].read().collect() == []
    assert warehouse[alerts.RAIN_ALERTS].read().collect() == []


def test_daily_close_finalizes_at_6am_and_evicts_state(warehouse, deliver):
    on_time_message = make_message(
        2, "2025-03-01T10:00", "2025-03-02 05:59:59.999999", temperature_c=25
    )
    deliver(
        jobs.close_days,
        make_message(1, "2025-03-01T10:00", "2025-02-27 07:00"),
        on_time_message,
    )
    assert warehouse[CLOSED_DAYS].read().collect() == []

    query = deliver(
        jobs.close_days,
        make_message(3, "2025-03-01T10:00", "2025-03-02 06:00", temperature_c=99),
    )
    assert values(warehouse[CLOSED_DAYS].read(), "record_date", "avg_temp_c") == [
        (date(2025, 3, 1), 25.0)
    ]
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 0
    published_files = list_parquet_files(warehouse[CLOSED_DAYS].path)

    deliver(jobs.close_days, make_message(4, "2025-03-01T11:00", "2025-03-02 09:00"))
    assert list_parquet_files(warehouse[CLOSED_DAYS].path) == published_files
    assert values(warehouse[LATE_READINGS].read(), "message_id") == [3, 4]


def test_state_partitions_match_core_count_and_session_config_is_preserved(
    spark, deliver
):
    config_key = "spark.sql.shuffle.partitions"
    num_cores = spark.sparkContext.defaultParallelism
    original_value = spark.conf.get(config_key)
    spark.conf.set(config_key, 10 * num_cores)
    try:
        query = deliver(
            jobs.watch_lateness, make_message(1, "2025-03-01T10:00", "2025-03-01 07:00")
        )
        assert int(spark.conf.get(config_key)) == 10 * num_cores
    finally:
        spark.conf.set(config_key, original_value)
    assert query.lastProgress["stateOperators"][0]["numShufflePartitions"] == num_cores


def test_feed_gap_is_reported_while_ongoing(warehouse, deliver):
    columns = ("city", "resumed_at", "silent_hours", "status")
    deliver(
        jobs.watch_silences,
        make_message(1, None, "2025-03-01"),
        make_message(2, None, "2025-03-02 02:00", "Unlisted"),
    )
    assert values(warehouse[SILENCES].read(), *columns) == [
        ("Alba", None, 26.0, "warn")
    ]

    deliver(jobs.watch_silences, make_message(3, None, "2025-03-03 02:00"))
    assert values(warehouse[SILENCES].read(), *columns) == [
        ("Alba", at("2025-03-03 02:00"), 50.0, "error")
    ]
