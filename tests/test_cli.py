"""End-to-end tests for the command-line interface."""

from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from skyledger import cli
from skyledger.catalog import QUERIES
from skyledger.cli import EXIT_CHECK_FAILED, main
from skyledger.marts.catalog import MARTS
from skyledger.marts.daily import DAILY
from skyledger.marts.profile import PROFILE
from skyledger.sources.inputs import read_cities, read_responses
from skyledger.sources.stores import AUDIT, AUDIT_DECIMALS, RAW, READING_QUARANTINE
from skyledger.streaming.feed import CURRENT_READINGS
from tests.support import (
    CITIES,
    at,
    bag,
    list_parquet_files,
    make_input_df,
    append_input_file,
    make_message,
    payload,
    make_response,
    values,
    make_raw_row,
    write_input_tables,
)


@pytest.fixture
def inputs(tmp_path):
    return tmp_path / "inputs"


@pytest.fixture
def command(warehouse, inputs):
    return lambda *args: main(
        ["--warehouse", warehouse.root, "--inputs", str(inputs), *map(str, args)]
    )


def test_setup_validates_cities_csv(spark, inputs, command, tmp_path):
    cities_csv = tmp_path / "cities.csv"
    cities_csv.write_text("city,country,lat,lon\nAlba,North,1,30\nAlba,South,2,31\n")
    with pytest.raises(ValueError, match="twice"):
        command("setup", "--cities", cities_csv)

    cities_csv.write_text('city,country,lat,lon\n"Alba, Upper",North,1.5,30\n')
    command("setup", "--cities", cities_csv)
    assert values(read_cities(spark, str(inputs)), "city", "lat") == [
        ("Alba, Upper", 1.5)
    ]


def test_cities_table_is_append_only(spark, inputs, command, tmp_path):
    def run_setup(*lines: str) -> None:
        (tmp_path / "cities.csv").write_text(
            "\n".join(["city,country,lat,lon", *lines])
        )
        command("setup", "--cities", tmp_path / "cities.csv")

    run_setup("Alba,North,1,30")
    run_setup("Alba,North,1,30", "Brem,South,2,31")
    with pytest.raises(ValueError, match="Alba is listed already"):
        run_setup("Alba,South,1,30", "Cora,South,3,32")
    assert values(read_cities(spark, str(inputs)), "city", "country") == [
        ("Alba", "North"),
        ("Brem", "South"),
    ]


def test_incremental_run_loads_late_response_after_empty_initial_run(
    warehouse, inputs, command, tmp_path
):
    write_input_tables(
        inputs, cities=CITIES, api_responses=[make_response(1, None, http_status=503)]
    )
    assert command("run", "--date", "2025-03-01") == 0
    for layout in (AUDIT, RAW, *MARTS):
        assert (
            warehouse[layout].read().columns,
            warehouse[layout].read().collect(),
        ) == (layout.schema.names, [])
    assert command("freshness", "--at", "2025-03-01 07:00") == EXIT_CHECK_FAILED

    append_input_file(
        inputs,
        "api_responses",
        [make_response(2, payload(["2025-03-01T08:00"], temperature_c=[None]))],
    )
    assert command("run", "--date", "2025-03-01", "--incremental") == EXIT_CHECK_FAILED
    assert values(warehouse[PROFILE].read(), "city", "total_days_observed") == [
        ("Alba", 1)
    ]
    assert command("freshness", "--at", "2025-03-01 07:00") == 0

    command(
        "--output",
        tmp_path / "failed",
        "sql",
        "SELECT model FROM quality_results WHERE status = 'fail'",
    )
    assert set(pq.read_table(tmp_path / "failed")["model"].to_pylist()) == {
        DAILY.name,
        PROFILE.name,
        "weekly_trends",
    }


def test_repair_and_compaction_are_idempotent(warehouse, inputs, command):
    audit_only_row = {
        **make_raw_row("2025-01-02", None),
        **dict.fromkeys(AUDIT_DECIMALS, Decimal(7)),
        "id": 1,
    }
    raw_rows = [
        make_raw_row("2025-01-01", "2025-01-02", temperature_c=1.0),
        make_raw_row("2025-01-01"),
        make_raw_row(None),
    ]
    command(
        "setup",
        "--import-from",
        write_input_tables(
            inputs, audit_weather=[audit_only_row], raw_weather=raw_rows
        ),
    )

    for _ in range(2):
        command("repair")
        command("compact")
        assert values(warehouse[RAW].read(), "recorded_at", "temperature_c") == [
            (at("2025-01-01"), 20.0),
            (at("2025-01-02"), 7.0),
        ]
        assert values(warehouse[READING_QUARANTINE].read(), "reason") == ["missing_key"]


@pytest.mark.parametrize("maintenance", [("repack", RAW.name), ("compact",)])
def test_rerun_after_maintenance_adds_only_late_readings(
    warehouse, inputs, command, maintenance
):
    write_input_tables(
        inputs,
        cities=CITIES,
        api_responses=[
            make_response(1, payload(["2025-02-28T08:00", "2025-03-01T08:00"]))
        ],
    )
    command("ingest")
    command(*maintenance)
    append_input_file(
        inputs,
        "api_responses",
        [
            make_response(2, None, http_status=500),
            make_response(3, payload(["2025-03-01T09:00"])),
        ],
    )

    command("ingest")

    assert [
        recorded_at.hour for recorded_at in values(warehouse[RAW].read(), "recorded_at")
    ] == [8, 8, 9]


def test_run_ingests_all_fetch_dates_and_published_tables_are_queryable(
    spark, inputs, command
):
    before_midnight = make_response(
        1, payload(["2024-05-01T08:00"]), "2025-03-07 23:59"
    )
    after_midnight = make_response(
        2, payload(["2024-06-01T08:00"]), "2025-03-08 00:01", city="Brem"
    )
    write_input_tables(inputs, cities=CITIES, api_responses=[before_midnight])
    assert command("run") == command("publish", "--prefix", "made_up") == 0
    append_input_file(inputs, "api_responses", [after_midnight])

    assert (
        command("run", "--incremental")
        == command("run")
        == command("publish", "--prefix", "made_up")
        == 0
    )

    for name in (
        "made_up_staging.staged_readings",
        "made_up_marts.daily_summary",
        "made_up_marts.city_profile",
    ):
        assert values(spark.newSession().sql(f"SELECT city FROM {name}"), "city") == [
            "Alba",
            "Brem",
        ]


def test_backfill_loads_only_requested_range_and_is_idempotent(
    warehouse, inputs, command
):
    times = [
        "2024-09-30T23:00",
        "2024-10-01T00:00",
        "2024-10-02T23:59",
        "2024-10-03T00:00",
    ]
    write_input_tables(
        inputs, cities=CITIES, api_responses=[make_response(1, payload(times))]
    )
    warehouse[DAILY].prepare()

    command("load-range", "2024-10-01", "2024-10-02")
    first_run_rows = [bag(warehouse[layout].read()) for layout in (AUDIT, RAW, DAILY)]
    command("load-range", "2024-10-01", "2024-10-02")

    assert [
        bag(warehouse[layout].read()) for layout in (AUDIT, RAW, DAILY)
    ] == first_run_rows
    assert values(warehouse[DAILY].read(), "record_date") == [
        date(2024, 10, 1),
        date(2024, 10, 2),
    ]


def test_streams_bootstrap_from_existing_warehouse_history(
    spark, warehouse, inputs, command
):
    warehouse[RAW].append(
        make_input_df(spark, "raw_weather", [make_raw_row("2025-01-01")]), "history"
    )
    feed_messages = [make_message(1, "2025-03-01T10:00", "2025-03-01 07:00")]
    write_input_tables(
        inputs,
        cities=CITIES,
        raw_weather=[make_raw_row("2025-02-01")],
        reading_feed=feed_messages,
    )

    command("stream", "versions")
    command("stream", "feed-latest")

    assert values(warehouse[DAILY].read(), "record_month") == [1, 2]
    assert values(warehouse[CURRENT_READINGS].read(), "message_id") == [None, None, 1]


def test_fetch_can_request_only_failed_cities_or_gaps(
    spark, warehouse, inputs, command, monkeypatch
):
    monkeypatch.setattr(cli, "_utc_now", lambda: at("2025-03-01 08:00"))
    warehouse[RAW].append(
        make_input_df(
            spark,
            "raw_weather",
            [make_raw_row("2024-05-01"), make_raw_row("2024-05-03")],
        ),
        "history",
    )
    write_input_tables(
        inputs,
        cities=CITIES,
        api_responses=[make_response(1, payload(["2025-03-01T08:00"]))],
    )

    for fetch_mode in ("failed", "gaps"):
        # Use a dummy URL that fails immediately without network access.
        command(
            "fetch",
            "file:///no-such-service",
            "--only",
            fetch_mode,
            "--connections",
            1,
            "--pause",
            0,
        )

    assert values(
        read_responses(spark, str(inputs)).filter("response_id > 1"),
        "city",
        "start_date",
        "end_date",
    ) == [
        ("Alba", date(2024, 5, 1), date(2024, 5, 2)),
        ("Brem", date(2025, 1, 30), date(2025, 3, 1)),
    ]


def test_repack_month_preserves_rows_and_reduces_file_count(spark, warehouse, command):
    table = warehouse[RAW]
    for load_id in ("first", "second"):
        table.append(
            make_input_df(
                spark,
                "raw_weather",
                [make_raw_row("2025-01-31"), make_raw_row("2025-02-01")],
            ),
            load_id,
        )
    rows_before = bag(table.read())

    command("repack", RAW.name, "--month", "2025-01")

    assert bag(table.read()) == rows_before
    assert len(list_parquet_files(table.path)) == 3


def test_merge_cities_is_idempotent(spark, warehouse, inputs, command):
    write_input_tables(inputs, cities=CITIES)
    raw_rows = [
        make_raw_row("2025-01-01", city="alba "),
        make_raw_row(None, country="Former"),
        make_raw_row("2025-02-01", city=None),
    ]
    warehouse[RAW].append(make_input_df(spark, "raw_weather", raw_rows), "history")
    expected_rows = bag(
        make_input_df(
            spark,
            "raw_weather",
            [make_raw_row("2025-01-01"), make_raw_row(None), raw_rows[2]],
        )
    )
    for _ in range(2):
        command("merge-cities")
        assert bag(warehouse[RAW].read()) == expected_rows
        assert values(warehouse[PROFILE].read(), "city") == ["Alba"]


def test_query_accepts_only_known_parameters(inputs, command, tmp_path):
    write_input_tables(inputs, raw_weather=[make_raw_row("2025-01-01", "2026-01-01")])
    command(
        "--output",
        tmp_path / "ages",
        "query",
        "source_freshness",
        "check_times=2026-01-02,2026-01-03T03:00+03:00",
    )
    assert pq.read_table(tmp_path / "ages")["age_hours"].to_pylist() == [24.0, 48.0]
    with pytest.raises(SystemExit, match="it takes: check_times"):
        command("query", "source_freshness", "when=now")


def test_help_lists_every_query(command, capsys):
    with pytest.raises(SystemExit):
        command("query", "--help")
    assert set(QUERIES) <= set(capsys.readouterr().out.split())
