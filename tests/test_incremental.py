from datetime import date

import pytest
from pyspark.sql import DataFrame

from skyledger.marts.catalog import MARTS
from skyledger.marts.daily import DAILY, daily_from_raw
from skyledger.marts.weekly import WEEKLY
from skyledger.operators import days as day_operators
from skyledger.operators.days import touched_days
from skyledger.plans import incremental, rebuild
from skyledger.plans.incremental import refresh_marts
from skyledger.plans.rebuild import transform
from skyledger.sources.stores import RAW, import_raw
from tests.support import (
    assert_same_rows,
    at,
    bag,
    run_reference_query,
    make_input_df,
    get_query_plan,
    make_raw_series,
    values,
    make_raw_row,
    write_input_tables,
)


def count_scanned_rows(collected_df: DataFrame) -> int:
    """Count the rows read by the Parquet scans of an already collected DataFrame, excluding broadcast inputs."""
    leaves = (
        collected_df._jdf.queryExecution()
        .executedPlan()
        .executedPlan()
        .plan()
        .collectLeaves()
    )
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def test_repeated_refresh_matches_rebuild_and_does_not_rewrite_unaffected_months(
    spark, warehouse, tmp_path
):
    # One reading every five weeks, so the three rows that depend on a given week fall in later months.
    history_rows = make_raw_series(
        "2024-01-01",
        35 * 24,
        temperature_c=[15.0, 40.0, 18.0, 19.0, 21.0, 22.0, 24.0, 25.0],
    )
    history_rows += [
        make_raw_row("2024-02-05", city="Brem"),
        make_raw_row("2024-02-06", city="Cora", temperature_c=1.0),
    ]
    load_rows = [
        make_raw_row("2024-02-05", "2025-02-28", temperature_c=17.0),
        make_raw_row("2024-02-20", "2025-02-28", precipitation_mm=60.0),
        make_raw_row("2024-02-05", "2025-02-28", city="Brem", country="Moved"),
        make_raw_row(None, "2025-02-28"),
    ]
    import_raw(warehouse, make_input_df(spark, "raw_weather", history_rows))
    transform(warehouse)
    unaffected_months = {
        DAILY: [date(2024, 1, 1), date(2024, 3, 1)],
        WEEKLY: [date(2024, 1, 1), date(2024, 6, 1)],
    }
    files_before = {
        mart: set(warehouse[mart].read(months).inputFiles())
        for mart, months in unaffected_months.items()
    }

    warehouse[RAW].append(make_input_df(spark, "raw_weather", load_rows), "late")
    with touched_days(warehouse[RAW].read_loads("late")) as days:
        refresh_marts(warehouse, days)
        refresh_marts(warehouse, days)

    reference_dir = write_input_tables(
        tmp_path / "everything", raw_weather=history_rows + load_rows
    )
    for mart in MARTS:
        assert_same_rows(
            warehouse[mart].read().toArrow(),
            run_reference_query(mart.name, reference_dir),
        )
    assert all(len(paths) == 2 for paths in files_before.values())
    assert {
        mart: set(warehouse[mart].read(months).inputFiles())
        for mart, months in unaffected_months.items()
    } == files_before


def test_refresh_scans_small_fraction_of_history_and_aggregates_only_affected_days(
    spark, warehouse, monkeypatch
):
    year_rows = make_raw_series("2024-03-01", 6, weather_code=[0] * 1460)
    for city in "ABCDE":
        warehouse[RAW].append(
            make_input_df(
                spark, "raw_weather", [{**row, "city": city} for row in year_rows]
            ),
            f"all-of-{city}",
        )
    transform(warehouse)
    affected_days = [
        ("C", date(2024, 6, 10)),
        *[(city, date(2025, 2, 28)) for city in "ABCDE"],
    ]
    load_rows = [
        make_raw_row(day, "2025-03-01", city=city, temperature_c=41.0)
        for city, day in affected_days
    ]
    warehouse[RAW].append(make_input_df(spark, "raw_weather", load_rows), "today")
    captured_inputs = []
    monkeypatch.setattr(
        incremental,
        "daily_from_raw",
        lambda df: captured_inputs.append(df) or daily_from_raw(df),
    )

    transform(warehouse, incremental=True)

    assert bag(warehouse[DAILY].read()) == bag(daily_from_raw(warehouse[RAW].read()))
    assert {
        (row.city, row.recorded_at.date()) for row in captured_inputs[0].collect()
    } == set(affected_days)
    assert 0 < count_scanned_rows(captured_inputs[0]) < 0.1 * 5 * len(year_rows)


def test_incremental_build_processes_all_new_loads_or_falls_back_to_rebuild(
    spark, warehouse, monkeypatch
):
    builds = []
    monkeypatch.setattr(rebuild, "rebuild_marts", lambda *_args: builds.append("whole"))
    monkeypatch.setattr(
        rebuild,
        "refresh_marts",
        lambda _warehouse, days: builds.append([d.day for d in days.dates]),
    )

    for load_days in ([1], [2, 3], []):
        for day in load_days:
            warehouse[RAW].append(
                make_input_df(spark, "raw_weather", [make_raw_row(f"2025-01-0{day}")]),
                f"day-{day}",
            )
        transform(warehouse, incremental=True)
    warehouse[RAW].replace(
        make_input_df(spark, "raw_weather", [make_raw_row("2025-01-09")])
    )
    transform(warehouse, incremental=True)

    assert builds == ["whole", [2, 3], [], "whole"]


@pytest.mark.parametrize("limit", [3, 2])
def test_selects_only_affected_days_with_or_without_broadcast(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(day_operators, "MAX_BROADCAST_DAYS", limit)
    existing_df = make_input_df(
        spark,
        "raw_weather",
        [
            make_raw_row(f"2025-01-0{day}", city=city)
            for day in (1, 2, 3)
            for city in "ABC"
        ],
    )
    affected_days = [
        ("A", at("2025-01-01")),
        ("A", at("2025-01-03")),
        ("C", at("2025-01-03")),
    ]

    with touched_days(
        make_input_df(
            spark,
            "raw_weather",
            [make_raw_row(day, city=city) for city, day in affected_days],
        )
    ) as days:
        assert (
            values(days.readings_of(existing_df), "city", "recorded_at")
            == affected_days
        )
        assert days.other_readings(existing_df).count() == 6
        assert ("Broadcast" in get_query_plan(days.readings_of(existing_df))) == (
            limit == 3
        )
