"""Tests for on-disk table layout and recovery from interrupted writes."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from skyledger.marts.catalog import MARTS
from skyledger.plans.compaction import compact_in_place
from skyledger.plans.rebuild import transform
from skyledger.session import scratch_path
from skyledger.sources.files import Folder
from skyledger.sources.stores import RAW, stored_hours
from skyledger.sources.tables import MONTH, MissingTableError
from tests.support import (
    assert_files_sorted,
    bag,
    list_parquet_files,
    make_input_df,
    get_query_plan,
    make_raw_series,
    values,
    make_raw_row,
)

JANUARY = make_raw_row("2025-01-31 23:00")
FEBRUARY = make_raw_row("2025-02-01 00:00")


@pytest.fixture
def table(warehouse):
    return warehouse[RAW]


@pytest.fixture
def rows(spark):
    return lambda *records: make_input_df(spark, "raw_weather", list(records))


def test_prepare_creates_missing_table_with_declared_schema(table):
    with pytest.raises(MissingTableError):
        table.read()
    assert table.prepare().read().dtypes == [
        (field.name, field.dataType.simpleString()) for field in RAW.schema
    ]
    assert table.read().collect() == []


def test_rows_round_trip_partitioned_by_month_and_sorted_within_files(table, rows):
    edge_case_rows = [
        make_raw_row(None),
        make_raw_row("2025-02-03", city=None, temperature_c=float("nan")),
        FEBRUARY,
        FEBRUARY,
    ]
    descending_rows = [
        make_raw_row(f"2025-02-{day}", city=city)
        for day in (20, 10)
        for city in ("Brem", "Alba")
    ]
    input_df = rows(*descending_rows, *edge_case_rows, JANUARY)

    table.append_once(input_df, "first")

    assert bag(table.prepare().read()) == bag(input_df)
    assert set(values(table.scan(), MONTH)) == {None, 202501, 202502}
    assert_files_sorted(table)


def test_retried_load_appends_only_missing_data(table, rows):
    table.append_once(rows(JANUARY, JANUARY), "first")
    table.append_once(rows(JANUARY, JANUARY, FEBRUARY), "first")
    table.append_once(rows(JANUARY), "second")
    assert values(table.scan(), "load_id", MONTH) == [
        *[("first", 202501)] * 2,
        ("first", 202502),
        ("second", 202501),
    ]


def test_failed_write_leaves_table_unchanged(table, rows):
    table.replace(rows(JANUARY))
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(
            rows(FEBRUARY, JANUARY).filter(
                "assert_true(month(recorded_at) = 2, 'disk on fire') IS NULL"
            )
        )
    assert values(table.scan(), MONTH) == [202501]


def test_replaced_files_are_archived_outside_the_table(spark, warehouse, table, rows):
    table.replace(rows(JANUARY))
    (old_file,) = list_parquet_files(table.path)

    table.replace(rows(FEBRUARY))

    assert values(spark.read.parquet(table.path), MONTH) == [202502]
    assert [
        path.name for path in list_parquet_files(f"{warehouse.root}/_replaced")
    ] == [old_file.name]


def test_direct_parquet_read_of_marts_has_no_duplicates_after_two_rebuilds(
    spark, warehouse, rows
):
    for _ in range(2):
        transform(warehouse, rows({**JANUARY, "temperature_c": 40.0}))
    assert [spark.read.parquet(warehouse[mart].path).count() for mart in MARTS] == [
        1,
        1,
        1,
        1,
    ]


@pytest.mark.parametrize("renames", range(4))
def test_replace_interrupted_between_renames_loses_no_partitions(
    warehouse, table, rows, monkeypatch, renames
):
    table.append(rows(JANUARY, JANUARY, FEBRUARY, FEBRUARY), "first")
    remaining_moves = [Folder.move] * renames

    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(Folder, "move", lambda *args: remaining_moves.pop()(*args))
        compact_in_place(warehouse, [date(2025, 1, 1), date(2025, 2, 1)])

    assert bag(warehouse[RAW].read()) == bag(rows(JANUARY, FEBRUARY))


def test_replace_rejects_rows_outside_target_dates(table, rows):
    table.replace(rows(JANUARY, FEBRUARY))
    with pytest.raises(ValueError, match="outside the dates"):
        table.replace(rows(JANUARY), [date(2025, 2, 1)])
    assert bag(table.read()) == bag(rows(JANUARY, FEBRUARY))


def test_merge_updates_and_deletes_rows_in_scope_without_rewriting_other_partitions(
    table, rows
):
    brem_row = {**FEBRUARY, "city": "Brem"}
    cora_row = {**FEBRUARY, "city": "Cora"}
    table.replace(rows(JANUARY, FEBRUARY, brem_row, cora_row))
    january_files = table.read([date(2025, 1, 1)]).inputFiles()

    table.merge(
        rows({**FEBRUARY, "weather_code": 95}),
        rows(FEBRUARY, brem_row).select("city"),
        [date(2025, 2, 1)],
    )

    assert values(table.scan(), MONTH, "city", "weather_code") == [
        (202501, "Alba", 0),
        (202502, "Alba", 95),
        (202502, "Cora", 0),
    ]
    assert table.read([date(2025, 1, 1)]).inputFiles() == january_files


def test_file_count_depends_on_data_not_task_count(warehouse, table, rows):
    table.append(
        rows(*make_raw_series("2025-01-25", weather_code=[0] * 400)).repartition(16),
        "first",
    )
    assert len(list_parquet_files(table.path)) == 2
    compact_in_place(warehouse)
    assert len(list_parquet_files(table.path)) == 2


def test_stored_hours_uses_partition_pruning_and_predicate_pushdown(table, rows):
    table.append(rows(JANUARY, FEBRUARY, make_raw_row("2025-02-02")), "first")
    hours_df = stored_hours(table, [date(2025, 2, 1)])
    assert values(hours_df, "recorded_at") == [FEBRUARY["recorded_at"]]
    assert len(hours_df.inputFiles()) == 1
    assert (
        "GreaterThanOrEqual(recorded_at"
        in get_query_plan(hours_df).partition("PushedFilters")[2]
    )
    assert table.read([]).collect() == []


def test_first_rewrite_splits_month_by_day_and_later_rewrites_touch_only_target_days(
    warehouse, rows
):
    table = warehouse[replace(RAW, by_day=True, appended=False)]
    feb_10_row = make_raw_row("2025-02-10")
    table.replace_by_month(rows(JANUARY, FEBRUARY, feb_10_row))
    assert len(list_parquet_files(table.path)) == 2
    assert bag(table.read([date(2025, 2, 10)])) == bag(rows(feb_10_row))

    for weather_code, expected_new_file_count in [(1, 2), (2, 1)]:
        files_before = list_parquet_files(table.path)
        table.replace(
            rows({**feb_10_row, "weather_code": weather_code}), [date(2025, 2, 10)]
        )
        assert bag(table.read()) == bag(
            rows(JANUARY, FEBRUARY, {**feb_10_row, "weather_code": weather_code})
        )
        assert (
            len(list_parquet_files(table.path) - files_before)
            == expected_new_file_count
        )


def test_append_rejects_path_traversal_in_load_id(table, rows):
    with pytest.raises(ValueError, match="load id"):
        table.append(rows(JANUARY), "../elsewhere")


def test_truncated_metadata_file_falls_back_to_previous_version(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_note("progress", {"step": 1})
    folder.write_note("progress", {"step": 2})
    latest_file = next(
        path for path in tmp_path.iterdir() if '"step": 2' in path.read_text()
    )
    # Truncate the file to simulate an interrupted write.
    latest_file.write_text(latest_file.read_text()[:-3])

    assert folder.read_note("progress") == {"step": 1}
    folder.write_note("progress", {"step": 3})
    assert folder.read_note("progress") == {"step": 3}


def test_scratch_path_is_under_shared_checkpoint_dir(spark):
    assert Path(scratch_path(spark, "anything")).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )
