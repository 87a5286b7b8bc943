from datetime import date

from skyledger.marts.staging import STAGING_VIEW, publish_staging, stage, stage_window
from skyledger.sources.inputs import read_raw
from skyledger.sources.stores import import_raw
from tests.support import (
    at,
    list_parquet_files,
    make_input_df,
    make_raw_series,
    values,
    make_raw_row,
)

HOUR = "2025-01-06 08:00"


def stage_rows(spark, rows):
    return stage(make_input_df(spark, "raw_weather", rows))


def test_deduplication_keeps_entire_latest_row_regardless_of_input_order(spark):
    rows = [
        make_raw_row(HOUR, "2025-01-06 06:00", temperature_c=20.0, humidity_pct=40.0),
        make_raw_row(
            HOUR,
            "2025-01-07 06:00",
            temperature_c=22.0,
            humidity_pct=None,
            country="Moved",
        ),
    ]
    for input_rows in (rows, rows[::-1] * 2):
        assert values(
            stage_rows(spark, input_rows), "country", "temperature_c", "humidity_pct"
        ) == [("Moved", 22.0, None)]


def test_ties_resolve_to_greatest_value_after_nulling_invalid_values(spark):
    rows = [
        make_raw_row(HOUR, temperature_c=value)
        for value in (None, -5.0, float("nan"), 2e6, float("inf"), -7.0)
    ]
    assert values(stage_rows(spark, rows), "temperature_c") == [-5.0]


def test_drops_null_keys_and_keeps_city_spellings_distinct(spark):
    rows = [
        make_raw_row(None),
        *[make_raw_row(HOUR, city=name) for name in (None, "Alba", "alba", "Alba ")],
    ]
    assert values(stage_rows(spark, rows), "city") == ["Alba", "Alba ", "alba"]


def test_boundary_weather_codes_map_to_expected_labels(spark):
    boundary_codes_by_label = {
        "Clear Sky": [0],
        "Partly Cloudy": [1, 3],
        "Foggy": [45, 48],
        "Drizzle / Rain": [51, 67],
        "Snow": [71, 77],
        "Rain Showers": [80, 82],
        "Thunderstorm": [95, 99],
        "Unknown": [None, -1, 4, 44, 46, 47, 50, 68, 70, 78, 83, 85, 94, 100],
    }
    expected = {
        code: label
        for label, codes in boundary_codes_by_label.items()
        for code in codes
    }
    staged_df = stage_rows(spark, make_raw_series(HOUR, weather_code=list(expected)))
    assert dict(values(staged_df, "weather_code", "weather_description")) == expected


def test_date_parts_ignore_session_time_zone(spark):
    # The first timestamp falls in a daylight-saving gap in the session time zone.
    staged_df = stage_rows(
        spark, [make_raw_row("2024-03-10 02:00"), make_raw_row("2024-12-30 23:59")]
    )
    assert values(
        staged_df,
        "record_date",
        "record_hour",
        "day_of_week",
        "record_month",
        "record_year",
    ) == [
        (date(2024, 3, 10), 2, 7, 3, 2024),
        (date(2024, 12, 30), 23, 1, 12, 2024),
    ]


def test_staging_is_published_as_a_view(spark):
    publish_staging(
        make_input_df(spark, "raw_weather", [make_raw_row(HOUR, temperature_c=21.3)])
    )
    assert values(spark.table(STAGING_VIEW), "temperature_c") == [21.3]


def test_window_spans_31_days_and_prunes_other_month_partitions(spark, warehouse):
    times = [
        "2024-12-31 23:00",
        "2025-01-15 23:00",
        "2025-01-16 00:00",
        "2025-02-15 23:59",
        "2025-02-16 00:00",
    ]
    import_raw(
        warehouse,
        make_input_df(spark, "raw_weather", [make_raw_row(time) for time in times]),
    )
    for path in list_parquet_files(warehouse.root):
        if "record_yyyymm=202412" in path.parts:
            # Deliberately corrupt the file so the read fails unless this partition is pruned.
            path.write_bytes(bytes(path.stat().st_size))

    window_df = stage_window(read_raw(spark, warehouse.root), date(2025, 2, 15))

    assert values(window_df, "recorded_at") == [
        at("2025-01-16 00:00"),
        at("2025-02-15 23:59"),
    ]
