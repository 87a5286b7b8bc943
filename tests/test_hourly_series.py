"""Tests for hourly time series reports on readings that cross time block boundaries."""

import random
from datetime import date, timedelta

import pytest

from skyledger.analytics.interpolation import interpolate_short_gaps
from skyledger.analytics.rainfall import group_rain_events, peak_accumulations
from skyledger.marts.staging import stage
from skyledger.operators.series import (
    first_and_last_of_hours,
    split_blocks_by_hour_offset,
    in_time_blocks,
)
from skyledger.plans.backfill import gap_requests
from skyledger.quality.findings import suspect_values
from tests.support import (
    assert_same_rows,
    at,
    run_reference_query,
    make_input_df,
    values,
    make_raw_row,
    write_input_tables,
)

BLOCK_START = "2025-02-13"

REPORTS = [
    ("peak_rain_accumulations", peak_accumulations),
    ("suspect_readings", suspect_values),
]


def stage_block_boundary_readings(
    spark, metric: str, values_by_hour: dict[float, float | None]
):
    rows = [
        make_raw_row(at(BLOCK_START, hour), **{metric: value})
        for hour, value in values_by_hour.items()
    ]
    return stage(make_input_df(spark, "raw_weather", rows))


def test_boundary_reading_belongs_to_one_block_and_pads_adjacent_block(spark):
    blocks_df = in_time_blocks(
        stage_block_boundary_readings(spark, "temperature_c", {-1: 1.0, 0: 2.0}),
        hours_back=1,
        hours_ahead=1,
    )
    assert [
        row[1:] for row in values(blocks_df, "block", "temperature_c", "is_own")
    ] == [
        (1.0, True),
        (2.0, False),
        (1.0, False),
        (2.0, True),
    ]


def test_detects_stuck_values_and_spikes(spark):
    stuck_run = dict.fromkeys(range(-1, 11), 7.0)
    short_run = dict.fromkeys(range(20, 31), 7.0)
    interrupted_run = dict.fromkeys([*range(40, 52), 45.5], 7.0)
    spike_candidates = {
        60: 0.1,
        61: 10.1,
        62: 0.1,
        63: 10.2,
        64: 0.1,
        66: 50.0,
        67: None,
    }

    actual_df = suspect_values(
        stage_block_boundary_readings(
            spark,
            "temperature_c",
            stuck_run | short_run | interrupted_run | spike_candidates,
        )
    )

    assert values(actual_df, "recorded_at", "check_name") == [
        *[(at(BLOCK_START, hour), "stuck") for hour in stuck_run],
        (at(BLOCK_START, 63), "spike"),
    ]


def test_interpolates_only_short_gaps_between_whole_hours(spark):
    filled_df = interpolate_short_gaps(
        stage_block_boundary_readings(
            spark, "temperature_c", {-2: 0.0, 0: None, 0.5: 99.0, 4: 6.0, 11: 9.0}
        )
    )
    assert values(filled_df, "recorded_at", "temperature_c", "is_filled") == [
        *[(at(BLOCK_START, hour), hour + 2.0, -2 < hour < 4) for hour in range(-2, 5)],
        (at(BLOCK_START, 11), 9.0, False),
    ]


def test_peak_can_end_on_dry_hour_when_negative_value_leaves_window(spark):
    rain_df = stage_block_boundary_readings(
        spark, "precipitation_mm", {-2: -4.0, -1: 5.0, 0: 5.0, 1: 0.0, 30: 5.0}
    )
    assert values(
        peak_accumulations(rain_df, [1, 3, 72]),
        "window_hours",
        "peak_mm",
        "ended_at",
        "readings",
    ) == [
        (1, 5.0, at(BLOCK_START, -1), 1),
        (3, 10.0, at(BLOCK_START, 1), 3),
        (72, 11.0, at(BLOCK_START, 30), 5),
    ]


def test_finds_peak_when_negative_value_is_outside_block_padding(spark):
    rain_df = stage_block_boundary_readings(
        spark, "precipitation_mm", {-100: -10.0, -40: 5.0, 0: 0.0}
    )
    assert values(peak_accumulations(rain_df, [72]), "peak_mm", "ended_at") == [
        (5.0, at(BLOCK_START))
    ]


def test_rain_event_spans_midnight_and_ends_after_more_than_six_dry_hours(spark):
    rain_df = stage_block_boundary_readings(
        spark, "precipitation_mm", {-1: 10.0, 2: 0.0, 5: 10.0, 11.5: 20.1}
    )
    assert values(
        group_rain_events(rain_df),
        "started_at",
        "wet_readings",
        "total_mm",
        "peak_at",
        "is_heavy",
    ) == [
        (at(BLOCK_START, -1), 2, 20.0, at(BLOCK_START, -1), False),
        (at(BLOCK_START, 11.5), 1, 20.1, at(BLOCK_START, 11.5), True),
    ]


def test_long_gap_is_split_into_monthly_requests_up_to_fetch_window(spark, cities):
    rows = [
        make_raw_row(ts, city=city)
        for ts in ("2024-12-30 21:30", "2025-02-20")
        for city in ("Alba", "Unlisted")
    ]
    requests_df = gap_requests(
        make_input_df(spark, "raw_weather", rows), cities, next_run=date(2025, 3, 1)
    )
    assert values(requests_df, "city", "start_date", "end_date", "missing_hours") == [
        ("Alba", date(2024, 12, 30), date(2024, 12, 31), 26),
        ("Alba", date(2025, 1, 1), date(2025, 1, 29), 29 * 24),
    ]


@pytest.mark.parametrize(("name", "report"), REPORTS)
def test_report_matches_reference_for_random_series_in_short_blocks(
    spark, tmp_path, name, report
):
    rng, rows = random.Random(8), []
    for city in range(300):
        hour = 0
        intervals = rng.choice([[1] * 30 + [0.5, 2], [0.5, 1, 5, 30, 70]])
        for _ in range(rng.choice((4, 40))):
            hour += rng.choice(intervals)
            rain = rng.choice((0.0, 0.0, 0.0, 1.0, -3.0, None))
            temp = rng.choice([5.0] * 20 + [16.0, None])
            rows.append(
                make_raw_row(
                    at(BLOCK_START, hour),
                    city=str(city),
                    precipitation_mm=rain,
                    temperature_c=temp,
                )
            )

    actual_df = report(stage(make_input_df(spark, "raw_weather", rows)), block_days=1)

    assert_same_rows(
        actual_df.toArrow(),
        run_reference_query(name, write_input_tables(tmp_path, raw_weather=rows)),
    )


@pytest.mark.parametrize(("name", "report"), REPORTS)
def test_report_matches_reference_for_subsecond_intervals(
    spark, tmp_path, name, report
):
    rng, rows = random.Random(9), []
    offsets_micros = [0, 1, 400_000, 999_999, 1_000_000, 1_800_000_000, 3_599_999_999]
    for city in range(120):
        start = rng.choice(["2025-02-12", "1969-12-31"])
        default_offset = rng.choice(offsets_micros)
        burst_probability = rng.choice([0.05, 0.9])
        for hour in range(80):
            for micros in (
                rng.sample(offsets_micros, 5)
                if rng.random() < burst_probability
                else [default_offset]
            ):
                ts = at(start, hour) + timedelta(microseconds=micros)
                rain = rng.choice((0.0, 0.1, 2.5, -3.0, None))
                temp = rng.choice([5.0] * 30 + [16.0, 70.0, None])
                rows.append(
                    make_raw_row(
                        ts, city=str(city), precipitation_mm=rain, temperature_c=temp
                    )
                )

    actual_df = report(stage(make_input_df(spark, "raw_weather", rows)))

    assert_same_rows(
        actual_df.toArrow(),
        run_reference_query(name, write_input_tables(tmp_path, raw_weather=rows)),
    )


def test_dense_hour_is_split_by_offset_or_reduced_to_first_and_last_readings(spark):
    dense_df = stage_block_boundary_readings(
        spark, "temperature_c", {step / 7200: float(step) for step in range(7200)}
    )
    split_df = split_blocks_by_hour_offset(
        in_time_blocks(dense_df), lane_micros=1_000_000
    )
    assert set(values(split_df.groupBy("block").count(), "count")) == {2}
    assert values(first_and_last_of_hours(dense_df), "temperature_c") == [0.0, 7199.0]
