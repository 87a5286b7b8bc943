"""Tests for the four marts against hand-calculated results."""

from datetime import date

from skyledger.marts.daily import summarise_days, summarise_days_as_of
from skyledger.marts.extreme import find_extreme_days
from skyledger.marts.profile import profile_cities
from skyledger.marts.staging import stage
from skyledger.marts.weekly import trend_weeks
from skyledger.quality.findings import find_missed_extreme_days
from tests.support import at, make_input_df, make_raw_series, values, make_raw_row

DAY, WEEK = 24, 7 * 24


def build_daily_summary(spark, rows):
    return summarise_days(stage(make_input_df(spark, "raw_weather", rows)))


def test_daily_summary_computes_all_columns(spark):
    rows = make_raw_series(
        "2025-01-05",
        temperature_c=[28.0, 32.0, None, 30.0],
        humidity_pct=[60.0, 80.0, 70.0, float("nan")],
        precipitation_mm=[0.1, 0.2, None, 0.0],
        wind_speed_kmh=[23.1, 23.15, 23.175, 23.075],
        weather_code=[71, 45, 48, 75],
    )
    assert build_daily_summary(spark, rows).first().asDict() == {
        "city": "Alba",
        "country": "North",
        "record_date": date(2025, 1, 5),
        "record_month": 1,
        "record_year": 2025,
        "day_of_week": 7,
        "avg_temp_c": 30.0,
        "min_temp_c": 28.0,
        "max_temp_c": 32.0,
        "avg_humidity_pct": 70.0,
        "total_precipitation_mm": 0.3,
        "avg_wind_speed_kmh": 23.12,
        "max_wind_speed_kmh": 23.18,
        "dominant_weather": "Foggy",
        "hourly_records_count": 4,
        "heat_index_approx": 35.77,
    }


def test_days_without_usable_temperature_are_retained_with_null_heat_index(spark):
    daily_df = build_daily_summary(
        spark, make_raw_series("2025-01-05", DAY, temperature_c=[None, -237.7])
    )
    assert values(daily_df, "avg_temp_c", "heat_index_approx") == [
        (None, None),
        (-237.7, None),
    ]


def test_as_of_summary_uses_latest_version_at_each_cutoff(spark):
    rows = [
        make_raw_row("2025-01-05", f"2025-01-0{day}", temperature_c=float(day))
        for day in (6, 8)
    ]
    cutoffs = [at("2025-01-05"), at("2025-01-06"), at("2025-01-09")]
    daily_df = summarise_days_as_of(make_input_df(spark, "raw_weather", rows), cutoffs)
    assert values(daily_df, "as_of", "avg_temp_c") == [
        (cutoffs[1], 6.0),
        (cutoffs[2], 8.0),
    ]


def test_profile_weights_days_equally_and_treats_null_precipitation_as_not_rainy(spark):
    rows = make_raw_series(
        "2025-01-05",
        DAY,
        temperature_c=[10.0, 20.0, 33.0],
        precipitation_mm=[1.0, 0.0, None],
    )
    rows += make_raw_series("2025-01-05 01:00", temperature_c=[10.0] * 5)
    columns = (
        "overall_avg_temp_c",
        "temp_range_c",
        "avg_daily_precipitation_mm",
        "rainy_days_count",
        "rainy_days_pct",
    )
    assert values(profile_cities(build_daily_summary(spark, rows)), *columns) == [
        (21.0, 23.0, 0.5, 1, 33.3)
    ]


def test_thresholds_are_exclusive_and_scores_map_to_severity_levels(spark):
    severe_weather = {
        "precipitation_mm": 26.0,
        "wind_speed_kmh": 41.0,
        "humidity_pct": 86.0,
        "weather_code": 95,
    }
    rows = [
        make_raw_row(
            "2025-01-01",
            temperature_c=35.0,
            precipitation_mm=20.0,
            wind_speed_kmh=40.0,
            humidity_pct=85.0,
        ),
        make_raw_row("2025-01-02", temperature_c=10.0, precipitation_mm=50.0),
        make_raw_row("2025-01-03", precipitation_mm=50.001),
        make_raw_row("2025-01-04", temperature_c=9.99, precipitation_mm=51.0),
        make_raw_row("2025-01-05 05:00", temperature_c=9.0, **severe_weather),
        make_raw_row("2025-01-05 15:00", temperature_c=36.0, **severe_weather),
    ]
    assert values(
        find_extreme_days(build_daily_summary(spark, rows)),
        "record_date",
        "severity_score",
        "severity_level",
    ) == [
        (date(2025, 1, 2), 1, "Advisory"),
        (date(2025, 1, 3), 2, "Watch"),
        (date(2025, 1, 4), 3, "Warning"),
        (date(2025, 1, 5), 7, "Warning"),
    ]


def test_storm_day_with_null_wind_is_unscored_and_reported_as_missed(spark):
    daily_df = build_daily_summary(
        spark, [make_raw_row("2025-01-01", weather_code=95, wind_speed_kmh=None)]
    )
    assert find_extreme_days(daily_df).collect() == []
    assert values(
        find_missed_extreme_days(daily_df), "least_score", "set_flags", "unknown_flags"
    ) == [(1, "is_storm_day", "is_high_wind")]


def test_weekly_trends_use_iso_calendar_and_skip_missing_weeks(spark):
    rows = make_raw_series(
        "2024-12-31", WEEK, temperature_c=[10.0, 12.0, 99.0, 17.0, 21.0, 30.0]
    )
    del rows[2]
    weekly_df = trend_weeks(build_daily_summary(spark, rows))
    assert values(
        weekly_df,
        "week_start_date",
        "iso_year",
        "iso_week",
        "wow_temp_delta_c",
        "rolling_4w_avg_temp_c",
    ) == [
        (date(2024, 12, 30), 2025, 1, None, 10.0),
        (date(2025, 1, 6), 2025, 2, 2.0, 11.0),
        (date(2025, 1, 20), 2025, 4, 5.0, 13.0),
        (date(2025, 1, 27), 2025, 5, 4.0, 15.0),
        (date(2025, 2, 3), 2025, 6, 9.0, 20.0),
    ]
