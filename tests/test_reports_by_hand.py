"""Compare reports on small synthetic boundary cases against hand-calculated results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal
from typing import NamedTuple

import pytest

from skyledger.catalog import QUERIES
from skyledger.sources.stores import AUDIT_DECIMALS
from tests.support import (
    CITIES,
    at,
    make_raw_series,
    values,
    make_raw_row,
    write_input_tables,
)


class ReportCase(NamedTuple):
    raw: list[dict]
    columns: str
    expected: list[tuple]
    where: str = "true"
    audit: list[dict] = []
    cities: list[dict] = CITIES


def days(
    start: str = "2025-01-01", city: str = "Alba", **column_values: list
) -> list[dict]:
    """Build one reading per day, so each value is also that day's mean, minimum, maximum and total."""
    return [
        {**row, "city": city} for row in make_raw_series(start, 24, **column_values)
    ]


def to_audit_rows(*rows: dict) -> list[dict]:
    def cast_decimal_columns(row: dict) -> dict:
        return {
            column: Decimal(str(row[column]))
            for column in AUDIT_DECIMALS
            if row[column] is not None
        }

    return [
        {**row, **cast_decimal_columns(row), "id": row_id}
        for row_id, row in enumerate(rows)
    ]


def january_date(day: int) -> date:
    return date(2025, 1, day)


REVISED_HOUR_VERSIONS = [
    make_raw_row("2025-01-01", "2025-01-31 06:00:00", temperature_c=1.0),
    make_raw_row("2025-01-01", "2025-01-31 06:00:00", temperature_c=5.0),
    make_raw_row("2025-01-01", "2025-01-31 06:00:30", temperature_c=5.0),
    make_raw_row("2025-01-01", "2025-02-01 06:00:00", temperature_c=None),
    make_raw_row("2025-01-01", "2025-02-01 07:00:00", temperature_c=float("nan")),
    make_raw_row("2025-01-01", "2025-02-01 07:00:01", temperature_c=5.0),
    make_raw_row(None, "2025-02-01"),
]

CASES = {
    # The deltas are -1, 0, 1, 4, 0, -1 and -4.01: the median is 0 and the median absolute deviation is 1.
    "weekly_anomalies": ReportCase(
        make_raw_series(
            "2025-01-06", 7 * 24, temperature_c=[20, 19, 19, 20, 24, 24, 23, 18.99]
        ),
        "wow_temp_delta_c median_delta_c mad_c is_anomaly",
        [(-4.01, 0, 1, True), (4, 0, 1, False)],
        where="abs(wow_temp_delta_c) > 1",
    ),
    "seasonal_normals": ReportCase(
        days("2024-01-30", temperature_c=[10, 30])
        + days(temperature_c=[20, None], precipitation_mm=[6, None]),
        "day_count year_count p10_temp_c median_temp_c p90_temp_c mean_daily_precipitation_mm rainy_days_pct",
        [(4, 2, 12, 20, 28, 2, 25)],
    ),
    "severity_rollup": ReportCase(
        days(
            "2025-01-29",
            temperature_c=[35, 36, 20, 36, 36],
            precipitation_mm=[20, 0, 51, 51, None],
        ),
        "record_yyyymm normal_days advisory_days watch_days warning_days unscored_days cities_affected",
        [
            (None, 1, 1, 1, 1, 1, 1),
            (202501, 1, 1, 1, 0, 0, 1),
            (202502, 0, 0, 0, 1, 1, 1),
        ],
        where="grain IN ('month', 'total')",
    ),
    "city_risk_ranking": ReportCase(
        [
            row
            for city in "aBCDE"
            for row in days(city=city, temperature_c=[36] * 3 + [20] * 27)
        ]
        + days(city="Wet", precipitation_mm=[51] * 3 + [0] * 27)
        + days(city="New", temperature_c=[36] * 29),
        "risk_rank city severity_per_day",
        [(1, "Wet", 0.2), (2, "B", 0.1), (3, "C", 0.1), (4, "D", 0.1), (5, "E", 0.1)],
    ),
    # Alba's points are (0, 10), (1, 13) and (5, 16): Sxy = 15, Sxx = 14 and Syy = 18.
    "temperature_trend": ReportCase(
        days(temperature_c=[None, 10, 13, None, None, None, 16])
        + days(city="Flat", temperature_c=[7.1] * 3)
        + days(city="Once", temperature_c=[7]),
        "city day_count slope_c_per_day start_temp_c r_squared",
        [
            ("Alba", 3, 15 / 14, 13 - 30 / 14, 225 / 252),
            ("Flat", 3, 0, 7.1, None),
            ("Once", 1, None, None, None),
        ],
    ),
    "store_reconciliation": ReportCase(
        make_raw_series("2025-01-31 21:00", temperature_c=[20.1, None, 22.5, 20]),
        "record_yyyymm only_audit only_raw same_values revised max_temp_change_c",
        [(202501, 1, 0, 2, 1, 2.5), (202502, 0, 1, 0, 0, None)],
        audit=to_audit_rows(
            *make_raw_series("2025-01-31 20:00", temperature_c=[20, 20.1, None, 20])
        ),
    ),
    "load_change_counts": ReportCase(
        REVISED_HOUR_VERSIONS,
        "load_date unusable_rows surplus_rows first_versions unchanged_versions revised_versions late_versions",
        [(january_date(31), 0, 1, 1, 1, 0, 0), (date(2025, 2, 1), 1, 0, 0, 1, 2, 3)],
    ),
    "revision_history": ReportCase(
        REVISED_HOUR_VERSIONS,
        "revision valid_to load_count temperature_c",
        [
            (1, at("2025-02-01 06:00"), 2, 5),
            (2, at("2025-02-01 07:00:01"), 2, None),
            (3, None, 1, 5),
        ],
    ),
    "latest_day_vs_baseline": ReportCase(
        days(temperature_c=[10, 22, None, 30, 22], precipitation_mm=[5, 0, 0, 0, None]),
        "record_date temp_departure_c precipitation_departure_mm warmer_than_pct",
        [(january_date(5), 1, None, 25)],
    ),
    # The first ten days have a mean of 20 and a sample standard deviation of 2.
    "daily_temperature_anomalies": ReportCase(
        days(temperature_c=[17, 17, 23, 23, *[20] * 6, 26]),
        "baseline_days baseline_stddev_c z_score is_anomaly",
        [(9, None, None, False), (10, 2, 3, False)],
        where="baseline_days > 8",
    ),
    "record_breaking_days": ReportCase(
        days(wind_speed_kmh=[*[10] * 29, 11, 11, 12]),
        "record_date measure new_record previous_record previous_record_date",
        [(date(2025, 2, 1), "max_wind_speed_kmh", 12, 11, january_date(30))],
    ),
    "local_percentile_extremes": ReportCase(
        days(temperature_c=list(range(1, 31)))
        + days(city="New", temperature_c=list(range(29))),
        "measure day_value threshold",
        [("max_temp_c", 30, 29), ("min_temp_c", 1, 2)],
    ),
    "diurnal_cycle": ReportCase(
        days(
            "2025-01-01 07:30",
            precipitation_mm=[0.1, 0, None, None],
            weather_code=[95, 95, 45, 45],
        ),
        "record_hour readings rain_chance_pct dominant_weather",
        [(7, 4, 50, "Foggy")],
    ),
    "monthly_year_over_year": ReportCase(
        [
            make_raw_row("2022-01-09"),
            *days("2024-01-01", temperature_c=[10.02, 10.03]),
            *days(temperature_c=[11]),
        ],
        "record_year avg_temp_c prior_day_count yoy_temp_delta_c",
        [(2022, 20, 0, None), (2024, 10.02, 0, None), (2025, 11, 2, 0.98)],
    ),
    "condition_transitions": ReportCase(
        days(weather_code=[0, 0, 0, 45]) + days("2025-01-06", weather_code=[0]),
        "from_weather to_weather transition_count probability",
        [("Clear Sky", "Clear Sky", 2, 2 / 3), ("Clear Sky", "Foggy", 1, 1 / 3)],
    ),
    "extreme_episodes": ReportCase(
        days(temperature_c=[36] * 5, precipitation_mm=[0, 21, 21, None, 0]),
        "start_date day_count peak_score peak_date",
        [
            (january_date(1), 3, 2, january_date(2)),
            (january_date(5), 1, 1, january_date(5)),
        ],
        where="flag = 'is_heatwave'",
    ),
    "dry_and_wet_spells": ReportCase(
        days(precipitation_mm=[0, -1, None, 0, 0, 0.001, 0]),
        "kind spell_count mean_days longest_start_date current_days",
        [("dry", 3, 5 / 3, january_date(1), 1), ("wet", 1, 1, january_date(6), 0)],
    ),
    "city_freshness": ReportCase(
        [
            make_raw_row(None, "2025-02-28 05:00"),
            make_raw_row("2025-01-01", "2025-02-27 04:30", city="alba"),
        ],
        "city is_listed age_hours status",
        [
            ("Alba", True, 25, "pass"),
            ("Brem", True, None, "never_loaded"),
            ("alba", False, 49.5, "error"),
        ],
    ),
    # The hours are 00:00, 01:00 and 02:00 UTC; the first has zero lead time at ingestion, so it is not a forecast.
    "forecast_error_by_lead": ReportCase(
        make_raw_series("2025-01-01 03:00", temperature_c=[20] * 3),
        "lead_hours pair_count bias mae rmse",
        [(1, 2, 3, 4, 5)],
        where="metric = 'temperature_c'",
        audit=to_audit_rows(
            make_raw_row("2025-01-01 03:00", "2025-01-01 00:00", temperature_c=99),
            make_raw_row("2025-01-01 04:00", "2025-01-01 00:00", temperature_c=27),
            make_raw_row("2025-01-01 05:00", "2025-01-01 01:59", temperature_c=19),
        ),
    ),
    "metric_completeness": ReportCase(
        [
            make_raw_row("2025-01-31 23:10"),
            make_raw_row("2025-01-31 23:50"),
            make_raw_row("2025-03-01 03:00", temperature_c=None),
        ],
        "record_yyyymm expected_hours present_hours temperature_hours coverage_pct",
        [(202501, 1, 1, 1, 100), (202502, 672, 0, 0, 0), (202503, 4, 1, 0, 25)],
    ),
    "missing_hour_gaps": ReportCase(
        [
            make_raw_row("2025-01-29 21:59"),
            make_raw_row("2025-01-29 23:00"),
            make_raw_row("2025-01-30 03:00"),
        ],
        "gap_start missing_hours needs_backfill",
        [(at("2025-01-29 22:00"), 1, True), (at("2025-01-30 00:00"), 3, False)],
    ),
    "unknown_code_rates": ReportCase(
        days(weather_code=[85, None, 85, 82, 4])
        + [make_raw_row("2025-01-05", "2025-02-28")],
        "weather_code readings share_pct",
        [(None, 1, 20), (85, 2, 40)],
    ),
    "quality_failing_keys": ReportCase(
        make_raw_series(
            "2025-01-01", country=["North", "South"], temperature_c=[20, None]
        ),
        "model test period_start failing_rows",
        [("city_profile", "not_null", january_date(1), 1)]
        + [
            ("weekly_trends", "not_null", date(2024, 12, 30), 1),
            ("weekly_trends", "unique", date(2024, 12, 30), 2),
        ],
        where="model != 'daily_summary'",
    ),
    "neighbour_temperature_check": ReportCase(
        days(temperature_c=[20, 20.01, 20])
        + days(city="Near", temperature_c=[10] * 3)
        + days(city="Nigh", temperature_c=[20, 20, None]),
        "record_date neighbour_count difference_c is_suspect",
        [
            (january_date(1), 2, 5, False),
            (january_date(2), 2, 5.01, True),
            (january_date(3), 1, None, None),
        ],
        where="city = 'Alba'",
        cities=[{**CITIES[0], "city": name} for name in ("Alba", "Near", "Nigh")],
    ),
    "alert_verification": ReportCase(
        days(temperature_c=[36, 35, 36, 36, 20, 36], humidity_pct=[*[50] * 5, None]),
        "flag hits false_alarms misses correct_negatives undecided detection_rate false_alarm_ratio",
        [
            ("any_alert", 1, 1, 2, 1, 1, 1 / 3, 1 / 2),
            ("is_heatwave", 2, 1, 2, 1, 0, 1 / 2, 1 / 3),
        ],
        where="detection_rate IS NOT NULL",
        audit=to_audit_rows(*days(temperature_c=[36, 36, 35, 35, 20, 36, 36])),
    ),
    # "brem" ambiguously matches two listed cities, so it is left unchanged.
    "city_identity_merge": ReportCase(
        [
            make_raw_row("2025-01-01", "2025-02-28", city=" ALBA", temperature_c=7),
            make_raw_row("2025-01-01"),
        ]
        + [make_raw_row("2025-01-01", city=name) for name in ("Brem", "brem")],
        "city country avg_temp_c hourly_records_count repaired_rows",
        [
            ("Alba", "North", 7, 1, 1),
            ("Brem", "South", 20, 1, 1),
            ("brem", "North", 20, 1, 0),
        ],
        cities=[*CITIES, {**CITIES[1], "city": "BREM"}],
    ),
    "unscored_extreme_days": ReportCase(
        days(temperature_c=[36, 36, 35], humidity_pct=[None, 50, None]),
        "record_date least_score set_flags unknown_flags",
        [(january_date(1), 1, "is_heatwave", "is_high_humidity")],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def run_report(name: str, case: ReportCase, case_dir) -> list[tuple]:
        data_dir = write_input_tables(
            case_dir, raw_weather=case.raw, audit_weather=case.audit, cities=case.cities
        )
        return values(
            QUERIES[name](spark, data_dir).filter(case.where), *case.columns.split()
        )

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_report, name, case, tmp_path_factory.mktemp(name))
            for name, case in CASES.items()
        }


@pytest.mark.parametrize("name", CASES)
def test_report_matches_hand_calculated_rows(results, name):
    def approx_if_numeric(value):
        return pytest.approx(value, abs=1e-9) if type(value) in (int, float) else value

    assert results[name].result() == [
        tuple(map(approx_if_numeric, row)) for row in CASES[name].expected
    ]
