"""Query tests on synthetic edge-case names, timestamps and numbers, and an audit table with a duplicate hour."""

from decimal import Decimal

import pytest

from skyledger.sources.stores import AUDIT_DECIMALS
from tests.support import (
    assert_same_rows,
    at,
    run_reference_query,
    make_message,
    payload,
    make_response,
    run_queries,
    make_raw_row,
    write_input_tables,
)

# The first two sort differently by code point than by UTF-16 code unit.
CITY_NAMES = ["\U0001f600", "\uffee", "O'Hare\\ ${x} `z`", "a\x00b", " lead"]
TIMES = ["1969-12-31T23:30", "2025-03-01T00:00"]

QUERIES = [
    "city_profile",
    "label_frequency_top",
    "first_version_readings",
    "hourly_gap_fill",
    "suspect_readings",
    "regional_rain_systems",
    "store_reconciliation",
    "ingest_run",
    "stream_rolling_rain_alerts",
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    overrides = {
        3: {"weather_code": 2**31 - 1},
        5: {"latitude": float("nan")},
        7: {"longitude": -0.0},
    }
    overrides |= {
        30: {"temperature_c": -1e6},
        40: {"temperature_c": 1e6, "humidity_pct": 1e6},
    }
    audit_row = {
        **make_raw_row(TIMES[0], city=CITY_NAMES[0]),
        **dict.fromkeys(AUDIT_DECIMALS, Decimal(0)),
    }
    return write_input_tables(
        tmp_path_factory.mktemp("extreme"),
        cities=[
            {"city": name, "country": "", "lat": -90.0, "lon": 180.0}
            for name in CITY_NAMES
        ],
        raw_weather=[
            make_raw_row(
                at("1969-12-31 12:00", hour),
                city=name,
                country="",
                precipitation_mm=3.0,
                **overrides.get(hour, {})
            )
            for name in CITY_NAMES
            for hour in range(50)
        ],
        audit_weather=[{**audit_row, "id": -1}, {**audit_row, "id": -2}],
        api_responses=[
            make_response(2**63 - 1 - i, payload(TIMES), city=name)
            for i, name in enumerate(CITY_NAMES)
        ],
        reading_feed=[
            make_message(-i, ts, "2025-03-01", CITY_NAMES[2], precipitation_mm=30)
            for i, ts in enumerate(TIMES)
        ],
    )


@pytest.fixture(scope="module")
def results(spark, data_dir):
    return run_queries(spark, [(name, data_dir) for name in QUERIES])


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference(results, data_dir, name):
    assert_same_rows(
        results[name, data_dir].result(), run_reference_query(name, data_dir)
    )
