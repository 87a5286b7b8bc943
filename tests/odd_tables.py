"""Small synthetic input tables that cover as many edge cases as possible."""

import random
from datetime import datetime
from decimal import Decimal

from skyledger.schemas import AUDIT_READINGS, METRICS
from tests.support import at, make_message, payload, make_response, make_raw_row

CITIES = [
    {"city": "Alba", "country": "North", "lat": 1.0, "lon": 30.0},
    {"city": "Béla, d'Or", "country": "North", "lat": 1.0, "lon": 30.0},
    {"city": "Cora/East", "country": "North", "lat": 1.9999995, "lon": 30.4},
    {"city": "Δήλον", "country": "Isles", "lat": -16.5, "lon": 179.9},
    {"city": "Eastend", "country": "Isles", "lat": -16.4, "lon": -180.0},
    {"city": "Pole", "country": "Ice", "lat": 90.0, "lon": 12.0},
    {"city": "Nowhere", "country": "Ice", "lat": 91.0, "lon": 0.0},
    {"city": "Newcomer", "country": "North", "lat": 0.5, "lon": 29.5},
]

# (start date, day count) pairs covering a leap day and DST gap, an ISO year boundary, and recent weeks.
_DATE_RANGES = (("2024-02-27", 14), ("2024-12-27", 8), ("2025-01-20", 40))
_WEATHER_CODES = (0, 1, 3, 45, 61, 61, 75, 80, 95, 95, 85, -1, None)
_EDGE_CASE_VALUES = (
    None,
    None,
    float("nan"),
    float("inf"),
    -2e6,
    1000.5,
    -237.7,
    -0.0004,
    85.0,
)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    raw_rows = _make_raw_rows(rng)
    return {
        "cities": CITIES,
        "raw_weather": raw_rows,
        "audit_weather": _make_audit_rows(rng, raw_rows),
        "api_responses": _responses(rng),
        "reading_feed": _make_messages(rng),
    }


def _random_weather(rng: random.Random) -> dict:
    """Generate a random reading. Temperatures use 1/8 steps, which are exact in binary and put many means on rounding ties."""
    return {
        "temperature_c": rng.randrange(76, 290) / 8,
        "humidity_pct": float(rng.randrange(65, 102)),
        "precipitation_mm": rng.choice((0.0, 0.0, 0.0, 0.0, 0.125, 2.5, 11.3, -0.1)),
        "wind_speed_kmh": rng.randrange(0, 700) / 10,
        "weather_code": rng.choice(_WEATHER_CODES),
    }


def _make_raw_rows(rng: random.Random) -> list[dict]:
    misspelled_cities = [
        {**CITIES[0], "city": "ALBA "},
        {**CITIES[1], "city": "Béla, d'Or"},
        {**CITIES[0], "city": ""},
    ]
    rows = []
    for city in CITIES[:-1] + misspelled_cities:
        location = {
            "city": city["city"],
            "country": city["country"],
            "latitude": city["lat"],
            "longitude": city["lon"],
        }
        for start, days in _DATE_RANGES if city in CITIES else (("2025-02-14", 2),):
            for day in range(days):
                rows += _make_day_rows(rng, at(start, 24 * day), location)
    rows += [
        make_raw_row(None),
        make_raw_row("2025-02-10", city=None),
        make_raw_row(None, "2025-02-28 23:00", city=None),
    ]
    rows += rng.sample(rows, 200)
    rng.shuffle(rows)
    return rows


def _make_day_rows(
    rng: random.Random, day_start: datetime, location: dict
) -> list[dict]:
    hours = rng.choice(
        [
            [],
            [7],
            [0, 0.5, 1, 9, 23],
            range(0, 24, 6),
            range(0, 24, 3),
            range(24),
            range(24),
        ]
    )
    constant_metrics = [
        {"precipitation_mm": 0.0},
        {"temperature_c": 18.5},
        {rng.choice(METRICS): None},
    ]
    daily_overrides = rng.choice([{}] * 6 + constant_metrics)
    ingestion_times = [
        at(day_start, 6),
        at(day_start, 30),
        at(day_start, 24 * 40),
        at("2025-02-28"),
        at("2025-02-28 06:00"),
    ]
    rows = []
    for ingested_at in rng.sample(ingestion_times, rng.choice((1, 1, 2, 3))):
        country_override = {"country": "Elsewhere"} if rng.random() < 0.06 else {}
        for hour in hours:
            metrics = {**_random_weather(rng), **daily_overrides}
            if rng.random() < 0.02:
                metrics[rng.choice(METRICS)] = rng.choice(_EDGE_CASE_VALUES)
            row = make_raw_row(
                at(day_start, hour),
                ingested_at,
                **{**location, **country_override, **metrics},
            )
            duplicate_overrides = [
                {"temperature_c": None},
                {"country": "Zed"},
                {"ingested_at": at(ingested_at, 1)},
            ]
            rows += [row] + [
                {**row, **override}
                for override in duplicate_overrides
                if rng.random() < 0.01
            ]
    return rows


def _make_audit_rows(rng: random.Random, raw_rows: list[dict]) -> list[dict]:
    rows_by_key = {
        (row["city"], row["recorded_at"]): row
        for row in raw_rows
        if row["city"] and row["recorded_at"]
    }
    rows = []
    for index, row in enumerate(rng.sample(list(rows_by_key.values()), 2000)):
        if rng.random() < 0.3 or not all(
            abs(row[metric] or 0) < 999 for metric in METRICS
        ):
            row = {**row, **_random_weather(rng)}
        decimals = {
            column: round(Decimal(row[column]), AUDIT_READINGS[column].dataType.scale)
            for column in ("latitude", "longitude", *METRICS)
            if row[column] is not None
        }
        timestamps = {
            "recorded_at": at(row["recorded_at"], 0.25 if index % 50 == 0 else 0),
            "ingested_at": rng.choice(
                [None, *[at(row["recorded_at"], hours) for hours in (-3, -4, -7.5, 9)]]
            ),
        }
        rows.append({"id": 3 * index + 1, **row, **decimals, **timestamps})
    return rows


def _responses(rng: random.Random) -> list[dict]:
    def make_body(start: str, hours: int, **overrides: list) -> str:
        times = [
            at(start, rng.randrange(hours)).isoformat(timespec="minutes")
            for _ in range(hours)
        ]
        readings = [_random_weather(rng) for _ in times]
        return payload(
            times,
            **{
                **{column: [row[column] for row in readings] for column in readings[0]},
                **overrides,
            },
        )

    # Deliberately malformed response bodies and boundary values.
    edge_case_bodies = [
        None,
        "",
        "<html>busy</html>",
        make_body("2025-02-01", 3)[:-9],
        "[]",
        "{}",
        '{"hourly": 5}',
        payload([]),
    ]
    edge_case_bodies += [
        payload(["2025-02-30T00:00"]),
        make_body("2025-02-01", 2, humidity_pct=[1]),
    ]
    edge_case_bodies += [
        make_body("2025-02-01", 1, temperature_c=[value])
        for value in ("warm", 999.995, 999.994, None)
    ]
    edge_case_bodies += [
        make_body("2025-02-01", 1, weather_code=[value]) for value in (2.5, 3.0, 2**31)
    ]
    responses = [{"body": text} for text in edge_case_bodies]
    responses += [
        {"body": make_body("2025-02-01", 2), "http_status": status}
        for status in (None, 399, 400)
    ]
    responses += [
        {"body": make_body("2025-02-01", 2), "city": city} for city in (None, "alba")
    ]
    responses += [
        {"body": make_body(start, 72), "city": city["city"]}
        for city in CITIES
        for start in ("2024-09-30", "2025-01-28", "2025-02-27", "2025-02-28")
    ]
    rng.shuffle(responses)
    fetch_times = ("2025-03-01 06:00", "2025-03-01 06:00:01", "2025-03-02 00:00")
    return [
        make_response(response_id, fetched_at=rng.choice(fetch_times), **fields)
        for response_id, fields in enumerate(responses)
    ]


def _make_messages(rng: random.Random) -> list[dict]:
    # Deliberately invalid values, and producers with inactivity gaps exactly at or just over the timeout.
    invalid_metrics = [
        {"temperature_c": "hot"},
        {"wind_speed_kmh": 1e9},
        {"weather_code": 0.5},
        {"precipitation_mm": None},
    ]
    active_hours = [
        range(96),
        range(96),
        [0, 25, 51],
        [3, 52, 95],
        [5, 55, *range(70, 96)],
        range(30),
        [94],
    ]
    message_ids = iter(rng.sample(range(10_000), 2000))
    rows = []
    for city, hours in zip(CITIES, active_hours):
        for hour in hours:
            event_time = at("2025-02-27", hour)
            for delay in [0] + (
                rng.choices((0, -0.1, 1, 1.5, 9, 33), k=2) if len(hours) > 90 else []
            ):
                metrics = {
                    **_random_weather(rng),
                    **(rng.choice(invalid_metrics) if rng.random() < 0.05 else {}),
                }
                recorded_at = event_time.isoformat(timespec="minutes")
                rows.append(
                    make_message(
                        next(message_ids),
                        recorded_at,
                        at(event_time, delay - 3),
                        city["city"],
                        **metrics,
                    )
                )
    rows += [
        make_message(next(message_ids), recorded_at, "2025-03-01")
        for recorded_at in (None, "2025-03-01T24:00", "2025-02-28T10:30")
    ]
    rows += [
        make_message(next(message_ids), "2025-03-01T00:00", "2025-03-04 12:00", city)
        for city in (None, "ALBA")
    ]
    rows += [
        {**make_message(next(message_ids), None, "2025-03-01"), "payload": text}
        for text in (None, "", "[1]", '{"a":')
    ]
    rng.shuffle(rows)
    return rows
