"""Tests for API response and message validation. All payloads are synthetic, and most are deliberately invalid."""

from skyledger.sources import cities as city_lookup
from skyledger.sources.messages import validate_messages
from skyledger.sources.responses import (
    accepted_readings,
    validate_responses,
    rejected_responses,
)
from tests.support import (
    at,
    bag,
    make_input_df,
    make_message,
    payload,
    get_query_plan,
    make_response,
    values,
)

TIME = "2025-02-01T10:00"
VALID_PAYLOAD = payload([TIME])

INVALID_TIMES = [
    None,
    5,
    "",
    "2025-02-30T00:00",
    "2025-02-01T24:00",
    "2025-02-01 10:00",
    "2025-2-1T10:00",
]
INVALID_TIMES += [
    "2025-02-01",
    f"{TIME}:00",
    f"{TIME}Z",
    f" {TIME}",
    f"{TIME}\n",
    f"{TIME},{TIME}",
    "0000-01-01T00:00",
]
INVALID_VALUES = [
    ("temperature_c", value)
    for value in ("21.5", "NaN", "", True, [1], {"c": 1}, 999.995, -999.995, 1e300)
]
INVALID_VALUES += [
    ("wind_speed_kmh", 9999.9995),
    ("weather_code", 2.5),
    ("weather_code", 2**31),
    ("weather_code", "3"),
]
EDGE_CASE_VALUES = [
    ("temperature_c", None),
    ("temperature_c", -999.994),
    ("precipitation_mm", 9999.9994),
]
EDGE_CASE_VALUES += [
    ("humidity_pct", 140),
    ("weather_code", 3.0),
    ("weather_code", -(2**31)),
    ("weather_code", None),
]


def make_malformed_payloads(valid_json: str) -> list:
    malformed = [
        valid_json[:-1],
        valid_json + "}",
        valid_json + " x",
        valid_json + valid_json,
        f"{valid_json},{valid_json}",
        f"[{valid_json}]",
        valid_json.replace('"', "'"),
    ]
    malformed += [f'{valid_json}],"x":[1', valid_json.replace("20.0", "NaN")]
    # Test payloads crafted to close the parser's JSON envelope early or reopen it.
    malformed += [
        valid_json + ',{"end_of_payload":"x"}]} junk',
        valid_json + ",{}]} junk",
        '{}],"enclosed":[' + valid_json,
    ]
    return [None, "", " ", "null", "7", '"text"', "<html></html>", *malformed]


def test_response_validation_reports_first_matching_rejection_reason(spark, cities):
    bodies_by_reason = {
        None: [
            VALID_PAYLOAD,
            payload([]),
            f" \n{VALID_PAYLOAD}\t",
            VALID_PAYLOAD.replace("{", '{"extra": {"time": [1]}, '),
            *[
                payload([TIME], **{column: [value]})
                for column, value in EDGE_CASE_VALUES
            ],
        ],
        "bad_json": make_malformed_payloads(VALID_PAYLOAD),
        "missing_field": [
            "{}",
            *[
                f'{{"hourly": {value}}}'
                for value in ("null", "5", "[]", "{}", '"text"')
            ],
            VALID_PAYLOAD.replace("weathercode", "weather_code"),
            VALID_PAYLOAD.replace("hourly", "Hourly"),
            *[
                payload(["never"], humidity_pct=value)
                for value in (None, 50, "[50]", {})
            ],
        ],
        "unequal_lengths": [
            payload([TIME], humidity_pct=[]),
            payload(["never"], temperature_c=["warm", 2]),
        ],
        "bad_time": [
            *[payload([TIME, time]) for time in INVALID_TIMES],
            payload(["never"], temperature_c=["warm"]),
        ],
        "bad_value": [
            payload([TIME, TIME], **{column: [value, 1]})
            for column, value in INVALID_VALUES
        ],
    }
    cases = [
        ({"body": body}, reason)
        for reason, bodies in bodies_by_reason.items()
        for body in bodies
    ]
    cases += [
        ({"body": "", "city": None, "http_status": status}, "http_error")
        for status in (None, 400, 503)
    ]
    cases += [
        ({"body": "", "city": city}, "unknown_city") for city in (None, "alba", "Alba ")
    ]
    responses_df = make_input_df(
        spark,
        "api_responses",
        [
            make_response(response_id, **case)
            for response_id, (case, _) in enumerate(cases)
        ],
    )

    reasons = values(validate_responses(responses_df, cities), "response_id", "reason")

    assert [(cases[response_id][0], reason) for response_id, reason in reasons] == cases


def test_valid_responses_become_readings_and_rejected_responses_keep_payload(
    spark, cities
):
    body = payload(
        [TIME, TIME], temperature_c=[21.1256, None], weather_code=[61.0, None]
    )
    validated_df = validate_responses(
        make_input_df(
            spark,
            "api_responses",
            [make_response(1, body, city="Brem"), make_response(2, "{")],
        ),
        cities,
    )

    readings_df = accepted_readings(validated_df)
    assert values(
        readings_df,
        "hour_index",
        "country",
        "recorded_at",
        "temperature_c",
        "weather_code",
    ) == [
        (0, "South", at(TIME), 21.1256, 61),
        (1, "South", at(TIME), None, None),
    ]
    assert values(rejected_responses(validated_df), "response_id", "payload") == [
        (2, "{")
    ]


def test_full_day_timestamps_are_validated_and_preserved(spark, cities):
    # The range spans a leap day and a daylight-saving gap in the session time zone.
    hourly_times = [
        at("2024-02-28", hours).isoformat(timespec="minutes")
        for hours in range(13 * 24)
    ]
    valid_series = [
        hourly_times,
        hourly_times[1:25],
        hourly_times[:24] * 2,
        [*hourly_times[:30], hourly_times[29], *hourly_times[31:]],
    ]
    invalid_series = [
        [*hourly_times[:5], invalid_time, *hourly_times[6:]]
        for invalid_time in (None, "2024-02-28T05:60")
    ]
    invalid_series += [
        [hourly_times[0], ",".join(hourly_times[1:3]), None, *hourly_times[3:]],
        [f"0000{time[4:]}" for time in hourly_times[:24]],
    ]
    invalid_series += [[time.replace("-28T", "-30T") for time in hourly_times[:24]]]
    responses_df = make_input_df(
        spark,
        "api_responses",
        [
            make_response(response_id, payload(times))
            for response_id, times in enumerate(valid_series + invalid_series)
        ],
    )

    validated_df = validate_responses(responses_df, cities)

    assert values(rejected_responses(validated_df), "reason") == ["bad_time"] * len(
        invalid_series
    )
    assert values(
        accepted_readings(validated_df), "response_id", "hour_index", "recorded_at"
    ) == [
        (response_id, hour_index, at(time))
        for response_id, times in enumerate(valid_series)
        for hour_index, time in enumerate(times)
    ]


def test_message_validation_reports_first_matching_rejection_reason(spark, cities):
    def make_body(time=TIME, **fields) -> str:
        return make_message(0, time, None, **fields)["payload"]

    bodies_by_reason = {
        None: [
            make_body(extra=[1]),
            f'{{"recorded_at": "{TIME}"}}',
            *[make_body(**{column: value}) for column, value in EDGE_CASE_VALUES],
        ],
        "bad_json": make_malformed_payloads(make_body()),
        "bad_time": [
            "{}",
            make_body("never", temperature_c="warm"),
            *map(make_body, INVALID_TIMES),
        ],
        "bad_value": [make_body(**{column: value}) for column, value in INVALID_VALUES],
    }
    cases = [
        ({"payload": body}, reason)
        for reason, bodies in bodies_by_reason.items()
        for body in bodies
    ]
    cases += [
        ({"payload": "", "city": city}, "unknown_city") for city in (None, "ALBA")
    ]
    rows = [
        {**make_message(message_id, TIME, "2025-02-01"), **case}
        for message_id, (case, _) in enumerate(cases)
    ]

    reasons = values(
        validate_messages(make_input_df(spark, "reading_feed", rows), cities),
        "message_id",
        "reason",
    )

    assert [(cases[message_id][0], reason) for message_id, reason in reasons] == cases


def test_salted_city_join_above_broadcast_limit_matches_regular_join(
    spark, cities, monkeypatch
):
    city_names = ["Alba"] * 40 + ["Brem", "Nowhere", None]
    messages_df = make_input_df(
        spark,
        "reading_feed",
        [
            make_message(message_id, TIME, "2025-02-01", city)
            for message_id, city in enumerate(city_names)
        ],
    )
    monkeypatch.setattr(city_lookup, "MAX_BROADCAST_CITIES", 1)

    salted_df = city_lookup.attach_city_to_stream(messages_df, cities, "message_id")

    assert "Broadcast" not in get_query_plan(salted_df)
    assert bag(salted_df) == bag(city_lookup.attach_city(messages_df, cities))
