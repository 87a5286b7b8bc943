"""Validate and parse live feed messages, each containing one reading."""

from pyspark.sql import DataFrame

from skyledger.functions.expressions import (
    SqlExpr,
    any_of,
    as_column_map,
    first_matching_case,
    value_if,
    struct,
)
from skyledger.functions.payloads import (
    are_iso_minutes,
    is_invalid_code,
    overflows_audit_type,
    parse_json_object,
)
from skyledger.schemas import FEED, METRICS, LOCATION_KEY, READING_VALUES
from skyledger.sources.cities import attach_city, attach_city_to_stream


def validate_messages(messages: DataFrame, cities: DataFrame) -> DataFrame:
    """Return every message with its city details, parsed ``reading`` and rejection ``reason``.

    ``reason`` is null for a valid message, else the first of unknown_city, bad_json, bad_time and bad_value
    that applies. Missing values become nulls and extra fields are ignored. Only rejected messages keep their
    payload. Supports both batch and streaming DataFrames.
    """
    messages = messages.selectExpr(*FEED.names)
    if messages.isStreaming:
        # Parse before the join, while rows are still well distributed: a salted join gives a hot key only a few tasks.
        parsed = attach_city_to_stream(
            messages.selectExpr("*", _parse_payload()), cities, row_id="message_id"
        )
    else:
        parsed = attach_city(messages, cities).selectExpr("*", _parse_payload())

    overflow_checks = [
        overflows_audit_type(f"reading.{metric}", metric) for metric in METRICS
    ]
    rejection_rules = {
        "unknown_city": "country IS NULL",
        "bad_json": "reading IS NULL AND time_only IS NULL",
        "bad_time": _is_bad_time(
            "coalesce(reading.recorded_at, time_only.recorded_at)"
        ),
        "bad_value": any_of(
            [
                "reading IS NULL",
                *overflow_checks,
                is_invalid_code("reading.weather_code"),
            ]
        ),
    }
    validated = parsed.selectExpr(
        "*", f"{first_matching_case(rejection_rules)} AS reason"
    ).drop("time_only")
    return validated.withColumns(
        as_column_map(payload=value_if("reason IS NOT NULL", "payload"))
    )


def rejected_messages(validated: DataFrame) -> DataFrame:
    """Return the messages that failed :func:`validate_messages`, as received, with the rejection reason."""
    return validated.filter("reason IS NOT NULL").selectExpr(*FEED.names, "reason")


def message_readings(validated: DataFrame) -> DataFrame:
    """Return the unrounded reading from each valid message, using its arrival time as ``ingested_at``."""
    return validated.filter("reason IS NULL").selectExpr(
        "message_id",
        *LOCATION_KEY,
        "latitude",
        "longitude",
        # A downstream filter on these columns may be evaluated before the one above, so the casts must not fail.
        "try_cast(reading.recorded_at AS TIMESTAMP_NTZ) AS recorded_at",
        *[f"reading.{metric}" for metric in METRICS],
        "try_cast(reading.weather_code AS INT) AS weather_code",
        "received_at AS ingested_at",
    )


def _parse_payload() -> SqlExpr:
    """Build a single-row generator that parses ``reading``, falling back to ``time_only`` if that fails."""
    reading = parse_json_object(
        "payload", recorded_at="STRING", **dict.fromkeys(READING_VALUES, "DOUBLE")
    )
    result = struct(
        reading="whole",
        time_only=value_if(
            "whole IS NULL", parse_json_object("payload", recorded_at="STRING")
        ),
    )
    return f"inline(transform(array({reading}), whole -> {result}))"


def _is_bad_time(time_string: SqlExpr) -> SqlExpr:
    return f"NOT {are_iso_minutes(time_string)} OR try_cast({time_string} AS TIMESTAMP_NTZ) IS NULL"
