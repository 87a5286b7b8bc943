"""Validate landed weather API responses and explode their parallel arrays into readings."""

from datetime import date

from pyspark.sql import DataFrame

from skyledger.functions.expressions import (
    SqlExpr,
    any_of,
    as_column_map,
    optimizer_barrier,
    first_matching_case,
    comma_separated,
    literal,
    value_if,
)
from skyledger.functions.payloads import (
    are_iso_minutes,
    is_invalid_code,
    overflows_audit_type,
    parse_json_object,
)
from skyledger.schemas import METRICS, LOCATION_KEY, RESPONSES
from skyledger.session import expected_cores
from skyledger.sources.cities import attach_city_to_payloads

# Maps each column to the API field that holds its hourly series.
HOURLY_API_FIELDS = {
    "temperature_c": "temperature_2m",
    "humidity_pct": "relative_humidity_2m",
    "precipitation_mm": "precipitation",
    "wind_speed_kmh": "wind_speed_10m",
    "weather_code": "weathercode",
}

# Payloads compress about 20x, so one input split holds enough work for this many tasks.
_TASKS_PER_SPLIT = 8


def filter_by_date_range(responses: DataFrame, start: date, end: date) -> DataFrame:
    """Keep responses whose requested range overlaps ``start`` to ``end``, or whose payload may contain such a date.

    A substring search is far cheaper than parsing the payload. A timestamp can only be in range if its date
    prefix appears in the text, or if a Unicode escape sequence might encode it.
    """

    def get_date_prefix(day: date) -> str:
        if day.year not in (start.year, end.year):
            return day.isoformat()[: len("yyyy-")]
        is_boundary_month = day.replace(day=1) in (
            start.replace(day=1),
            end.replace(day=1),
        )
        return day.isoformat()[: len("yyyy-MM-d" if is_boundary_month else "yyyy-MM-")]

    prefixes = {
        get_date_prefix(date.fromordinal(ordinal))
        for ordinal in range(start.toordinal(), end.toordinal() + 1)
    }
    predicates = [
        f"contains(payload, {literal(substring)})"
        for substring in (*sorted(prefixes), "\\u")
    ]
    return responses.filter(
        any_of(
            [
                f"start_date <= {literal(end)} AND end_date >= {literal(start)}",
                *predicates,
            ]
        )
    )


def validate_responses(responses: DataFrame, cities: DataFrame) -> DataFrame:
    """Return every response with its city details and either a rejection ``reason`` or its parsed arrays.

    Each response is accepted or rejected independently and as a whole; ``reason`` is null if valid, else the first of
    http_error, unknown_city, bad_json, missing_field, unequal_lengths, bad_time and bad_value that applies.
    Implausible values are accepted and left to the data quality checks.
    """
    content_error = _shape_error_reason(
        "hourly",
        "times",
        otherwise=first_matching_case({"bad_value": _has_bad_number("hourly")}),
    )
    reason = first_matching_case(
        {
            "http_error": "http_status IS NULL OR http_status >= 400",
            "unknown_city": "country IS NULL",
        },
        otherwise=f"if(hourly IS NULL, {_parse_failure_reason()}, {content_error})",
    )
    array_columns = {
        column: f"hourly.{field}" for column, field in HOURLY_API_FIELDS.items()
    }
    return (
        attach_city_to_payloads(
            _repartition_for_parallelism(responses.selectExpr(*RESPONSES.names)), cities
        )
        .withColumns(as_column_map(hourly=optimizer_barrier(_parse_hourly("DOUBLE"))))
        .withColumns(as_column_map(times=optimizer_barrier(_parse_times("hourly"))))
        .withColumns(as_column_map(reason=optimizer_barrier(reason)))
        .withColumns(
            as_column_map(
                payload=value_if("reason IS NOT NULL", "payload"), **array_columns
            )
        )
        .drop("hourly")
    )


def rejected_responses(validated: DataFrame) -> DataFrame:
    """Return the responses that failed :func:`validate_responses`, as landed, with the rejection reason."""
    return validated.filter("reason IS NOT NULL").selectExpr(*RESPONSES.names, "reason")


def accepted_readings(validated: DataFrame) -> DataFrame:
    """Explode each response that passed :func:`validate_responses` into one unrounded reading per timestamp."""
    return (
        validated.filter("reason IS NULL")
        .selectExpr(
            "*",
            f"posexplode(arrays_zip(times, {comma_separated(HOURLY_API_FIELDS)})) AS (hour_index, reading)",
        )
        .selectExpr(
            "response_id",
            "hour_index",
            *LOCATION_KEY,
            "latitude",
            "longitude",
            "reading.times AS recorded_at",
            *[f"reading.{metric}" for metric in METRICS],
            "int(reading.weather_code) AS weather_code",
            "fetched_at AS ingested_at",
        )
    )


def _repartition_for_parallelism(responses: DataFrame) -> DataFrame:
    num_splits = responses.rdd.getNumPartitions()
    cores = expected_cores(responses.sparkSession)
    if not 0 < 2 * num_splits <= cores:
        return responses
    return responses.repartition(
        min(cores, num_splits * _TASKS_PER_SPLIT), "response_id"
    )


def _parse_hourly(element_type: str) -> SqlExpr:
    fields_ddl = comma_separated(
        f"{field}: ARRAY<{element_type}>" for field in HOURLY_API_FIELDS.values()
    )
    return (
        parse_json_object(
            "payload", hourly=f"STRUCT<time: ARRAY<STRING>, {fields_ddl}>"
        )
        + ".hourly"
    )


def _parse_times(hourly: SqlExpr) -> SqlExpr:
    return f"try_cast({hourly}.time AS ARRAY<TIMESTAMP_NTZ>)"


def _parse_failure_reason() -> SqlExpr:
    """Build the rejection reason for payloads that do not match the numeric schema; only these are reparsed.

    Any JSON value can be read as a string, so if the arrays are valid as strings, an element was non-numeric.
    """
    shape_error = _shape_error_reason(
        "texts", _parse_times("texts"), otherwise="'bad_value'"
    )
    fallback_reason = (
        f"transform(array({_parse_hourly('STRING')}), texts -> {shape_error})[0]"
    )
    return first_matching_case(
        {"bad_json": f"{parse_json_object('payload')} IS NULL"},
        otherwise=fallback_reason,
    )


def _shape_error_reason(
    hourly: SqlExpr, timestamps: SqlExpr, otherwise: SqlExpr
) -> SqlExpr:
    raw_times = f"{hourly}.time"
    value_arrays = [f"{hourly}.{field}" for field in HOURLY_API_FIELDS.values()]
    rejection_rules = {
        "missing_field": any_of(
            f"{values} IS NULL" for values in (raw_times, *value_arrays)
        ),
        "unequal_lengths": any_of(
            f"size({values}) != size({raw_times})" for values in value_arrays
        ),
        "bad_time": f"exists({timestamps}, moment -> moment IS NULL) IS NOT FALSE OR NOT {are_iso_minutes(raw_times)}",
    }
    return first_matching_case(rejection_rules, otherwise)


def _has_bad_number(hourly: SqlExpr) -> SqlExpr:
    overflow_checks = [
        overflows_audit_type(
            f"{array_func}({hourly}.{HOURLY_API_FIELDS[metric]})", metric
        )
        for metric in METRICS
        for array_func in ("array_min", "array_max")
    ]
    return any_of(
        [
            *overflow_checks,
            f"exists({hourly}.{HOURLY_API_FIELDS['weather_code']}, code -> {is_invalid_code('code')})",
        ]
    )
