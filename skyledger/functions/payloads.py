"""Strict JSON parsing and validation rules shared by API responses and streaming messages."""

import secrets

from skyledger.functions.exact import overflows
from skyledger.functions.expressions import SqlExpr, comma_separated, literal
from skyledger.schemas import AUDIT_READINGS

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rest",
}

# An unguessable field name prevents a payload from closing the envelope or injecting another one.
_SENTINEL_FIELD = f"sealed_{secrets.token_hex(12)}"
_ENVELOPE_START = f'{{"{_SENTINEL_FIELD}":['
_ENVELOPE_END = f',{{"{_SENTINEL_FIELD}":"end"}}]}}'

_ISO_MINUTES_PATTERN = r"\A(?:(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d,)*+\z"


def parse_json_object(text: SqlExpr, **field_types: str) -> SqlExpr:
    """Parse ``text`` into a struct; null unless it is exactly one JSON object whose known fields match ``field_types``.

    ``from_json`` stops after the first value and ignores the rest. Wrapping the text in an envelope
    exposes trailing content as a syntax error or an extra array element.
    """
    fields = comma_separated(
        f"{name}: {dtype}"
        for name, dtype in {**field_types, _SENTINEL_FIELD: "STRING"}.items()
    )
    schema = literal(f"{_SENTINEL_FIELD} ARRAY<STRUCT<{fields}>>, rest STRING")
    options = comma_separated(
        literal(item) for option in _STRICT_JSON_OPTIONS.items() for item in option
    )
    wrapped_json = (
        f"concat({literal(_ENVELOPE_START)}, {text}, {literal(_ENVELOPE_END)})"
    )
    is_valid = f"it.rest IS NULL AND size(it.{_SENTINEL_FIELD}) = 2 AND get(it.{_SENTINEL_FIELD}, 1).{_SENTINEL_FIELD} IS NOT NULL"
    # Filtering a one-element array validates the result without parsing the JSON again.
    return f"get(filter(array(from_json({wrapped_json}, {schema}, map({options}))), it -> {is_valid}), 0).{_SENTINEL_FIELD}[0]"


def are_iso_minutes(timestamps: SqlExpr) -> SqlExpr:
    """Check whether a string, or every string in an array, matches ``yyyy-MM-ddTHH:mm``. Nulls are accepted."""
    return f"concat_ws(',', {timestamps}, '') RLIKE {literal(_ISO_MINUTES_PATTERN)}"


def overflows_audit_type(value: SqlExpr, column: str) -> SqlExpr:
    """Check whether ``value`` overflows the type of ``column`` in the audit trail."""
    return overflows(value, AUDIT_READINGS[column].dataType)


def is_invalid_code(code: SqlExpr) -> SqlExpr:
    """Check whether a JSON number is not a valid signed 32-bit integer."""
    return f"({code} != rint({code}) OR {code} < {-(2**31)} OR {code} >= {2**31})"
