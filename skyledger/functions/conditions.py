"""Map present-weather codes to labels and find the most frequent label in a group."""

from skyledger.functions.expressions import (
    SqlExpr,
    any_of,
    first_matching_case,
    comma_separated,
    literal,
)

# Inclusive ranges of WMO present-weather codes for each label.
CODE_RANGES = {
    "Clear Sky": [(0, 0)],
    "Partly Cloudy": [(1, 3)],
    "Foggy": [(45, 45), (48, 48)],
    "Drizzle / Rain": [(51, 67)],
    "Snow": [(71, 77)],
    "Rain Showers": [(80, 82)],
    "Thunderstorm": [(95, 99)],
}
UNKNOWN = "Unknown"
LABELS = (*CODE_RANGES, UNKNOWN)


def weather_label(code: SqlExpr) -> SqlExpr:
    """Map a weather code to its label; null and unmapped codes become 'Unknown'."""
    cases = {
        label: any_of(f"{code} >= {low} AND {code} <= {high}" for low, high in ranges)
        for label, ranges in CODE_RANGES.items()
    }
    return first_matching_case(cases, otherwise=literal(UNKNOWN))


def dominant_label(label: SqlExpr) -> SqlExpr:
    """Return the most frequent label in a group, breaking ties alphabetically.

    One counter per label keeps the aggregation in whole-stage codegen with fixed-width buffers, whereas
    ``mode`` would allocate a hash map per group and fall back to sort-based aggregation.
    """
    label_literals = [literal(name) for name in sorted(LABELS)]
    counts = comma_separated(
        f"count(CASE WHEN {label} = {name} THEN 1 END)" for name in label_literals
    )
    return f"elt(int(array_position(array({counts}), greatest({counts}))), {comma_separated(label_literals)})"
