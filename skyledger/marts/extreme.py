"""The extreme-day mart: days that breach at least one of seven thresholds, with a severity score and level."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from skyledger.functions.expressions import (
    as_column_map,
    first_matching_case,
    literal,
    sum_of,
)
from skyledger.marts.daily import DAILY
from skyledger.schemas import BOOLEAN, DAY_KEY, INT, STRING, schema, column_types
from skyledger.sources.tables import TableLayout


class Threshold(NamedTuple):
    column: str
    comparison: str
    limit: int | str


# Alert thresholds: each flag's daily column, comparison operator and limit.
FLAG_THRESHOLDS = {
    "is_heatwave": Threshold("max_temp_c", ">", 35),
    "is_cold_snap": Threshold("min_temp_c", "<", 10),
    "is_heavy_rain": Threshold("total_precipitation_mm", ">", 20),
    "is_extreme_rain": Threshold("total_precipitation_mm", ">", 50),
    "is_high_wind": Threshold("avg_wind_speed_kmh", ">", 40),
    "is_storm_day": Threshold("dominant_weather", "=", "Thunderstorm"),
    "is_high_humidity": Threshold("avg_humidity_pct", ">", 85),
}
HEAVY_RAIN_MM = FLAG_THRESHOLDS["is_heavy_rain"].limit
EXTREME_RAIN_MM = FLAG_THRESHOLDS["is_extreme_rain"].limit

# Minimum score for each severity level.
SEVERITY_LEVELS = {"Advisory": 1, "Watch": 2, "Warning": 3}

EXTREME = TableLayout(
    name="extreme_days",
    schema=schema(
        **column_types(
            DAILY.schema,
            *DAY_KEY,
            "avg_temp_c",
            "max_temp_c",
            "min_temp_c",
            "total_precipitation_mm",
            "avg_wind_speed_kmh",
            "max_wind_speed_kmh",
            "avg_humidity_pct",
            "dominant_weather",
            "heat_index_approx",
        ),
        **dict.fromkeys(FLAG_THRESHOLDS, BOOLEAN),
        severity_score=INT,
        severity_level=STRING,
    ),
    order_by=DAILY.order_by,
    split_on="record_date",
)


def score_days(daily: DataFrame) -> DataFrame:
    """Add the alert flags, severity score and severity level to each daily row.

    The score is null if any compared value is null, even if other flags are set. The level is null when the
    score is zero or null.
    """
    flags = {
        flag: f"{column} {comparison} {literal(limit)}"
        for flag, (column, comparison, limit) in FLAG_THRESHOLDS.items()
    }
    score = sum_of(f"int({flag})" for flag in flags.values())
    level = first_matching_case(
        {
            name: f"severity_score >= {min_score}"
            for name, min_score in reversed(SEVERITY_LEVELS.items())
        }
    )
    return daily.withColumns(as_column_map(**flags, severity_score=score)).withColumns(
        as_column_map(severity_level=level)
    )


def find_extreme_days(daily: DataFrame) -> DataFrame:
    return (
        score_days(daily).filter("severity_score > 0").selectExpr(*EXTREME.schema.names)
    )
