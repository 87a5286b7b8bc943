"""The weekly mart: ISO-week aggregates with week-over-week changes and a rolling mean temperature."""

from pyspark.sql import DataFrame

from skyledger.functions.conditions import dominant_label
from skyledger.functions.exact import exact_difference, exact_sum, rounded_mean
from skyledger.functions.expressions import (
    SqlExpr,
    as_column_map,
    aliased_columns,
    window_spec,
)
from skyledger.functions.times import week_start
from skyledger.marts.daily import IS_RAINY_DAY
from skyledger.schemas import DATE, DOUBLE, INT, LONG, LOCATION_KEY, STRING, schema
from skyledger.sources.tables import TableLayout

WEEK_KEY = (*LOCATION_KEY, "week_start_date")

# Partitioned by city only, across countries: about 52 rows per year, regardless of polling frequency.
HISTORY = window_spec(["city"], "week_start_date, country")

# The current row and three preceding rows, the longest lookback of any trend column.
ROLLING_WEEKS = window_spec(["city"], "week_start_date, country", "ROWS 3 PRECEDING")

WEEKLY = TableLayout(
    name="weekly_trends",
    schema=schema(
        city=STRING,
        country=STRING,
        iso_year=INT,
        iso_week=INT,
        week_start_date=DATE,
        avg_temp_c=DOUBLE,
        min_temp_c=DOUBLE,
        max_temp_c=DOUBLE,
        total_precipitation_mm=DOUBLE,
        rainy_days=LONG,
        avg_wind_speed_kmh=DOUBLE,
        avg_humidity_pct=DOUBLE,
        dominant_weather=STRING,
        days_in_week=LONG,
        wow_temp_delta_c=DOUBLE,
        wow_precipitation_delta_mm=DOUBLE,
        rolling_4w_avg_temp_c=DOUBLE,
    ),
    order_by=("city", "week_start_date", "country"),
    split_on="week_start_date",
)


def trend_weeks(daily: DataFrame) -> DataFrame:
    return add_trends(summarise_weeks(daily)).selectExpr(*WEEKLY.schema.names)


def summarise_weeks(daily: DataFrame) -> DataFrame:
    """Aggregate daily rows by location and week, without the trend columns. Partial weeks are retained."""
    aggregations = aliased_columns(
        avg_temp_c=rounded_mean("avg_temp_c", 2),
        min_temp_c="min(min_temp_c)",
        max_temp_c="max(max_temp_c)",
        total_precipitation_mm=exact_sum("total_precipitation_mm"),
        rainy_days=f"count_if({IS_RAINY_DAY})",
        avg_wind_speed_kmh=rounded_mean("avg_wind_speed_kmh", 2),
        avg_humidity_pct=rounded_mean("avg_humidity_pct", 2),
        dominant_weather=dominant_label("dominant_weather"),
        days_in_week="count(*)",
    )
    return daily.groupBy(
        *LOCATION_KEY, *aliased_columns(week_start_date=week_start("record_date"))
    ).agg(*aggregations)


def add_trends(weekly: DataFrame) -> DataFrame:
    """Add the ISO year and week, and each city's week-over-week deltas and rolling mean, skipping missing weeks."""

    def compute_delta(column: str) -> SqlExpr:
        return exact_difference(column, f"lag({column}) OVER {HISTORY}")

    trend_columns = as_column_map(
        iso_year="extract(YEAROFWEEK FROM week_start_date)",
        iso_week="weekofyear(week_start_date)",
        wow_temp_delta_c=compute_delta("avg_temp_c"),
        wow_precipitation_delta_mm=compute_delta("total_precipitation_mm"),
        rolling_4w_avg_temp_c=rounded_mean("avg_temp_c", 2, over=ROLLING_WEEKS),
    )
    return weekly.withColumns(trend_columns)
