"""Daily feature table with calendar-based lags and trailing aggregates, free of look-ahead leakage."""

from pyspark.sql import DataFrame

from skyledger.functions.exact import SCALE, to_thousandths
from skyledger.functions.expressions import SqlExpr, as_column_map, value_if
from skyledger.marts.daily import DAILY, IS_RAINY_DAY
from skyledger.operators.series import calendar_window
from skyledger.schemas import DAY_KEY, DOUBLE, INT, LOCATION_KEY, schema, column_types
from skyledger.sources.tables import TableLayout

FEATURES = TableLayout(
    name="daily_features",
    schema=schema(
        **column_types(DAILY.schema, *DAY_KEY),
        day_of_year=INT,
        **column_types(
            DAILY.schema,
            "avg_temp_c",
            "avg_humidity_pct",
            "total_precipitation_mm",
            "avg_wind_speed_kmh",
            "heat_index_approx",
            "dominant_weather",
        ),
        temp_lag_1d_c=DOUBLE,
        temp_lag_7d_c=DOUBLE,
        temp_mean_7d_c=DOUBLE,
        temp_mean_30d_c=DOUBLE,
        rain_sum_7d_mm=DOUBLE,
        days_since_rain=INT,
    ),
    order_by=DAILY.order_by,
    split_on="record_date",
)


def trailing_sum(value: SqlExpr, window_days: int) -> SqlExpr:
    """Return a city's exact sum over the ``window_days`` dates ending on the current one; null if there are no values."""
    total, count = _trailing_total_and_count(value, window_days)
    return value_if(f"{count} > 0", f"{total} / {SCALE}")


def trailing_mean(value: SqlExpr, window_days: int) -> SqlExpr:
    total, count = _trailing_total_and_count(value, window_days)
    return f"try_divide({total}, {count} * {SCALE})"


def value_at_day_offset(value: SqlExpr, offset_days: int) -> SqlExpr:
    """Return a city's value exactly ``offset_days`` days later (earlier if negative); null if that day is missing."""
    return (
        f"max({value}) OVER {calendar_window(LOCATION_KEY, offset_days, offset_days)}"
    )


def add_features(daily_df: DataFrame) -> DataFrame:
    """Add the feature columns to the daily rows. All windows share one partitioning and one sort."""
    last_rain_date = f"max({value_if(IS_RAINY_DAY, 'record_date')}) OVER {calendar_window(LOCATION_KEY, None, 0)}"
    feature_cols = as_column_map(
        day_of_year="dayofyear(record_date)",
        temp_lag_1d_c=value_at_day_offset("avg_temp_c", -1),
        temp_lag_7d_c=value_at_day_offset("avg_temp_c", -7),
        temp_mean_7d_c=trailing_mean("avg_temp_c", 7),
        temp_mean_30d_c=trailing_mean("avg_temp_c", 30),
        rain_sum_7d_mm=trailing_sum("total_precipitation_mm", 7),
        days_since_rain=f"datediff(record_date, {last_rain_date})",
    )
    return daily_df.withColumns(feature_cols)


def _trailing_total_and_count(value: SqlExpr, window_days: int) -> list[SqlExpr]:
    """Compute the sum and count as differences of running totals, since Spark recomputes a sliding frame for every row."""
    current_window = calendar_window(LOCATION_KEY, None, 0)
    lagged_window = calendar_window(LOCATION_KEY, None, -window_days)
    aggregates = (f"sum({to_thousandths(value)})", f"count({value})")
    return [
        f"({aggregate} OVER {current_window} - coalesce({aggregate} OVER {lagged_window}, 0))"
        for aggregate in aggregates
    ]
