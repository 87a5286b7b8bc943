"""Compare each city's daily and weekly metrics with its historical baseline.

Window partitions hold a single city's daily or weekly rows, so their size is bounded by the calendar
(365 rows a year) regardless of how many readings and versions the city has.
"""

from pyspark.sql import DataFrame

from skyledger.functions.exact import (
    SCALE,
    exact_difference,
    exact_mean,
    rounded_mean,
    to_thousandths,
)
from skyledger.functions.expressions import (
    SqlExpr,
    as_column_map,
    literal,
    aliased_columns,
    unpivot_variants,
    value_if,
    struct,
    window_spec,
)
from skyledger.marts.weekly import WEEK_KEY
from skyledger.operators.series import PRECEDING_ROWS_FRAME, calendar_window
from skyledger.schemas import DAY_KEY, LOCATION_KEY

# Output column -> (daily column, decimal places the profile mart rounds its mean to).
_DEVIATION_METRICS = {
    "temp_departure_c": ("avg_temp_c", 2),
    "humidity_departure_pct": ("avg_humidity_pct", 2),
    "precipitation_departure_mm": ("total_precipitation_mm", 3),
    "wind_departure_kmh": ("avg_wind_speed_kmh", 2),
    "heat_index_departure": ("heat_index_approx", 2),
}

# Metrics tracked for records: 1 for record highs, -1 for record lows.
RECORD_DIRECTIONS = {
    "max_temp_c": 1,
    "total_precipitation_mm": 1,
    "max_wind_speed_kmh": 1,
    "min_temp_c": -1,
}

# Per-city percentile beyond which a daily metric counts as a local extreme.
LOCAL_PERCENTILES = {
    "max_temp_c": 95,
    "total_precipitation_mm": 95,
    "avg_wind_speed_kmh": 95,
    "min_temp_c": 5,
}


def compute_latest_day_deviations(daily: DataFrame) -> DataFrame:
    """Return each city's latest-day deviations from its all-time profile and the percentage of cooler days."""
    location_window = window_spec(LOCATION_KEY)
    deviations = {
        name: exact_difference(
            column, rounded_mean(column, decimals, over=location_window)
        )
        for name, (column, decimals) in _DEVIATION_METRICS.items()
    }
    cooler_days = value_if(
        "avg_temp_c IS NOT NULL",
        f"rank() OVER {window_spec(LOCATION_KEY, 'avg_temp_c NULLS LAST')} - 1",
    )
    comparison_columns = aliased_columns(
        **deviations,
        warmer_than_pct=f"try_divide(100 * {cooler_days}, count(avg_temp_c) OVER {location_window})",
        last_date=f"max(record_date) OVER {location_window}",
    )
    return (
        daily.select(*DAY_KEY, *comparison_columns)
        .filter("record_date = last_date")
        .drop("last_date")
    )


def compute_temperature_z_scores(
    daily: DataFrame,
    lookback_days: int = 30,
    min_days: int = 10,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Compute each day's temperature z-score against the preceding ``lookback_days`` calendar days."""
    baseline_window = calendar_window(LOCATION_KEY, -lookback_days, -1)
    count = f"count(avg_temp_c) OVER {baseline_window}"
    stddev = (
        f"stddev_samp({to_thousandths('avg_temp_c')}) OVER {baseline_window} / {SCALE}"
    )
    baseline_columns = aliased_columns(
        baseline_days=count,
        baseline_mean_c=value_if(
            f"{count} >= {min_days}", exact_mean("avg_temp_c", over=baseline_window)
        ),
        baseline_stddev_c=value_if(f"{count} >= {min_days}", stddev),
    )
    return (
        daily.select(*DAY_KEY, "avg_temp_c", *baseline_columns)
        .selectExpr(
            "*",
            "try_divide(avg_temp_c - baseline_mean_c, baseline_stddev_c) AS z_score",
        )
        .selectExpr(
            "*", f"(abs(z_score) > {literal(z_threshold)}) IS TRUE AS is_anomaly"
        )
    )


def flag_weekly_change_outliers(
    weekly: DataFrame, min_weeks: int = 5, mad_threshold: int = 4
) -> DataFrame:
    """Flag temperature changes more than ``mad_threshold`` median absolute deviations from the city's median change."""
    city_window = window_spec(["city"])
    delta = to_thousandths("wow_temp_delta_c")
    deviation = f"abs({delta} - usual)"
    anomaly_columns = aliased_columns(
        median_delta_c=f"usual / {SCALE}",
        mad_c=f"mad / {SCALE}",
        is_anomaly=value_if(
            f"week_count >= {min_weeks} AND mad > 0",
            f"{deviation} > {literal(mad_threshold)} * mad",
        ),
    )
    return (
        weekly.filter("wow_temp_delta_c IS NOT NULL")
        .withColumns(
            as_column_map(
                usual=f"median({delta}) OVER {city_window}",
                week_count=f"count(*) OVER {city_window}",
            )
        )
        .withColumns(as_column_map(mad=f"median({deviation}) OVER {city_window}"))
        .select(*WEEK_KEY, "wow_temp_delta_c", *anomaly_columns)
    )


def find_record_breaking_days(daily: DataFrame, min_history: int = 30) -> DataFrame:
    """Return days on which a metric set a record after at least ``min_history`` values, with the previous record."""
    history_window = window_spec(LOCATION_KEY, "record_date", PRECEDING_ROWS_FRAME)

    def previous_record_expr(metric: str, direction: int) -> SqlExpr:
        # The minimum struct is the most extreme value, with ties broken by earliest date.
        candidate = struct(
            merit=f"{literal(-direction)} * {metric}",
            amount=metric,
            set_on="record_date",
        )
        previous_record = (
            f"min({value_if(f'{metric} IS NOT NULL', candidate)}) OVER {history_window}"
        )
        return value_if(
            f"count({metric}) OVER {history_window} >= {min_history}", previous_record
        )

    record_exprs = {
        f"{metric}_record": previous_record_expr(metric, direction)
        for metric, direction in RECORD_DIRECTIONS.items()
    }
    metric_variants = {
        metric: {
            "new_record": metric,
            "direction": literal(direction),
            "record": f"{metric}_record",
        }
        for metric, direction in RECORD_DIRECTIONS.items()
    }
    previous_record_columns = aliased_columns(
        previous_record="record.amount", previous_record_date="record.set_on"
    )
    return (
        daily.withColumns(as_column_map(**record_exprs))
        .selectExpr(*DAY_KEY, unpivot_variants("measure", metric_variants))
        .filter("direction * (new_record - record.amount) > 0")
        .select(*DAY_KEY, "measure", "new_record", *previous_record_columns)
    )


def find_local_extreme_days(daily: DataFrame, min_days: int = 30) -> DataFrame:
    """Return days on which a metric is beyond the city's nearest-rank percentile threshold."""
    metric_variants = {
        name: {"day_value": name, "percent": literal(percent)}
        for name, percent in LOCAL_PERCENTILES.items()
    }
    metric_window = window_spec((*LOCATION_KEY, "measure"))
    ordered_window = window_spec((*LOCATION_KEY, "measure"), "day_value")
    percentile_value = value_if("place = ceil(percent * day_count / 100)", "day_value")
    return (
        daily.selectExpr(*DAY_KEY, unpivot_variants("measure", metric_variants))
        .filter("day_value IS NOT NULL")
        .withColumns(
            as_column_map(
                place=f"row_number() OVER {ordered_window}",
                day_count=f"count(*) OVER {metric_window}",
            )
        )
        .filter(f"day_count >= {min_days}")
        .withColumns(
            as_column_map(threshold=f"max({percentile_value}) OVER {metric_window}")
        )
        .filter("if(percent < 50, day_value < threshold, day_value > threshold)")
        .select(*DAY_KEY, "measure", "day_value", "threshold")
    )
