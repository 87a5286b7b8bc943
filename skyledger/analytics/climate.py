"""Climate statistics: diurnal profiles, monthly normals, year-over-year changes, trends and weather transitions."""

from pyspark.sql import DataFrame

from skyledger.functions.conditions import dominant_label
from skyledger.functions.exact import (
    exact_difference,
    exact_mean,
    exact_sum,
    rounded_mean,
)
from skyledger.functions.expressions import (
    SqlExpr,
    aliased_columns,
    value_if,
    window_spec,
)
from skyledger.marts.daily import IS_RAINY_DAY
from skyledger.operators.series import range_frame
from skyledger.schemas import LOCATION_KEY


def compute_monthly_normals(daily: DataFrame) -> DataFrame:
    """Compute temperature quantiles and rainfall normals for each city and calendar month.

    The quantiles are exact, which is cheap since a group holds at most 31 days per year.
    """
    quantiles = "percentile(avg_temp_c, array(0.1, 0.5, 0.9))"
    aggregations = aliased_columns(
        day_count="count(*)",
        year_count="bigint(size(collect_set(record_year)))",
        mean_temp_c=exact_mean("avg_temp_c"),
        p10_temp_c=f"{quantiles}[0]",
        median_temp_c=f"{quantiles}[1]",
        p90_temp_c=f"{quantiles}[2]",
        mean_daily_precipitation_mm=exact_mean("total_precipitation_mm"),
        rainy_days_pct=f"100 * count_if({IS_RAINY_DAY}) / count(*)",
    )
    return daily.groupBy(*LOCATION_KEY, "record_month").agg(*aggregations)


def compute_diurnal_profile(staged: DataFrame) -> DataFrame:
    """Compute mean conditions, chance of rain and most common weather for each city and hour of the day."""
    aggregations = aliased_columns(
        readings="count(*)",
        mean_temp_c=exact_mean("temperature_c"),
        mean_humidity_pct=exact_mean("humidity_pct"),
        mean_wind_speed_kmh=exact_mean("wind_speed_kmh"),
        rain_chance_pct="try_divide(100 * count_if(precipitation_mm > 0), count(precipitation_mm))",
        dominant_weather=dominant_label("weather_description"),
    )
    return staged.groupBy(*LOCATION_KEY, "record_hour").agg(*aggregations)


def compare_year_over_year(daily: DataFrame) -> DataFrame:
    """Compare monthly temperature and rainfall with the same month exactly one year earlier."""
    prior_year_window = window_spec(
        (*LOCATION_KEY, "record_month"), "record_year", range_frame(-1, -1)
    )

    def prior_year_expr(column: str) -> SqlExpr:
        return f"max({column}) OVER {prior_year_window}"

    aggregations = aliased_columns(
        day_count="count(*)",
        avg_temp_c=rounded_mean("avg_temp_c", 2),
        total_precipitation_mm=exact_sum("total_precipitation_mm"),
    )
    yoy_columns = aliased_columns(
        prior_day_count=f"coalesce({prior_year_expr('day_count')}, 0)",
        yoy_temp_delta_c=exact_difference("avg_temp_c", prior_year_expr("avg_temp_c")),
        yoy_precipitation_delta_mm=exact_difference(
            "total_precipitation_mm", prior_year_expr("total_precipitation_mm")
        ),
    )
    return (
        daily.groupBy(*LOCATION_KEY, "record_year", "record_month")
        .agg(*aggregations)
        .select("*", *yoy_columns)
    )


def fit_linear_trend(daily: DataFrame) -> DataFrame:
    """Fit a least-squares regression of daily temperature on date for each city, in a single aggregation."""
    epoch_day = value_if("avg_temp_c IS NOT NULL", "unix_date(record_date)")
    has_variance = "min(avg_temp_c) < max(avg_temp_c)"
    slope = f"CASE WHEN {has_variance} THEN regr_slope(avg_temp_c, {epoch_day}) WHEN count(avg_temp_c) >= 2 THEN 0e0 END"
    aggregations = aliased_columns(
        day_count="count(avg_temp_c)",
        slope_c_per_day=slope,
        start_temp_c=f"{exact_mean('avg_temp_c')} - {slope} * (avg({epoch_day}) - min({epoch_day}))",
        r_squared=value_if(has_variance, f"regr_r2(avg_temp_c, {epoch_day})"),
    )
    return daily.groupBy(*LOCATION_KEY).agg(*aggregations)


def compute_transition_probabilities(daily: DataFrame) -> DataFrame:
    """Compute per-country transition probabilities between dominant weather labels on consecutive dates."""
    ordered_window = window_spec(LOCATION_KEY, "record_date")
    transition_columns = aliased_columns(
        from_weather=f"lag(dominant_weather) OVER {ordered_window}",
        to_weather="dominant_weather",
        days_apart=f"datediff(record_date, lag(record_date) OVER {ordered_window})",
    )
    from_total = (
        f"sum(transition_count) OVER {window_spec(['country', 'from_weather'])}"
    )
    return (
        daily.select("country", *transition_columns)
        .filter("days_apart = 1")
        .groupBy("country", "from_weather", "to_weather")
        .agg(*aliased_columns(transition_count="count(*)"))
        .selectExpr("*", f"transition_count / {from_total} AS probability")
    )
