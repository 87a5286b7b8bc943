"""The profile mart: an all-time climate baseline per city and country."""

from pyspark.sql import DataFrame

from skyledger.functions.conditions import dominant_label
from skyledger.functions.exact import exact_difference, round_ratio, rounded_mean
from skyledger.functions.expressions import aliased_columns
from skyledger.marts.daily import IS_RAINY_DAY
from skyledger.schemas import DATE, DOUBLE, LONG, LOCATION_KEY, STRING, schema
from skyledger.sources.tables import TableLayout

PROFILE = TableLayout(
    name="city_profile",
    schema=schema(
        city=STRING,
        country=STRING,
        first_record_date=DATE,
        last_record_date=DATE,
        total_days_observed=LONG,
        overall_avg_temp_c=DOUBLE,
        all_time_min_temp_c=DOUBLE,
        all_time_max_temp_c=DOUBLE,
        temp_range_c=DOUBLE,
        overall_avg_humidity_pct=DOUBLE,
        avg_daily_precipitation_mm=DOUBLE,
        wettest_day_precipitation_mm=DOUBLE,
        rainy_days_count=LONG,
        rainy_days_pct=DOUBLE,
        overall_avg_wind_speed_kmh=DOUBLE,
        all_time_max_wind_speed_kmh=DOUBLE,
        most_frequent_weather=STRING,
        avg_heat_index=DOUBLE,
    ),
    order_by=LOCATION_KEY,
)


def profile_cities(daily: DataFrame) -> DataFrame:
    """Aggregate the rounded daily rows by location, weighting days equally regardless of their reading count."""
    rainy_day_count = f"count_if({IS_RAINY_DAY})"
    min_temp = "min(min_temp_c)"
    max_temp = "max(max_temp_c)"
    aggregations = aliased_columns(
        first_record_date="min(record_date)",
        last_record_date="max(record_date)",
        total_days_observed="count(*)",
        overall_avg_temp_c=rounded_mean("avg_temp_c", 2),
        all_time_min_temp_c=min_temp,
        all_time_max_temp_c=max_temp,
        temp_range_c=exact_difference(max_temp, min_temp),
        overall_avg_humidity_pct=rounded_mean("avg_humidity_pct", 2),
        avg_daily_precipitation_mm=rounded_mean("total_precipitation_mm", 3),
        wettest_day_precipitation_mm="max(total_precipitation_mm)",
        rainy_days_count=rainy_day_count,
        rainy_days_pct=round_ratio(f"100 * {rainy_day_count}", "count(*)", 1),
        overall_avg_wind_speed_kmh=rounded_mean("avg_wind_speed_kmh", 2),
        all_time_max_wind_speed_kmh="max(max_wind_speed_kmh)",
        most_frequent_weather=dominant_label("dominant_weather"),
        avg_heat_index=rounded_mean("heat_index_approx", 2),
    )
    return daily.groupBy(*LOCATION_KEY).agg(*aggregations)
