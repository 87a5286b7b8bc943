"""Analytics queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import (
    baselines,
    climate,
    geography,
    interpolation,
    rainfall,
    risk,
    sketches,
)
from skyledger.marts.daily import read_daily
from skyledger.marts.extreme import find_extreme_days
from skyledger.marts.staging import stage
from skyledger.marts.weekly import trend_weeks
from skyledger.sources.inputs import read_cities, read_raw


def latest_day_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's latest day with its historical baseline.

    One row per city and country, with deviations from the profile and the percentage of days that were cooler.
    """
    return baselines.compute_latest_day_deviations(read_daily(spark, data_dir))


def daily_temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days that are much warmer or colder than the preceding month.

    Each daily row gets a z-score against the preceding 30 calendar days; an absolute value above 3 is an anomaly.
    """
    return baselines.compute_temperature_z_scores(
        read_daily(spark, data_dir, "temperature_c")
    )


def weekly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag abrupt week-over-week temperature changes.

    Each change is scored using the city's median change and median absolute deviation, which are robust to
    outliers.
    """
    return baselines.flag_weekly_change_outliers(
        trend_weeks(read_daily(spark, data_dir, "temperature_c"))
    )


def record_breaking_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days that set a record high for temperature, rain or wind, or a record low for temperature.

    One row per day and metric, with the previous record. A city's first 30 values are not reported as records.
    """
    return baselines.find_record_breaking_days(read_daily(spark, data_dir))


def local_percentile_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most extreme 5% of days for each city.

    One row per day and metric, with the city's threshold. Per-city thresholds suit desert or tundra climates
    better than global ones.
    """
    return baselines.find_local_extreme_days(read_daily(spark, data_dir))


def seasonal_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's monthly climate normals.

    One row per city, country and calendar month, with temperature quantiles and rainfall across all years.
    """
    return climate.compute_monthly_normals(
        read_daily(spark, data_dir, "temperature_c", "precipitation_mm")
    )


def diurnal_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's typical conditions by hour of the day.

    One row per city, country and hour at UTC+3.
    """
    return climate.compute_diurnal_profile(stage(read_raw(spark, data_dir)))


def monthly_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year changes in monthly temperature and rainfall.

    One row per city, country and month; the day counts show whether both months have comparable coverage.
    """
    return climate.compare_year_over_year(
        read_daily(spark, data_dir, "temperature_c", "precipitation_mm")
    )


def temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's temperature trend in degrees per day.

    One least-squares fit per city and country. Seasonality is not removed, so it dominates short histories.
    """
    return climate.fit_linear_trend(read_daily(spark, data_dir, "temperature_c"))


def condition_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-to-day weather transition probabilities.

    One row per country and pair of dominant labels seen on consecutive dates.
    """
    return climate.compute_transition_probabilities(read_daily(spark, data_dir))


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill short temperature gaps for charts and methods that need a regular time series.

    One row per city and hour. Gaps of up to five hours are interpolated and flagged; longer gaps are not filled.
    """
    return interpolation.interpolate_short_gaps(
        stage(read_raw(spark, data_dir, "temperature_c"))
    )


def severity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate metrics for a severe-weather dashboard.

    Counts days per severity level and cities affected by country and month, with subtotals and a grand total.
    """
    return risk.build_severity_cube(read_daily(spark, data_dir))


def city_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each country's top five cities by severity score per observed day."""
    return risk.rank_cities_by_risk(read_daily(spark, data_dir))


def extreme_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group extreme days into episodes such as heatwaves and cold snaps.

    One row per city, country, flag and run of consecutive dates.
    """
    return risk.group_flag_episodes(find_extreme_days(read_daily(spark, data_dir)))


def dry_and_wet_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the duration of each city's dry and wet spells, including the current one.

    One row per city, country and kind of spell.
    """
    return rainfall.compute_spell_statistics(
        read_daily(spark, data_dir, "precipitation_mm")
    )


def rain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rainfall per event, so storms are not split at midnight as they are in daily totals.

    One row per session of a city's wet readings, with at most six hours between consecutive readings.
    """
    return rainfall.group_rain_events(
        stage(read_raw(spark, data_dir, "precipitation_mm"))
    )


def peak_rain_accumulations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's peak rainfall over rolling windows of 1, 3, 6, 24 and 72 hours."""
    raw = read_raw(spark, data_dir, "precipitation_mm")
    return rainfall.peak_accumulations(stage(raw))


def nearest_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five nearest neighbours within 150 km of each listed city, for validation or imputation."""
    return geography.find_neighbours(read_cities(spark, data_dir))


def neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a city's temperature deviates from that of its neighbours.

    One row per listed city and date with its neighbours' median, which can also be used to impute missing values.
    """
    return geography.compare_with_neighbours(
        read_daily(spark, data_dir, "temperature_c"), read_cities(spark, data_dir)
    )


def regional_rain_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster heavy-rain days into regional systems, so a storm spanning several cities and dates counts once.

    One row per heavy-rain day of a listed city, with the identifier and extent of its system.
    """
    return geography.cluster_rain_systems(
        read_daily(spark, data_dir, "precipitation_mm"), read_cities(spark, data_dir)
    )


def approx_metric_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each hourly metric per country and month, as a basis for choosing thresholds."""
    return sketches.estimate_metric_percentiles(stage(read_raw(spark, data_dir)))


def approx_version_overhead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate stored rows per distinct city-hour in a single pass, to identify months worth compacting."""
    return sketches.estimate_version_overhead(read_raw(spark, data_dir))


def approx_dominant_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent hourly weather label and code per country and month."""
    return sketches.compute_dominant_conditions(stage(read_raw(spark, data_dir)))
