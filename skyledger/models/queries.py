"""Queries that build the feature table and run the models on the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.marts.daily import DAILY, read_daily
from skyledger.marts.profile import profile_cities
from skyledger.marts.staging import stage
from skyledger.models.clusters import cluster_climates
from skyledger.models.country_index import compute_temperature_index
from skyledger.models.features import FEATURES, add_features
from skyledger.models.labelling import predict_labels
from skyledger.models.next_day import (
    forecast_extremes,
    forecast_temperature,
    forecast_next_day,
)
from skyledger.models.outliers import score_multivariate_outliers
from skyledger.session import materialize
from skyledger.sources.inputs import read_raw
from skyledger.sources.tables import Warehouse

SPLIT_DATE = date(2025, 2, 15)


def daily_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table used to train daily weather models.

    Each daily row gets lags and trailing means by calendar date; no column uses future data.
    """
    return Warehouse.in_scratch(spark).publish(
        FEATURES, add_features(read_daily(spark, data_dir))
    )


def next_day_temperature_model(
    spark: SparkSession, data_dir: str, split_date: date = SPLIT_DATE
) -> DataFrame:
    """Forecast the next day's mean temperature, training only on days before ``split_date``.

    Returns one row per test day with data for the previous day, including the actual and previous values for comparison.
    """
    return forecast_temperature(
        read_daily(spark, data_dir, "temperature_c"), split_date
    )


def next_day_extreme_model(
    spark: SparkSession, data_dir: str, split_date: date = SPLIT_DATE
) -> DataFrame:
    """Forecast the next day's alert probability, training only on days before ``split_date``.

    Returns one row per test day with data for the previous day, including the outcome and base rate for comparison.
    """
    return forecast_extremes(read_daily(spark, data_dir), split_date)


def next_day_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both next-day models on the full history and forecast one day ahead.

    Returns one row per city and country for the date after its latest day, with the temperature and alert probability.
    """
    return forecast_next_day(materialize(read_daily(spark, data_dir), DAILY.name))


def unknown_condition_model(
    spark: SparkSession, data_dir: str, split_date: date = SPLIT_DATE
) -> DataFrame:
    """Impute the weather label of hours without a usable code from their metrics.

    Trains on labelled hours before ``split_date`` and predicts all others, so the later labelled hours serve as a
    holdout set for measuring accuracy.
    """
    return predict_labels(stage(read_raw(spark, data_dir)), split_date)


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities into four climate types, so that each can be compared with similar cities.

    Returns one row per complete profile, with its distance from the cluster centroid.
    """
    return cluster_climates(profile_cities(read_daily(spark, data_dir)))


def unusual_day_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score days as multivariate outliers for their city, such as a hot, humid day where heat is usually dry.

    Returns one row per day that has all four measures.
    """
    return score_multivariate_outliers(read_daily(spark, data_dir))


def country_temperature_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's daily temperature anomaly, adjusted for which of its cities reported.

    Returns one row per country and date, including the unadjusted mean, which shifts as city coverage changes.
    """
    return compute_temperature_index(read_daily(spark, data_dir, "temperature_c"))
