"""Next-day forecasts for each city, based on its recent history.

Features are relative to the city's recent weather, so one model serves all cities, including new ones. Both
models train only on days before a split date and predict the days on or after it. Without a split date
they train on all days and forecast the day after each city's latest. Features are clipped, since the marts keep
implausible values that would otherwise dominate the fit.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.expressions import (
    SqlExpr,
    as_column_map,
    comma_separated,
    literal,
    aliased_columns,
    window_spec,
)
from skyledger.marts.extreme import FLAG_THRESHOLDS, score_days
from skyledger.models.features import value_at_day_offset, trailing_mean
from skyledger.schemas import DAY_KEY, LOCATION_KEY
from skyledger.session import run_concurrently, materialize

MAX_DAILY_SWING_C = 6

# Distance from each flag's threshold at which its feature saturates, in the metric's own unit.
_CLEAR_MARGINS = {
    "is_heatwave": 3,
    "is_cold_snap": 3,
    "is_heavy_rain": 20,
    "is_high_wind": 15,
    "is_high_humidity": 12,
}


def forecast_next_day(daily_df: DataFrame) -> DataFrame:
    """Run both forecasts for the date after each city's latest day; temperature is null if the latest day has none."""
    extremes_df, temperature_df = run_concurrently(
        daily_df.sparkSession,
        lambda: forecast_extremes(daily_df, None),
        lambda: forecast_temperature(daily_df, None),
    )
    return extremes_df.join(temperature_df, list(DAY_KEY), "left").selectExpr(
        *DAY_KEY,
        "previous_temp_c",
        "predicted_temp_c",
        "was_extreme",
        "probability AS extreme_probability",
    )


def forecast_temperature(daily_df: DataFrame, split_date: date | None) -> DataFrame:
    """Predict mean temperature as the previous day's value plus a learned change, mostly mean reversion."""
    means = [trailing_mean("avg_temp_c", days) for days in (2, 4, 7, 14, 30)]
    deviations = [_clip(f"avg_temp_c - {mean}", MAX_DAILY_SWING_C) for mean in means]
    # A day with few readings has a time-of-day bias and is less predictive of the next day.
    features = [
        *deviations,
        f"{deviations[-1]} * (1 - least(hourly_records_count, 24) / 24)",
    ]
    train_df, test_df = _split_train_test(
        daily_df.filter("avg_temp_c IS NOT NULL"), "avg_temp_c", features, split_date
    )

    if train_df.isEmpty():
        test_df = test_df.withColumn("prediction", F.lit(0.0))
    else:
        labelled_df = train_df.withColumns(
            as_column_map(label=_clip("outcome - previous", MAX_DAILY_SWING_C))
        )
        test_df = (
            LinearRegression(solver="normal", regParam=0.01)
            .fit(labelled_df)
            .transform(test_df)
        )
    return test_df.select(
        *DAY_KEY,
        *aliased_columns(
            actual_temp_c="outcome",
            previous_temp_c="previous",
            predicted_temp_c="previous + prediction",
        ),
    )


def forecast_extremes(daily_df: DataFrame, split_date: date | None) -> DataFrame:
    """Predict the probability of an extreme day from recent extreme days and recent distances to each threshold."""
    indicator_cols = as_column_map(
        is_extreme="(severity_score > 0) IS TRUE", is_unscored="severity_score IS NULL"
    )
    features = [
        rate
        for indicator in indicator_cols
        for rate in _current_and_trailing_means(f"int({indicator})")
    ]
    for flag, margin in _CLEAR_MARGINS.items():
        column, _, threshold = FLAG_THRESHOLDS[flag]
        features += [
            _clip(f"({value} - {threshold}) / {margin}", 1)
            for value in _current_and_trailing_means(column)
        ]
    train_df, test_df = _split_train_test(
        score_days(daily_df).withColumns(indicator_cols),
        "is_extreme",
        features,
        split_date,
    )

    labelled_df = train_df.withColumns(as_column_map(label="double(outcome)"))
    base_rate = labelled_df.selectExpr("avg(label)").first()[0] or 0.0
    if 0 < base_rate < 1:
        # With so few features, Newton's method needs a handful of passes over the data where gradient methods need dozens.
        logistic = GeneralizedLinearRegression(
            family="binomial", regParam=0.005, tol=0.05
        )
        test_df = logistic.fit(labelled_df).transform(test_df)
    else:
        test_df = test_df.withColumn("prediction", F.lit(base_rate))
    output_cols = aliased_columns(
        is_extreme="outcome",
        was_extreme="previous",
        base_rate=literal(base_rate),
        probability="prediction",
    )
    return test_df.select(*DAY_KEY, *output_cols)


def _split_train_test(
    daily_df: DataFrame,
    target: str,
    features: Sequence[SqlExpr],
    split_date: date | None,
) -> tuple[DataFrame, DataFrame]:
    """Pair each day's target with the previous day's features, then split into training rows and rows to forecast."""
    is_last_day = f"lead(record_date) OVER {window_spec(LOCATION_KEY, 'unix_date(record_date)')} IS NULL"
    sample_cols = aliased_columns(
        next_date="date_add(record_date, 1)",
        outcome=value_at_day_offset(target, 1),
        is_ahead=is_last_day if split_date is None else "false",
        previous=target,
        features=f"array({comma_separated(features)})",
    )
    samples_df = (
        materialize(
            daily_df.select(*LOCATION_KEY, *sample_cols).filter(
                "outcome IS NOT NULL OR is_ahead"
            ),
            "cases",
        )
        .withColumnRenamed("next_date", "record_date")
        .withColumn("features", array_to_vector(F.col("features")))
    )
    is_test_row = (
        "is_ahead" if split_date is None else f"record_date >= {literal(split_date)}"
    )
    return samples_df.filter(f"NOT ({is_test_row})"), samples_df.filter(is_test_row)


def _current_and_trailing_means(value: SqlExpr) -> list[SqlExpr]:
    return [value, trailing_mean(value, 7), trailing_mean(value, 30)]


def _clip(value: SqlExpr, bound: int) -> SqlExpr:
    """Clip ``value`` to ``[-bound, bound]``, treating null as 0."""
    return f"least(greatest(coalesce({value}, 0), -{bound}), {bound})"
