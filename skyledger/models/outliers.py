"""Multivariate outlier detection on each city's daily weather, using Mahalanobis distance."""

from pyspark.sql import DataFrame

from skyledger.functions.exact import to_thousandths
from skyledger.functions.expressions import (
    as_column_map,
    literal,
    aliased_columns,
    value_if,
    product_of,
    sum_of,
    window_spec,
)
from skyledger.schemas import DAY_KEY, LOCATION_KEY

MEASURES = (
    "avg_temp_c",
    "avg_humidity_pct",
    "total_precipitation_mm",
    "avg_wind_speed_kmh",
)

# The 99.9th percentile of the chi-squared distribution with four degrees of freedom.
OUTLIER_SCORE_THRESHOLD = 18.47
MIN_DAYS = 30
MIN_CORRELATION_DETERMINANT = 1e-6


def score_multivariate_outliers(daily_df: DataFrame) -> DataFrame:
    """Compute the squared Mahalanobis distance of each day with all measures, using its city's mean and covariance.

    To avoid a matrix inversion, Gram-Schmidt orthogonalises each centred measure against the preceding ones,
    and the score is the sum of the squared, standardised residuals. Every step is a window over the same
    partitioning, so there is at most one shuffle. Cities with too few days or a near-singular covariance get null.
    """
    city_window = window_spec(LOCATION_KEY)
    centred = {
        name: f"{to_thousandths(name)} - avg({to_thousandths(name)}) OVER {city_window}"
        for name in MEASURES
    }
    variances = {
        f"{name}_variance": f"var_samp({to_thousandths(name)}) OVER {city_window}"
        for name in MEASURES
    }
    residuals_df = daily_df.dropna(subset=list(MEASURES)).select(
        *DAY_KEY,
        *aliased_columns(
            day_count=f"count(*) OVER {city_window}", **centred, **variances
        ),
    )
    for index, name in enumerate(MEASURES):
        sum_of_squares = f"sum({name} * {name}) OVER {city_window}"
        residuals = {
            other: f"{other} - {name} * try_divide(sum({other} * {name}) OVER {city_window}, {sum_of_squares})"
            for other in MEASURES[index + 1 :]
        }
        residual_variance = {
            f"{name}_unexplained": f"try_divide({sum_of_squares}, day_count - 1)"
        }
        residuals_df = residuals_df.withColumns(
            as_column_map(**residual_variance, **residuals)
        )

    determinant = product_of(
        f"try_divide({name}_unexplained, {name}_variance)" for name in MEASURES
    )
    squared_distance = sum_of(
        f"try_divide({name} * {name}, {name}_unexplained)" for name in MEASURES
    )
    score = value_if(
        f"day_count >= {MIN_DAYS} AND {determinant} >= {literal(MIN_CORRELATION_DETERMINANT)}",
        squared_distance,
    )
    scored_df = residuals_df.selectExpr(*DAY_KEY, "day_count", f"{score} AS score")
    return scored_df.selectExpr(
        "*", f"score > {literal(OUTLIER_SCORE_THRESHOLD)} AS is_unusual"
    )
