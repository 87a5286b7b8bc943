"""Daily temperature anomaly per country, robust to changes in the set of reporting cities.

Each temperature is modelled as a city fixed effect plus a date effect, fitted by least squares with a unit
ridge penalty on the date effects. Eliminating the city effects leaves one equation per date,

    (1 + cities on the date) * effect - coupling @ effect = sum of the cities' deviations from their means,

where ``coupling`` sums ``outer(u, u) / sum(u)`` over each city's indicator vector ``u`` of observed dates. Spark
aggregates both sides over all cities in one pass. The resulting linear system for a country has one unknown per
date, so its size depends on the number of dates and not on the number of cities.

Cities report over long contiguous date ranges, so ``u`` is delta-encoded (+1 where a range starts, -1 after
it ends), which keeps the coupling matrix sparse.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from skyledger.functions.exact import exact_mean
from skyledger.functions.expressions import aliased_columns, window_spec
from skyledger.schemas import LOCATION_KEY
from skyledger.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

# No eigenvalue of the system is below 1, so the norm of the residual bounds the error in degrees.
TOLERANCE_C = 1e-6

# Conjugate gradient needs at most one iteration per unknown in exact arithmetic; allow more for rounding errors.
MAX_STEPS_PER_DATE = 20


def compute_temperature_index(daily_df: DataFrame) -> DataFrame:
    """Return the city count, unadjusted mean temperature and date effect (``index_c``) per country and date."""
    deviation = (
        f"avg_temp_c - {exact_mean('avg_temp_c', over=window_spec(LOCATION_KEY))}"
    )
    observation_cols = aliased_columns(
        day="unix_date(record_date)", temp="avg_temp_c", departure=deviation
    )
    observed_df = materialize(
        daily_df.where("avg_temp_c IS NOT NULL").select(
            *LOCATION_KEY, *observation_cols
        ),
        "daily-temperatures",
    )
    date_stats_df = observed_df.groupBy("country", "day").agg(
        *aliased_columns(
            city_count="count(*)",
            plain_mean_c=exact_mean("temp"),
            pull="sum(departure)",
        )
    )
    return (
        date_stats_df.groupBy("country")
        .cogroup(_build_coupling_matrix(observed_df).groupBy("country"))
        .applyInPandas(
            _solve_country,
            "country string, day int, city_count long, plain_mean_c double, index_c double",
        )
        .selectExpr(
            "country",
            "date_from_unix_date(day) AS record_date",
            "city_count",
            "plain_mean_c",
            "index_c",
        )
    )


def _build_coupling_matrix(observed_df: DataFrame) -> DataFrame:
    """Return each country's delta-encoded coupling matrix as sparse entries indexed by the days coverage changes."""
    next_days = "transform(covered, d -> d + 1)"
    boundary_days = f"sort_array(array_except(covered, {next_days}) || array_except({next_days}, covered))"
    return (
        observed_df.groupBy(*LOCATION_KEY)
        .agg(*aliased_columns(covered="collect_list(day)"))
        .groupBy("country", *aliased_columns(steps=boundary_days))
        .agg(*aliased_columns(weight="sum(1 / size(covered))"))
        .sortWithinPartitions("country")
        .mapInPandas(
            _compute_partial_coupling,
            "country string, row_day int, column_day int, value double",
        )
        .groupBy("country", "row_day", "column_day")
        .agg(*aliased_columns(value="sum(value)"))
    )


def _compute_partial_coupling(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for country, patterns in batch.groupby("country"):
            boundary_days, day_idx = np.unique(
                np.concatenate(patterns["steps"].to_list()), return_inverse=True
            )
            pattern_idx = np.repeat(
                np.arange(len(patterns)), patterns["steps"].map(len)
            )
            deltas = np.zeros((len(patterns), len(boundary_days)))
            deltas[pattern_idx, day_idx] = np.resize([1, -1], len(day_idx))
            gram = deltas.T @ (deltas * patterns[["weight"]].to_numpy())
            rows, columns = np.nonzero(gram)
            entries = {
                "row_day": boundary_days[rows],
                "column_day": boundary_days[columns],
                "value": gram[rows, columns],
            }
            yield pd.DataFrame({"country": country, **entries})


def _solve_country(dates: pd.DataFrame, coupling: pd.DataFrame) -> pd.DataFrame:
    """Solve for the date effects by diagonally preconditioned conjugate gradient, without building the dense matrix."""
    dates = dates.sort_values("day")
    rows, columns = (
        np.searchsorted(dates["day"], coupling[day_col])
        for day_col in ("row_day", "column_day")
    )
    values = coupling["value"].to_numpy()
    diagonal = dates["city_count"].to_numpy() + 1.0

    def matvec(vector: np.ndarray) -> np.ndarray:
        suffix_sums = np.append(np.cumsum(vector[::-1])[::-1], 0.0)
        deltas = np.bincount(
            rows, values * suffix_sums[columns], minlength=len(suffix_sums)
        )
        return diagonal * vector - np.cumsum(deltas)[:-1]

    effect = np.zeros(len(dates))
    residual = dates["pull"].to_numpy()
    direction = residual / diagonal
    for _ in range(MAX_STEPS_PER_DATE * len(dates)):
        if np.linalg.norm(residual) <= TOLERANCE_C:
            return dates.drop(columns="pull").assign(index_c=effect)
        rho = residual @ (residual / diagonal)
        direction_product = matvec(direction)
        step_size = rho / (direction @ direction_product)
        effect = effect + step_size * direction
        residual = residual - step_size * direction_product
        direction = (
            residual / diagonal + direction * (residual @ (residual / diagonal)) / rho
        )
    raise ArithmeticError(
        f"The temperature index of {dates['country'].iloc[0]} does not converge."
    )
