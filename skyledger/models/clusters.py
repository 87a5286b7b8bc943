"""Climate clustering: k-means over the standardised all-time city profiles."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.expressions import (
    SqlExpr,
    as_column_map,
    comma_separated,
    literal,
    aliased_columns,
    struct,
)
from skyledger.functions.geo import vector_length
from skyledger.schemas import LOCATION_KEY
from skyledger.session import materialize, rebalance

CLIMATE_COLUMNS = (
    "overall_avg_temp_c",
    "overall_avg_humidity_pct",
    "avg_daily_precipitation_mm",
    "overall_avg_wind_speed_kmh",
)

# K-means converges to a local optimum. Retry with a new seed while the unexplained variance ratio exceeds this value.
GOOD_FIT_COST_RATIO = 0.5
MAX_INITIALISATIONS = 6


def cluster_climates(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each complete profile's ``cluster_id`` and its distance to the cluster mean, in standard deviations.

    No cluster is empty, and there are fewer than ``num_clusters`` only if there are fewer distinct profiles.
    """
    complete_profiles = profiles.select(*LOCATION_KEY, *CLIMATE_COLUMNS).dropna()
    points, total_cost = _standardise(
        materialize(rebalance(complete_profiles), "climates")
    )
    centres = points.select(*CLIMATE_COLUMNS).distinct().take(num_clusters + 1) or [
        [0.0] * len(CLIMATE_COLUMNS)
    ]
    if len(centres) > num_clusters:
        centres = _fit_centres(points, num_clusters, GOOD_FIT_COST_RATIO * total_cost)

    assignments = points.withColumns(
        as_column_map(cluster_id=f"{_nearest_centre(sorted(centres))}.cluster_id")
    )
    cluster_means = assignments.groupBy("cluster_id").agg(
        *aliased_columns(
            **{f"mean_{column}": f"avg({column})" for column in CLIMATE_COLUMNS}
        )
    )
    distance = vector_length(f"{column} - mean_{column}" for column in CLIMATE_COLUMNS)
    return assignments.join(F.broadcast(cluster_means), "cluster_id").selectExpr(
        *LOCATION_KEY, "cluster_id", f"{distance} AS distance"
    )


def _standardise(profiles: DataFrame) -> tuple[DataFrame, int]:
    """Return the profiles as z-scores, along with their total sum of squares."""
    aggregations = [
        f"array(avg({column}), if(min({column}) < max({column}), stddev_pop({column}), 0))"
        for column in CLIMATE_COLUMNS
    ]
    row_count, *column_stats = profiles.selectExpr("count(*)", *aggregations).first()
    z_scores = {
        column: f"({column} - {literal(mean)}) / {literal(stddev)}" if stddev else "0e0"
        for column, (mean, stddev) in zip(CLIMATE_COLUMNS, column_stats)
    }
    return profiles.withColumns(as_column_map(**z_scores)), row_count * sum(
        bool(stddev) for _, stddev in column_stats
    )


def _fit_centres(
    points: DataFrame, num_clusters: int, target_cost: float
) -> list[list[float]]:
    vectors = points.select(
        array_to_vector(F.array(*CLIMATE_COLUMNS)).alias("features")
    )
    models = []
    for seed in range(MAX_INITIALISATIONS):
        models.append(
            KMeans(k=num_clusters, seed=seed, maxIter=100, tol=1e-3).fit(vectors)
        )
        if models[-1].summary.trainingCost <= target_cost:
            break
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centres = [
        centre.tolist()
        for centre, size in zip(
            best_model.clusterCenters(), best_model.summary.clusterSizes
        )
        if size
    ]
    # K-means may return fewer clusters than requested; seed each missing one with the point farthest from its centre.
    while len(centres) < num_clusters:
        farthest_point = f"max_by(array({comma_separated(CLIMATE_COLUMNS)}), {_nearest_centre(centres)}.distance)"
        centres.append(points.selectExpr(farthest_point).first()[0])
    return centres


def _nearest_centre(centres: Sequence[Sequence[float]]) -> SqlExpr:
    candidates = [
        struct(
            distance=vector_length(
                f"{column} - {literal(value)}"
                for column, value in zip(CLIMATE_COLUMNS, centre)
            ),
            cluster_id=literal(cluster_id),
        )
        for cluster_id, centre in enumerate(centres)
    ]
    return f"array_min(array({comma_separated(candidates)}))"
