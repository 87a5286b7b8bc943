"""Predict a weather label from the metrics of an hourly reading.

The classifier is a decision table: it bins each metric and predicts the most frequent label for the
reading's combination of bins. Training is a single aggregation over all labelled hours and is independent
of row order and partitioning. The table size is determined by the bins, not by the data.
"""

from collections import Counter, defaultdict
from datetime import date
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.conditions import UNKNOWN
from skyledger.functions.expressions import SqlExpr, literal, aliased_columns, sum_of
from skyledger.schemas import HOUR_KEY
from skyledger.session import materialize

# Upper bin edges for each metric, most predictive metric first. Nulls get their own bin.
BIN_EDGES = {
    "precipitation_mm": (0, 0.2, 0.5, 1, 2, 3, 4, 6, 8, 12),
    "humidity_pct": (30, 40, 50, 55, 60, 65, 70, 80, 90, 95, 98),
    "temperature_c": (0, 2, 5, 15, 25),
    "wind_speed_kmh": (5, 10, 25),
}

# Pseudo-count used to smooth each bin combination towards the label distribution of its coarser parent.
PRIOR_READINGS = 10

_BIN_COMBINATIONS = list(
    product(*[range(len(edges) + 2) for edges in BIN_EDGES.values()])
)


def predict_labels(staged: DataFrame, split_date: date) -> DataFrame:
    """Train on the labelled readings before ``split_date`` and predict a label for all other readings."""
    is_training_row = f"record_date < {literal(split_date)} AND weather_description != {literal(UNKNOWN)}"
    derived_cols = aliased_columns(
        is_example=is_training_row, combination=_combination_index()
    )
    binned_df = materialize(
        staged.select(*HOUR_KEY, "weather_description", *derived_cols), "banded-hours"
    )
    counts = (
        binned_df.filter("is_example")
        .groupBy("combination", "weather_description")
        .count()
        .collect()
    )
    label_lookup = (
        F.split(F.lit("|".join(_most_likely_labels(counts))), r"\|")
        if counts
        else F.lit(None).cast("array<string>")
    )
    prediction_col = label_lookup[F.col("combination")].alias("predicted_description")
    return binned_df.filter("NOT is_example").select(
        *HOUR_KEY, "weather_description", prediction_col
    )


def _combination_index() -> SqlExpr:
    """Return the index of a reading's bin combination in ``_BIN_COMBINATIONS``."""
    index = "0"
    for metric, edges in BIN_EDGES.items():
        bin_index = sum_of(f"int({metric} > {literal(edge)})" for edge in edges)
        index = (
            f"({index}) * {len(edges) + 2} + coalesce({bin_index}, {len(edges) + 1})"
        )
    return index


def _most_likely_labels(counts: list[tuple[int, str, int]]) -> list[str]:
    """Return the most likely label per bin combination; rare and unseen combinations back off to coarser ones."""
    counts_by_prefix = defaultdict(Counter)
    for index, label, count in counts:
        for depth in range(len(BIN_EDGES) + 1):
            counts_by_prefix[_BIN_COMBINATIONS[index][:depth]][label] += count

    def predict_label(bins: tuple[int, ...]) -> str:
        probs = dict.fromkeys(sorted(counts_by_prefix[()]), 0.0)
        for depth in range(len(bins) + 1):
            label_counts = counts_by_prefix[bins[:depth]]
            total_weight = label_counts.total() + PRIOR_READINGS
            probs = {
                label: (label_counts[label] + PRIOR_READINGS * prior) / total_weight
                for label, prior in probs.items()
            }
        return max(probs, key=probs.get)

    return [predict_label(bins) for bins in _BIN_COMBINATIONS]
