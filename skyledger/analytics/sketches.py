"""Single-pass aggregations over very large groups, using compact sketches that can be merged across tasks."""

from pyspark.sql import DataFrame

from skyledger.functions.conditions import LABELS, weather_label
from skyledger.functions.expressions import (
    comma_separated,
    literal,
    aliased_columns,
    value_if,
    struct,
)
from skyledger.functions.times import year_month
from skyledger.operators.versions import HAS_HOUR_KEY
from skyledger.schemas import METRICS

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# Limits the relative rank error of the quantiles to 1/1000.
QUANTILE_ACCURACY = 1000

# 2**14 HyperLogLog registers give a standard error of 0.8%.
HLL_PRECISION_BITS = 14


def estimate_metric_percentiles(staged: DataFrame) -> DataFrame:
    """Compute approximate quantiles of every metric per country and month."""
    probabilities = f"array({comma_separated(map(literal, QUANTILES.values()))})"
    summaries = {
        name: struct(
            value_count=f"count({name})",
            cuts=f"approx_percentile({name}, {probabilities}, {QUANTILE_ACCURACY})",
        )
        for name in METRICS
    }
    quantiles = [
        f"summary.cuts[{index}] AS {name}" for index, name in enumerate(QUANTILES)
    ]
    return (
        staged.groupBy(
            "country", *aliased_columns(record_yyyymm=year_month("record_date"))
        )
        .agg(*aliased_columns(**summaries))
        .unpivot(["country", "record_yyyymm"], list(METRICS), "metric", "summary")
        .filter("summary.value_count > 0")
        .selectExpr(
            "country", "record_yyyymm", "metric", "summary.value_count", *quantiles
        )
    )


def estimate_version_overhead(raw: DataFrame) -> DataFrame:
    """Compare stored row counts with estimated distinct city-hours and cities, per month and overall (month 0)."""
    sketches = aliased_columns(
        row_count="count(*)",
        key_sketch=f"hll_sketch_agg(xxhash64(city, recorded_at), {HLL_PRECISION_BITS})",
        city_sketch=f"hll_sketch_agg(xxhash64(city), {HLL_PRECISION_BITS})",
    )
    estimates = aliased_columns(
        stored_rows="sum(row_count)",
        distinct_keys="hll_sketch_estimate(hll_union_agg(key_sketch))",
        distinct_cities="hll_sketch_estimate(hll_union_agg(city_sketch))",
    )
    return (
        raw.filter(HAS_HOUR_KEY)
        .groupBy(*aliased_columns(stored_month=year_month("recorded_at")))
        .agg(*sketches)
        .selectExpr("*", "explode(array(stored_month, 0)) AS record_yyyymm")
        .groupBy("record_yyyymm")
        .agg(*estimates)
        .selectExpr("*", "stored_rows / distinct_keys AS rows_per_key")
    )


def compute_dominant_conditions(staged: DataFrame) -> DataFrame:
    """Return the most frequent weather label and code per country and month.

    There are only about a hundred codes, so one counter per code is smaller than a heavy-hitter sketch
    and gives exact results.
    """
    label_counts = [
        struct(n=f"sum(if(label = {label}, n, 0))", label=label)
        for label in map(literal, LABELS)
    ]
    top_label = f"greatest({comma_separated(label_counts)})"
    top_code = f"max({value_if('weather_code IS NOT NULL', 'struct(n, weather_code)')})"
    aggregations = aliased_columns(
        readings="sum(n)",
        dominant_weather=f"{top_label}.label",
        label_count=f"{top_label}.n",
        dominant_code=f"{top_code}.weather_code",
        code_count=f"{top_code}.n",
    )
    return (
        staged.groupBy(
            "country",
            "weather_code",
            *aliased_columns(record_yyyymm=year_month("record_date")),
        )
        .agg(*aliased_columns(n="count(*)", label=weather_label("weather_code")))
        .groupBy("country", "record_yyyymm")
        .agg(*aggregations)
    )
