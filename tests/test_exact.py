"""Tests that the floating-point helpers match decimal arithmetic."""

import random
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest
from pyspark.sql.types import DecimalType

from skyledger.functions.exact import (
    exact_sum,
    round_exact,
    round_float,
    rounded_mean,
    to_decimal,
)
from skyledger.functions.expressions import literal, aliased_columns


def evaluate(spark, expression: str, inputs: list) -> list:
    df = spark.createDataFrame(pa.table({"x": pa.array(inputs, pa.float64())}))
    return [value for (value,) in df.selectExpr(expression).collect()]


def test_round_exact_rounds_decimal_value_half_to_even(spark):
    decimals = [
        Decimal(n) / 1000
        for n in [*range(-2000, 2000), *range(999_999_000, 1_000_000_000)]
    ]
    expected = [
        float(value.quantize(Decimal("0.01"), ROUND_HALF_EVEN)) for value in decimals
    ]
    assert evaluate(spark, round_exact("x", 2), list(map(float, decimals))) == expected


def test_round_float_never_returns_negative_zero(spark):
    assert list(map(repr, evaluate(spark, round_float("x", 2), [-0.001, -0.0]))) == [
        "0.0",
        "0.0",
    ]


def test_mean_and_sum_match_decimal_arithmetic_regardless_of_partitioning(spark):
    rng = random.Random(1)
    sizes = rng.choices((2, 4, 24), k=500)
    groups = [
        [Decimal(rng.randrange(-9000, 9000)) / 100 for _ in range(size)]
        for size in sizes
    ]
    table = pa.Table.from_pylist(
        [{"g": g, "x": float(x)} for g, group in enumerate(groups) for x in group]
    )
    aggregations = aliased_columns(mean=rounded_mean("x", 2), total=exact_sum("x"))

    actual = (
        spark.createDataFrame(table)
        .repartition(5)
        .groupBy("g")
        .agg(*aggregations)
        .collect()
    )

    assert sorted(map(tuple, actual)) == [
        (
            g,
            float((sum(group) / len(group)).quantize(Decimal("0.01"), ROUND_HALF_EVEN)),
            float(sum(group)),
        )
        for g, group in enumerate(groups)
    ]


@pytest.mark.parametrize(
    "target", [DecimalType(5, 2), DecimalType(7, 3), DecimalType(9, 6)], ids=str
)
def test_to_decimal_rounds_decimal_value_half_away_from_zero(spark, target):
    rng = random.Random(2)
    limit = 10**target.precision
    unit = Decimal(10) ** -target.scale
    unscaled_values = [
        0,
        -1,
        limit - 1,
        -limit,
        *[rng.randrange(-limit, limit) for _ in range(1000)],
    ]
    decimals = [
        (n + Decimal(offset)) * unit
        for n in unscaled_values
        for offset in ("0", "0.4999", "0.5", "0.5001")
    ]
    rounded = [value.quantize(unit, ROUND_HALF_UP) for value in decimals]

    actual = evaluate(
        spark,
        to_decimal("x", target),
        [*map(float, decimals), float("nan"), float("-inf"), None],
    )

    assert (
        actual
        == [value if abs(value) < limit * unit else None for value in rounded]
        + [None] * 3
    )


def test_literals_round_trip(spark):
    constants = ["d'Or \\ %", -0.1, 1e-7, -3, 2**40, None]
    assert (
        list(spark.range(1).selectExpr(*map(literal, constants)).first()) == constants
    )
