"""Helpers for building Spark SQL expression strings.

The models are wide, and each PySpark ``Column`` operator makes many JVM calls, which adds seconds to every
job and micro-batch. Expressions are therefore composed as strings and each is sent to the JVM once. A column
name is the simplest such expression. Strings read from the data are never interpolated.
"""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SqlExpr = str


def aliased_columns(**expressions: SqlExpr) -> list[Column]:
    """Build aliased columns for ``select``, ``groupBy`` and ``agg``."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def as_column_map(**expressions: SqlExpr) -> dict[str, Column]:
    """Build a name-to-column mapping for ``withColumns``."""
    return {name: F.expr(expression) for name, expression in expressions.items()}


def literal(value: str | float | date | None) -> SqlExpr:
    """Format a SQL literal. Floats become doubles, not decimals, and a ``datetime`` becomes ``TIMESTAMP_NTZ``."""
    match value:
        case None:
            return "NULL"
        case str():
            return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
        case datetime():
            return f"TIMESTAMP_NTZ '{value.isoformat()}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case float():
            return f"({value}D)"
        case int():
            return f"({value})"
    raise TypeError(f"No SQL literal for {value!r}.")


def comma_separated(expressions: Iterable[SqlExpr]) -> SqlExpr:
    return ", ".join(expressions)


def any_of(conditions: Iterable[SqlExpr]) -> SqlExpr:
    return _join_operands("OR", conditions)


def sum_of(terms: Iterable[SqlExpr]) -> SqlExpr:
    return _join_operands("+", terms)


def product_of(factors: Iterable[SqlExpr]) -> SqlExpr:
    return _join_operands("*", factors)


def value_if(condition: SqlExpr, value: SqlExpr) -> SqlExpr:
    """Return ``value`` when the condition is true, otherwise null."""
    return f"CASE WHEN {condition} THEN {value} END"


def first_matching_case(
    cases: Mapping[str, SqlExpr], otherwise: SqlExpr = "NULL"
) -> SqlExpr:
    """Build a ``CASE`` expression that returns the key of the first true condition."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(name)}" for name, condition in cases.items()
    )
    return f"CASE {branches} ELSE {otherwise} END"


def struct(**fields: SqlExpr) -> SqlExpr:
    """Build a named struct. Structs compare field by field; nulls sort first and equal each other."""
    return f"named_struct({comma_separated(f'{literal(name)}, {value}' for name, value in fields.items())})"


def window_spec(
    partition_by: Sequence[str], order_by: SqlExpr = "", frame: SqlExpr = ""
) -> SqlExpr:
    """Build the window specification for an ``OVER`` clause."""
    return f"(PARTITION BY {comma_separated(partition_by)} {f'ORDER BY {order_by}' if order_by else ''} {frame})"


def optimizer_barrier(value: SqlExpr) -> SqlExpr:
    """Wrap ``value`` in a one-row generator so the optimizer cannot inline it into later filters and projections."""
    return f"explode(array({value}))"


def unpivot_variants(
    label_column: str, variants: Mapping[str | int, Mapping[str, SqlExpr]]
) -> SqlExpr:
    """Build a generator that emits one row per variant: its name in ``label_column``, then its columns.

    Unlike ``DataFrame.unpivot``, this supports multiple value columns and preserves the input partitioning.
    """
    rows = [
        struct(**{label_column: literal(name)}, **columns)
        for name, columns in variants.items()
    ]
    return f"inline(array({comma_separated(rows)}))"


def generate_ids_after(max_id: int) -> SqlExpr:
    """Generate unique, non-consecutive IDs above ``max_id`` without coordination between tasks.

    Use it on sorted rows, so that task retries assign the same IDs, or in the stage that writes the rows.
    """
    return f"monotonically_increasing_id() + {literal(max_id + 1)}"


def _join_operands(operator: str, operands: Iterable[SqlExpr]) -> SqlExpr:
    return "(" + f" {operator} ".join(f"({operand})" for operand in operands) + ")"
