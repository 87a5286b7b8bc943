"""Exact fixed-point arithmetic on doubles with at most three decimal places.

Rounded means are rolled up into further rounded means (hour, day, week), and a mean of two-decimal values is
often an exact rounding tie. Summing doubles would make such ties depend on row order. These functions sum
integer thousandths instead, which is exact, independent of partitioning, and much cheaper than ``DECIMAL``.
"""

from pyspark.sql.types import DecimalType

from skyledger.functions.expressions import SqlExpr, literal, value_if

SCALE = 1000


def to_thousandths(value: SqlExpr) -> SqlExpr:
    """Convert ``value`` to integer thousandths, rounding half to even."""
    return f"bigint(rint(double({value}) * {SCALE}))"


def round_float(value: SqlExpr, decimals: int) -> SqlExpr:
    """Round a measured or computed binary float half to even."""
    return _round_and_rescale(f"double({value}) * 1e{decimals}", decimals)


def round_ratio(numerator: SqlExpr, denominator: SqlExpr, decimals: int) -> SqlExpr:
    """Divide two integers and round half to even; return null if the denominator is zero.

    A single correctly rounded division produces a tie if and only if the true quotient is a tie, as long as
    the scaled numerator stays below 2**52.
    """
    return _round_and_rescale(
        f"try_divide(({numerator}) * 1e{decimals}, {denominator})", decimals
    )


def round_exact(value: SqlExpr, decimals: int) -> SqlExpr:
    """Round half to even on the decimal value: 23.125 gives 23.12 and 23.175 gives 23.18."""
    return round_ratio(to_thousandths(value), literal(SCALE), decimals)


def exact_difference(left: SqlExpr, right: SqlExpr) -> SqlExpr:
    return f"(({to_thousandths(left)} - {to_thousandths(right)}) / {SCALE})"


def exact_sum(value: SqlExpr, over: SqlExpr | None = None) -> SqlExpr:
    """Return the sum over a group or window, or null if all values are null."""
    return f"({_aggregate_expr('sum', to_thousandths(value), over)} / {SCALE})"


def exact_mean(value: SqlExpr, over: SqlExpr | None = None) -> SqlExpr:
    """Return the unrounded mean over a group or window, independent of row order."""
    return f"({_aggregate_expr('avg', to_thousandths(value), over)} / {SCALE})"


def rounded_mean(value: SqlExpr, decimals: int, over: SqlExpr | None = None) -> SqlExpr:
    """Compute the exact mean over a group or window and round it half to even."""
    total = _aggregate_expr("sum", to_thousandths(value), over)
    count = _aggregate_expr("count", value, over)
    return round_ratio(total, f"{count} * {SCALE}", decimals)


def overflows(value: SqlExpr, dtype: DecimalType) -> SqlExpr:
    """Check whether a double is NaN or overflows ``dtype`` after rounding half away from zero."""
    return f"abs({value}) >= {literal((10**dtype.precision - 0.5) / 10**dtype.scale)}"


def to_decimal(value: SqlExpr, dtype: DecimalType) -> SqlExpr:
    """Convert a double to ``dtype``, rounding its decimal representation half away from zero; null on overflow."""
    return value_if(
        f"NOT {overflows(value, dtype)}",
        from_unscaled(to_unscaled(value, dtype), dtype),
    )


def to_unscaled(value: SqlExpr, dtype: DecimalType) -> SqlExpr:
    """Return the unscaled integer value of :func:`to_decimal` for a double that fits ``dtype``.

    This matches a cast but avoids its string conversion. A double's decimal representation is at or above a
    rounding tie if and only if the value is at least the double nearest that tie, which one division computes.
    """
    truncated = f"floor(abs({value}) * 1e{dtype.scale})"
    return f"(int(signum({value})) * ({truncated} + int(abs({value}) >= ({truncated} + 5e-1) / 1e{dtype.scale})))"


def from_unscaled(unscaled: SqlExpr, dtype: DecimalType) -> SqlExpr:
    return f"CAST(CAST({unscaled} AS DECIMAL({dtype.precision}, 0)) * 1e-{dtype.scale}BD AS {dtype.simpleString()})"


def _aggregate_expr(function: str, value: SqlExpr, over: SqlExpr | None) -> SqlExpr:
    return (
        f"{function}({value})" if over is None else f"{function}({value}) OVER {over}"
    )


def _round_and_rescale(scaled: SqlExpr, decimals: int) -> SqlExpr:
    # Adding zero normalises -0.0 to 0.0.
    return f"(rint({scaled}) / 1e{decimals} + 0e0)"
