"""Fill short gaps in hourly temperature series by linear interpolation."""

from pyspark.sql import DataFrame

from skyledger.functions.expressions import as_column_map, aliased_columns
from skyledger.functions.times import MICROS_PER_HOUR, add_hours
from skyledger.operators.series import block_window, in_time_blocks
from skyledger.schemas import HOUR_KEY


def interpolate_short_gaps(staged: DataFrame, max_hours_apart: int = 6) -> DataFrame:
    """Return on-the-hour temperatures, interpolating linearly between readings up to ``max_hours_apart`` apart."""
    readings = staged.filter("temperature_c IS NOT NULL").select(
        *HOUR_KEY, "temperature_c"
    )
    deltas_to_next = as_column_map(
        hours_apart=f"(lead(instant) OVER {block_window()} - instant) div {MICROS_PER_HOUR}",
        rise=f"lead(temperature_c) OVER {block_window()} - temperature_c",
    )
    interpolated_columns = aliased_columns(
        recorded_at=f"if(step = 0, recorded_at, {add_hours('recorded_at', 'step')})",
        temperature_c="if(step = 0, temperature_c, temperature_c + rise * step / hours_apart)",
        is_filled="step > 0",
    )
    return (
        in_time_blocks(readings, hours_ahead=max_hours_apart)
        .filter(f"instant % {MICROS_PER_HOUR} = 0")
        .withColumns(deltas_to_next)
        .filter("is_own")
        .selectExpr(
            "*",
            f"explode(sequence(0, if(hours_apart <= {max_hours_apart}, hours_apart - 1, 0))) AS step",
        )
        .select("city", *interpolated_columns)
    )
