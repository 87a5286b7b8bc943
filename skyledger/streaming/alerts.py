"""Feed steps that maintain the alert tables. They read the output of ``store_readings``, so list them after it.

Alerts around each affected day are recomputed from the latest message per hour and replace the existing ones.
This handles inserts, updates and deletes alike, with no limit on how late a message can arrive.
"""

from pyspark.sql import DataFrame

from skyledger.functions.exact import exact_sum
from skyledger.functions.expressions import (
    as_column_map,
    aliased_columns,
    unpivot_variants,
    window_spec,
)
from skyledger.functions.times import add_hours
from skyledger.marts.daily import summarise_days
from skyledger.marts.extreme import (
    EXTREME,
    EXTREME_RAIN_MM,
    HEAVY_RAIN_MM,
    find_extreme_days,
)
from skyledger.marts.staging import select_staging_columns
from skyledger.operators.combine import semi_join
from skyledger.operators.days import touched_days
from skyledger.schemas import DATE, DOUBLE, LONG, STRING, TIMESTAMP, schema
from skyledger.sources.messages import message_readings
from skyledger.sources.tables import TableLayout, Warehouse
from skyledger.streaming.feed import FEED_READINGS, keep_last_received, round_metrics

RAIN_WINDOW_HOURS = 24

EXTREME_ALERTS = TableLayout(
    "extreme_alerts",
    EXTREME.schema,
    EXTREME.order_by,
    split_on="record_date",
    by_day=True,
)

RAIN_ALERTS = TableLayout(
    name="rain_alerts",
    schema=schema(
        city=STRING,
        record_date=DATE,
        window_start=TIMESTAMP,
        window_end=TIMESTAMP,
        readings=LONG,
        total_mm=DOUBLE,
        rain_level=STRING,
    ),
    order_by=("city", "window_start"),
    split_on="record_date",
    by_day=True,
)


def update_extreme_alerts(
    warehouse: Warehouse, checked: DataFrame, _load_id: str
) -> None:
    """Feed step: maintain one row for each day, complete or partial, that currently breaches a threshold."""
    with touched_days(message_readings(checked)) as days:
        daily = _summarise_messages(
            days.readings_of(warehouse[FEED_READINGS].read(days.dates))
        )
        warehouse[EXTREME_ALERTS].merge(
            find_extreme_days(daily), days.scope, days.dates
        )


def update_rain_alerts(warehouse: Warehouse, checked: DataFrame, _load_id: str) -> None:
    """Feed step: maintain one row for each 24-hour window, sliding hourly, with heavy or extreme rainfall."""
    with touched_days(message_readings(checked)) as days:
        # A reading falls in windows starting on its own date or the previous one, which can extend into the next date.
        start_days = days.widened(1, 0)
        input_days = days.widened(1, 1)
        hourly = _aggregate_hourly_rain(
            input_days.readings_of(warehouse[FEED_READINGS].read(input_days.dates))
        )
        warehouse[RAIN_ALERTS].merge(
            semi_join(_find_heavy_rain_windows(hourly), start_days.scope),
            start_days.scope,
            start_days.dates,
        )


def _summarise_messages(readings: DataFrame) -> DataFrame:
    return summarise_days(
        select_staging_columns(round_metrics(keep_last_received(readings)))
    )


def _aggregate_hourly_rain(readings: DataFrame) -> DataFrame:
    return (
        round_metrics(keep_last_received(readings))
        .filter("precipitation_mm IS NOT NULL")
        .groupBy(
            "city",
            *aliased_columns(
                record_date="date(recorded_at)", record_hour="hour(recorded_at)"
            ),
        )
        .agg(
            *aliased_columns(
                readings="count(*)", total_mm=exact_sum("precipitation_mm")
            )
        )
    )


def _find_heavy_rain_windows(hourly: DataFrame) -> DataFrame:
    """Return the sliding windows over hourly totals whose rainfall exceeds the heavy rain threshold.

    To avoid exploding each hour into 24 windows, it is added to a running total at its first window and
    subtracted after its last. Only the ranges where that total exceeds the threshold are exploded into windows.
    """
    epoch_hour = "unix_date(record_date) * 24 + record_hour"
    city_window = window_spec(["city"], "from_hour")
    boundaries = {
        1: {"from_hour": f"{epoch_hour} + 1 - {RAIN_WINDOW_HOURS}"},
        -1: {"from_hour": f"{epoch_hour} + 1"},
    }
    running_totals = aliased_columns(
        until_hour=f"lead(from_hour) OVER {city_window}",
        readings=f"sum(direction * readings) OVER {city_window}",
        total_mm=exact_sum("direction * total_mm", over=city_window),
    )
    window_start = add_hours("DATE '1970-01-01'", "start_hour")
    alert_columns = as_column_map(
        record_date=f"date({window_start})",
        window_start=window_start,
        window_end=add_hours(window_start, RAIN_WINDOW_HOURS),
        rain_level=f"if(total_mm > {EXTREME_RAIN_MM}, 'extreme', 'heavy')",
    )
    return (
        hourly.selectExpr("*", unpivot_variants("direction", boundaries))
        .select("city", "from_hour", *running_totals)
        .filter(f"total_mm > {HEAVY_RAIN_MM} AND from_hour < until_hour")
        .selectExpr("*", "explode(sequence(from_hour, until_hour - 1)) AS start_hour")
        .withColumns(alert_columns)
    )
