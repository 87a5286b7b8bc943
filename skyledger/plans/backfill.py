"""Backfill historical data: build requests for missing dates and load a date range from landed responses."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame

from skyledger.functions.expressions import as_column_map, literal, aliased_columns
from skyledger.functions.times import (
    add_hours,
    fetch_window_start,
    in_date_range,
    whole_hours_between,
)
from skyledger.marts.daily import DAILY
from skyledger.operators.days import CITY_DAY, touched_days
from skyledger.plans.incremental import refresh_marts
from skyledger.plans.ingest import ingest
from skyledger.plans.rebuild import transform
from skyledger.quality.coverage import find_gaps
from skyledger.sources.responses import filter_by_date_range
from skyledger.sources.stores import RAW
from skyledger.sources.tables import LOAD_ID, Warehouse


def backfill(
    warehouse: Warehouse,
    responses: DataFrame,
    cities: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Load readings from ``start_date`` to ``end_date`` into the audit and raw stores and refresh the affected days.

    Returns the affected daily mart rows. ``is_new_day`` is true if all raw rows for that city and date came from
    this backfill. The operation is idempotent, and responses for other dates are ignored.
    """
    if start_date > end_date:
        raise ValueError(f"The range {start_date} to {end_date} is empty.")
    load_id = f"backfill-{start_date}-{end_date}"
    in_range = in_date_range("recorded_at", start_date, end_date)
    ingest(
        warehouse,
        filter_by_date_range(responses, start_date, end_date),
        cities,
        load_id,
        only=in_range,
    )

    loaded_readings = warehouse[RAW].read_loads(load_id)
    with touched_days(loaded_readings) as days:
        if warehouse[DAILY].exists():
            refresh_marts(
                warehouse,
                days,
                since=loaded_readings.selectExpr("min(ingested_at)").first()[0],
            )
        else:
            transform(warehouse)

    is_backfilled = f"{LOAD_ID} = {literal(load_id)}"
    backfilled_days = (
        warehouse[RAW]
        .scan(days.dates)
        .filter(in_range)
        .groupBy("city", *aliased_columns(record_date="date(recorded_at)"))
        .agg(
            *aliased_columns(
                is_touched=f"bool_or({is_backfilled})",
                is_new_day=f"bool_and({is_backfilled})",
            )
        )
        .filter("is_touched")
    )
    return (
        warehouse[DAILY]
        .read(days.dates)
        .join(backfilled_days, CITY_DAY)
        .selectExpr(*DAILY.schema.names, "is_new_day")
    )


def gap_requests(raw: DataFrame, cities: DataFrame, next_run: date) -> DataFrame:
    """Build fetch requests for all missing hours that the next run's fetch window will not cover.

    Returns one request per listed city and calendar month, spanning its first to last date with a missing hour,
    so no response is larger than that of a daily fetch.
    """
    window_start = literal(datetime.combine(fetch_window_start(next_run), time.min))
    month_start = (
        "CAST(add_months(trunc(date(gap_start), 'month'), months_in) AS TIMESTAMP_NTZ)"
    )
    max_month_offset = "int(months_between(trunc(date(gap_end), 'month'), trunc(date(gap_start), 'month')))"
    monthly_gaps = (
        find_gaps(raw, next_run)
        .filter("needs_backfill")
        .withColumns(
            as_column_map(months_in=f"explode(sequence(0, {max_month_offset}))")
        )
        .select(
            "city",
            *aliased_columns(
                since=f"greatest(gap_start, {month_start})",
                until=f"least({add_hours('gap_end', 1)}, timestampadd(MONTH, 1, {month_start}), {window_start})",
            ),
        )
        .filter("since < until")
    )
    range_aggregates = aliased_columns(
        start_date="date(min(since))",
        end_date=f"date({add_hours('max(until)', -1)})",
        missing_hours=f"sum({whole_hours_between('since', 'until')})",
    )
    requests = monthly_gaps.groupBy(
        "city", *aliased_columns(month="trunc(date(since), 'month')")
    ).agg(*range_aggregates)
    return cities.select("city", "lat", "lon").join(requests.drop("month"), "city")
