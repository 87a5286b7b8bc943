"""The daily mart: one row per city, country and date. The other three marts are built from it."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.conditions import dominant_label
from skyledger.functions.exact import exact_sum, round_exact, round_float, rounded_mean
from skyledger.functions.expressions import (
    SqlExpr,
    as_column_map,
    comma_separated,
    literal,
    aliased_columns,
    value_if,
    sum_of,
    window_spec,
)
from skyledger.functions.times import iso_day_of_week
from skyledger.marts.staging import select_staging_columns, stage
from skyledger.operators.versions import latest_versions
from skyledger.schemas import DATE, DAY_KEY, DOUBLE, HOUR_KEY, INT, LONG, STRING, schema
from skyledger.sources.inputs import read_raw
from skyledger.sources.tables import TableLayout, Warehouse

DAILY = TableLayout(
    name="daily_summary",
    schema=schema(
        city=STRING,
        country=STRING,
        record_date=DATE,
        record_month=INT,
        record_year=INT,
        day_of_week=INT,
        avg_temp_c=DOUBLE,
        min_temp_c=DOUBLE,
        max_temp_c=DOUBLE,
        avg_humidity_pct=DOUBLE,
        total_precipitation_mm=DOUBLE,
        avg_wind_speed_kmh=DOUBLE,
        max_wind_speed_kmh=DOUBLE,
        dominant_weather=STRING,
        hourly_records_count=LONG,
        heat_index_approx=DOUBLE,
    ),
    order_by=("city", "record_date", "country"),
    split_on="record_date",
)

# Whether a day had any precipitation; null if its total is null.
IS_RAINY_DAY = "(total_precipitation_mm > 0)"

# Magnus formula coefficients for saturation vapour pressure in hPa, and the apparent temperature coefficients.
MAGNUS_HPA = 6.105
MAGNUS_SLOPE = 17.27
MAGNUS_OFFSET_C = 237.7
VAPOUR_WEIGHT, APPARENT_OFFSET_C = 0.33, 4.0


def heat_index(temp_c: SqlExpr, humidity_pct: SqlExpr) -> SqlExpr:
    """Return the apparent temperature in still air; null at or below the formula's singularity at -237.7 degrees."""
    saturation = f"exp({literal(MAGNUS_SLOPE)} * {temp_c} / ({literal(MAGNUS_OFFSET_C)} + {temp_c}))"
    humidity_term = f"{literal(VAPOUR_WEIGHT)} * ({humidity_pct} / 100) * {literal(MAGNUS_HPA)} * {saturation}"
    return value_if(
        f"{temp_c} > {literal(-MAGNUS_OFFSET_C)}",
        f"{temp_c} + {humidity_term} - {literal(APPARENT_OFFSET_C)}",
    )


def summarise_days(staged: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Aggregate staged readings by day, ignoring nulls. Partial and all-null days are retained."""
    aggregations = aliased_columns(
        avg_temp_c=rounded_mean("temperature_c", 2),
        min_temp_c=round_exact("min(temperature_c)", 2),
        max_temp_c=round_exact("max(temperature_c)", 2),
        avg_humidity_pct=rounded_mean("humidity_pct", 2),
        total_precipitation_mm=exact_sum("precipitation_mm"),
        avg_wind_speed_kmh=rounded_mean("wind_speed_kmh", 2),
        max_wind_speed_kmh=round_exact("max(wind_speed_kmh)", 2),
        dominant_weather=dominant_label("weather_description"),
        hourly_records_count="count(*)",
    )
    derived_columns = as_column_map(
        record_month="month(record_date)",
        record_year="year(record_date)",
        day_of_week=iso_day_of_week("record_date"),
        heat_index_approx=round_float(heat_index("avg_temp_c", "avg_humidity_pct"), 2),
    )
    return (
        staged.groupBy(*per, *DAY_KEY)
        .agg(*aggregations)
        .withColumns(derived_columns)
        .selectExpr(*per, *DAILY.schema.names)
    )


def daily_from_raw(raw: DataFrame, bulk: bool = False) -> DataFrame:
    """Build the daily mart from raw rows. Use ``bulk`` on stored history to shuffle only days with duplicate hours."""
    return summarise_days(stage(raw, bulk=bulk))


def read_daily(spark: SparkSession, data_dir: str, *required_columns: str) -> DataFrame:
    """Read the daily mart if ``data_dir`` is a warehouse that contains it; otherwise compute it from the raw table.

    If ``required_columns`` are given, other raw columns may be pruned, leaving their aggregates empty. Pruned rows
    are scanned once and shuffled; full rows are shuffled only for days with duplicate hours.
    """
    if (table := Warehouse(spark, data_dir)[DAILY]).exists():
        return table.read()
    return daily_from_raw(
        read_raw(spark, data_dir, *required_columns), bulk=not required_columns
    )


def summarise_days_as_of(raw: DataFrame, cutoffs: Sequence[datetime]) -> DataFrame:
    """Build a point-in-time snapshot of the daily mart for each UTC cutoff, in a single pass.

    Versions are deduplicated once, grouped by the first cutoff at which they are visible. Each retained version is
    valid until the next one supersedes it. A day's versions share a partition, which avoids a shuffle per snapshot.
    """
    cutoffs = [literal(cutoff) for cutoff in sorted(set(cutoffs))]
    valid_from = as_column_map(
        first_seen=sum_of(f"int(ingested_at > {cutoff})" for cutoff in cutoffs)
    )
    hour_window = window_spec([*HOUR_KEY, "record_date"], "first_seen")
    valid_to = as_column_map(
        replaced=f"lead(first_seen, 1, {len(cutoffs)}) OVER {hour_window}"
    )
    as_of = as_column_map(
        as_of=f"explode(slice(array({comma_separated(cutoffs)}), first_seen + 1, replaced - first_seen))"
    )

    versions = raw.filter(f"ingested_at <= {cutoffs[-1]}").withColumns(valid_from)
    deduplicated = latest_versions(versions, per=["first_seen"]).withColumns(
        as_column_map(record_date="date(recorded_at)")
    )
    snapshots = (
        deduplicated.repartition("city", "record_date")
        .withColumns(valid_to)
        .withColumns(as_of)
    )
    return summarise_days(
        select_staging_columns(snapshots, keep=["as_of"]), per=["as_of"]
    )
