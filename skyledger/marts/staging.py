"""The staging layer: the latest version per city and hour, with date parts and a weather label."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from skyledger.functions.conditions import weather_label
from skyledger.functions.exact import round_float
from skyledger.functions.expressions import SqlExpr, comma_separated
from skyledger.functions.times import fetch_window_start, iso_day_of_week, in_date_range
from skyledger.operators.versions import latest_versions, latest_versions_sql
from skyledger.schemas import METRICS, LOCATION_KEY
from skyledger.sources.tables import MONTH, month_number

STAGING_VIEW = "staged_readings"

_CALENDAR_PARTS = {
    "record_date": "date(recorded_at)",
    "record_hour": "hour(recorded_at)",
    "day_of_week": iso_day_of_week("date(recorded_at)"),
    "record_month": "month(recorded_at)",
    "record_year": "year(recorded_at)",
}

_STAGING_COLUMNS = (
    *LOCATION_KEY,
    "latitude",
    "longitude",
    "recorded_at",
    *[f"{expression} AS {name}" for name, expression in _CALENDAR_PARTS.items()],
    *[f"{round_float(metric, 3)} AS {metric}" for metric in METRICS],
    "weather_code",
    f"{weather_label('weather_code')} AS weather_description",
    "ingested_at",
)


def stage(raw: DataFrame, by_day: bool = True, bulk: bool = False) -> DataFrame:
    """Deduplicate and clean hourly readings from the raw store.

    Versions are deduplicated on every read, so the marts are correct whether or not the store was compacted.
    Superseded versions are dropped map-side, and the rest are shuffled by city and day (city and hour if ``by_day``
    is false) to avoid skew from frequently polled cities. With ``bulk``, the input is scanned three times so that
    days without duplicate hours skip the shuffle.
    """
    return select_staging_columns(latest_versions(raw, by_day=by_day, bulk=bulk))


def select_staging_columns(readings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns followed by the staging columns from already deduplicated readings."""
    return readings.selectExpr(*keep, *_STAGING_COLUMNS)


def staging_sql(raw_table: str) -> SqlExpr:
    """Return the SQL equivalent of :func:`stage` over ``raw_table``, for use as a catalog view definition."""
    return f"SELECT {comma_separated(_STAGING_COLUMNS)} FROM ({latest_versions_sql(raw_table)})"


def publish_staging(raw: DataFrame, **options: bool) -> DataFrame:
    """Register the staged readings as a temporary view and return them. See :func:`stage` for ``options``."""
    staged = stage(raw, **options)
    staged.createOrReplaceTempView(STAGING_VIEW)
    return staged


def stage_window(
    raw: DataFrame, end_date: date, start_date: date | None = None
) -> DataFrame:
    """Stage the readings from ``start_date`` (default: 30 days before ``end_date``) to ``end_date``, inclusive.

    All versions of an hour share the same ``recorded_at``, so the date filter is applied before deduplication.
    Month-partitioned tables are also pruned to the partitions that overlap the range.
    """
    start_date = start_date or fetch_window_start(end_date)
    if MONTH in raw.columns:
        raw = raw.filter(
            f"{MONTH} BETWEEN {month_number(start_date)} AND {month_number(end_date)}"
        )
    return stage(raw.filter(in_date_range("recorded_at", start_date, end_date)))
