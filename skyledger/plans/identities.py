"""Entity resolution for cities whose readings are stored under different spellings, countries or coordinates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.expressions import any_of, as_column_map, aliased_columns
from skyledger.functions.names import normalise_name
from skyledger.marts.daily import DAILY
from skyledger.operators.days import CITY_DAY
from skyledger.plans.rebuild import transform
from skyledger.session import materialize
from skyledger.sources.stores import RAW
from skyledger.sources.tables import Warehouse

MAX_BROADCAST_NAMES = 500_000

_IDENTITY = ("city", "country", "latitude", "longitude")


def merge_identities(
    warehouse: Warehouse, raw: DataFrame, cities: DataFrame
) -> DataFrame:
    """Map the readings in ``raw`` to their canonical cities, overwrite the raw store and rebuild the marts.

    Returns the daily mart with ``repaired_rows``, the number of changed raw rows per city and date.
    """
    city_mapping = _resolve_canonical_cities(raw, cities)
    can_broadcast = city_mapping.count() <= MAX_BROADCAST_NAMES
    joined = raw.join(
        F.broadcast(city_mapping) if can_broadcast else city_mapping, "city", "left"
    )
    is_changed = any_of(f"{column} != target.{column}" for column in _IDENTITY)
    canonical_columns = {
        column: f"coalesce(target.{column}, {column})" for column in _IDENTITY
    }
    repaired = joined.withColumns(
        as_column_map(is_changed=is_changed, **canonical_columns)
    )
    repair_counts = repaired.filter("is_changed").groupBy(
        "city", *aliased_columns(record_date="date(recorded_at)")
    )
    repair_counts = materialize(
        repair_counts.agg(*aliased_columns(repaired_rows="count(*)")), "repaired-days"
    )

    warehouse[RAW].replace(repaired, bulk=can_broadcast)
    transform(warehouse)
    daily = warehouse[DAILY].read().join(repair_counts, CITY_DAY, "left")
    return daily.selectExpr(
        *DAILY.schema.names, "coalesce(repaired_rows, 0) AS repaired_rows"
    )


def _resolve_canonical_cities(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """Map each stored name to a listed city by exact match, falling back to a unique match on the normalised name."""
    exact_lookup = cities.selectExpr(
        "city", "struct(city, country, lat AS latitude, lon AS longitude) AS exact"
    )
    normalised_lookup = exact_lookup.groupBy(
        *aliased_columns(name_key=normalise_name("city"))
    ).agg(*aliased_columns(alike="if(count(*) = 1, max(exact), NULL)"))
    raw_names = (
        raw.filter("city IS NOT NULL")
        .select("city")
        .distinct()
        .withColumns(as_column_map(name_key=normalise_name("city")))
    )
    matches = raw_names.join(exact_lookup, "city", "left").join(
        normalised_lookup, "name_key"
    )
    return materialize(
        matches.selectExpr("city", "coalesce(exact, alike) AS target"), "listed-names"
    )
