"""Enrich rows with country and coordinates from the city lookup table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.combine import never_broadcast

MAX_BROADCAST_CITIES = 200_000
SALT_BUCKETS = 32

# A city's payloads are roughly 1000x the size of its lookup row, which justifies a higher broadcast threshold.
MAX_BROADCAST_LIST_BYTES = 2**26

# In-memory size of a lookup row, excluding the city and country strings.
_ENTRY_BYTES = 64


def attach_city(rows: DataFrame, cities: DataFrame) -> DataFrame:
    """Add ``country``, ``latitude`` and ``longitude``; they are null unless the city name matches exactly.

    The lookup table grows with the data, so there is no broadcast hint: Spark broadcasts it while it is small,
    and beyond that AQE splits the skewed partition of a frequently polled city.
    """
    return rows.join(_select_city_details(cities), "city", "left")


def attach_city_to_payloads(rows: DataFrame, cities: DataFrame) -> DataFrame:
    """Like :func:`attach_city`, but broadcast the lookup table if it fits, as responses are costly to shuffle.

    Otherwise, salt the join by response id, because the task that receives a payload also sorts its readings.
    """
    size_bytes = (
        cities.selectExpr(
            f"sum(octet_length(concat_ws('', city, country)) + {_ENTRY_BYTES})"
        ).first()[0]
        or 0
    )
    if size_bytes <= MAX_BROADCAST_LIST_BYTES:
        return attach_city(rows, F.broadcast(cities))
    return _salted_join(rows, _select_city_details(cities), "response_id")


def attach_city_to_stream(rows: DataFrame, cities: DataFrame, row_id: str) -> DataFrame:
    """Like :func:`attach_city`, but for stateful streams, which run without AQE.

    If the lookup table is too large to broadcast, replicate it across salt buckets and salt the join
    by ``row_id``.
    """
    lookup = _select_city_details(cities)
    if lookup.count() <= MAX_BROADCAST_CITIES:
        return rows.join(F.broadcast(lookup), "city", "left")
    return _salted_join(rows, lookup, row_id)


def _salted_join(rows: DataFrame, lookup: DataFrame, row_id: str) -> DataFrame:
    replicated_lookup = lookup.selectExpr(
        "*", f"explode(sequence(0, {SALT_BUCKETS - 1})) AS salt"
    )
    salted = rows.selectExpr("*", f"pmod(hash({row_id}), {SALT_BUCKETS}) AS salt")
    return salted.join(
        never_broadcast(replicated_lookup), ["city", "salt"], "left"
    ).drop("salt")


def _select_city_details(cities: DataFrame) -> DataFrame:
    return cities.selectExpr("city", "country", "lat AS latitude", "lon AS longitude")
