"""Registry of the marts and the transformations that build them."""

from pyspark.sql import DataFrame

from skyledger.marts.daily import DAILY
from skyledger.marts.extreme import EXTREME, find_extreme_days
from skyledger.marts.profile import PROFILE, profile_cities
from skyledger.marts.weekly import WEEKLY, trend_weeks
from skyledger.sources.tables import Warehouse

# Maps each mart derived from the daily mart to the function that builds it.
DERIVED_MARTS = {
    PROFILE: profile_cities,
    EXTREME: find_extreme_days,
    WEEKLY: trend_weeks,
}

MARTS = (DAILY, *DERIVED_MARTS)


def stored_marts(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {mart.name: warehouse[mart].read() for mart in MARTS}
