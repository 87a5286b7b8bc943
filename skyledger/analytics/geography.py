"""Spatial analytics: cross-checks against neighbouring cities and clustering of regional rain systems."""

from itertools import product

from pyspark.sql import DataFrame

from skyledger.functions.exact import SCALE, to_thousandths
from skyledger.functions.expressions import (
    SqlExpr,
    as_column_map,
    comma_separated,
    literal,
    aliased_columns,
    value_if,
)
from skyledger.functions.geo import HAS_VALID_COORDINATES
from skyledger.marts.extreme import HEAVY_RAIN_MM
from skyledger.operators.combine import never_broadcast, semi_join
from skyledger.operators.components import connected_components
from skyledger.operators.days import CITY_DAY
from skyledger.operators.neighbours import nearest_neighbours
from skyledger.schemas import LOCATION_KEY
from skyledger.session import materialize

NUM_NEIGHBOURS = 5
NEIGHBOUR_RADIUS_KM = 150.0

_LAT_CELLS, _LON_CELLS = 181, 360
_DATES_PER_BLOCK = 16

# (date, latitude, longitude) offsets to half of the 26 adjacent cells; symmetry covers the other half.
_FORWARD_OFFSETS = [
    offset for offset in product((-1, 0, 1), repeat=3) if offset > (0, 0, 0)
]


def find_neighbours(cities: DataFrame) -> DataFrame:
    return nearest_neighbours(cities, NUM_NEIGHBOURS, NEIGHBOUR_RADIUS_KM)


def compare_with_neighbours(
    daily: DataFrame, cities: DataFrame, tolerance_c: float = 5.0
) -> DataFrame:
    """Compare each listed city's daily temperature with its neighbours' median, if at least two have a value.

    When many cities share coordinates, the same few neighbours become hot keys. Joining on both name and
    date reduces that skew and fetches only the required dates.
    """
    listed_temps = semi_join(daily, cities.select(*LOCATION_KEY)).selectExpr(
        *CITY_DAY, f"{to_thousandths('avg_temp_c')} AS own"
    )
    daily_temps = materialize(listed_temps, "listed-days")
    # Use one aggregate per neighbour rank to keep the aggregation buffers fixed-width.
    rank_aggregations = [
        f"max(CASE WHEN neighbour_rank = {rank} THEN theirs END)"
        for rank in range(1, NUM_NEIGHBOURS + 1)
    ]
    median = value_if(
        "size(found) >= 2",
        "(found[(size(found) - 1) div 2] + found[size(found) div 2]) / 2",
    )
    comparison_columns = aliased_columns(
        avg_temp_c=f"own / {SCALE}",
        neighbour_count="bigint(size(found))",
        neighbour_median_c=f"{median} / {SCALE}",
        difference_c=f"(own - {median}) / {SCALE}",
        is_suspect=f"abs(own - {median}) / {SCALE} > {literal(tolerance_c)}",
    )
    return (
        daily_temps.join(find_neighbours(cities), "city", "left")
        .join(
            never_broadcast(daily_temps.toDF("neighbour", "record_date", "theirs")),
            ["neighbour", "record_date"],
            "left",
        )
        .groupBy(*CITY_DAY, "own")
        .agg(
            *aliased_columns(
                found=f"sort_array(array_compact(array({comma_separated(rank_aggregations)})))"
            )
        )
        .select(*CITY_DAY, *comparison_columns)
    )


def cluster_rain_systems(daily: DataFrame, cities: DataFrame) -> DataFrame:
    """Cluster heavy-rain days in adjacent one-degree grid cells and on adjacent dates into rain systems.

    Graph nodes are occupied cells rather than cities, so each date has at most 65,160 nodes with 13 edges each,
    regardless of city count. A system is identified by its start date and the first city by name on that date.
    """
    cell_exprs = {
        "day_no": "bigint(unix_date(record_date))",
        "lat_no": "floor(lat) + 90",
        "lon_no": "floor(lon)",
    }
    gridded_days = (
        daily.filter(f"total_precipitation_mm > {HEAVY_RAIN_MM}")
        .join(cities.filter(HAS_VALID_COORDINATES), list(LOCATION_KEY))
        .select("city", "record_date", *aliased_columns(**cell_exprs))
    )
    heavy_rain_days = materialize(
        gridded_days.withColumns(as_column_map(node=_grid_node_id())), "heavy-rain-days"
    )
    first_day, last_day = heavy_rain_days.selectExpr(
        "coalesce(min(day_no), 0)", "coalesce(max(day_no), 0)"
    ).first()

    cells = heavy_rain_days.select(*cell_exprs, "node").distinct()
    candidate_edges = cells.selectExpr(
        f"(day_no - {literal(first_day)}) div {_DATES_PER_BLOCK} AS block",
        "node AS a",
        f"explode(array({comma_separated(_grid_node_id(*offset) for offset in _FORWARD_OFFSETS)})) AS b",
    )
    edges = semi_join(candidate_edges, cells.selectExpr("node AS b"))
    components = connected_components(
        edges, blocks=(last_day - first_day) // _DATES_PER_BLOCK + 1
    )
    labelled = heavy_rain_days.join(components, "node", "left").selectExpr(
        "city", "record_date", "coalesce(component, node) AS component"
    )
    labelled = materialize(labelled, "labelled-rain-days")
    system_aggregations = aliased_columns(
        system_start_date="min(record_date)",
        system_city="min(struct(record_date, city)).city",
        system_end_date="max(record_date)",
        system_size="count(*)",
        system_city_count="count(DISTINCT city)",
    )
    systems = materialize(
        labelled.groupBy("component").agg(*system_aggregations), "rain-systems"
    )
    return labelled.join(systems, "component").drop("component")


def _grid_node_id(
    day_offset: int = 0, lat_offset: int = 0, lon_offset: int = 0
) -> SqlExpr:
    """Return the node id of the cell and date at the given offsets from the current row, or null beyond a pole."""
    lat_index = f"(lat_no + {lat_offset})"
    lon_index = f"pmod(lon_no + {lon_offset}, {_LON_CELLS})"
    node_id = f"((day_no + {day_offset}) * {_LAT_CELLS} + {lat_index}) * {_LON_CELLS} + {lon_index}"
    return value_if(f"{lat_index} >= 0 AND {lat_index} < {_LAT_CELLS}", node_id)
