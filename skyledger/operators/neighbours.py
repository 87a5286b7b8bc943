"""Exact k-nearest-neighbour search on the sphere, avoiding all-pairs comparisons in dense regions.

Points are indexed in a hierarchical grid of cubes whose side halves at each level. A cube with enough points
gives an upper bound on the search radius of each of them. Every point then searches that radius at the
matching grid level, so the number of candidates is similar in dense and sparse regions.
"""

import math

from pyspark.sql import DataFrame

from skyledger.functions.exact import round_float
from skyledger.functions.expressions import (
    SqlExpr,
    as_column_map,
    literal,
    aliased_columns,
)
from skyledger.functions.geo import (
    EARTH_RADIUS_KM,
    HAS_VALID_COORDINATES,
    UNIT_VECTOR,
    great_circle_km,
    vector_length,
)
from skyledger.operators.combine import never_broadcast
from skyledger.operators.ranking import keep_top_per_group, top_per_group

_AXES = list(UNIT_VECTOR)
_CUBE = ["grid", *[f"cube_{axis}" for axis in _AXES]]

# Distances are compared in whole metres, so a point up to a metre farther away can still tie.
_TIE_MARGIN = 0.0011 / EARTH_RADIUS_KM


def nearest_neighbours(cities: DataFrame, k: int, within_km: float) -> DataFrame:
    """Return each city's ``k`` nearest neighbours within ``within_km``, ranked by distance in whole metres, then by name."""
    max_radius = within_km / EARTH_RADIUS_KM + _TIE_MARGIN
    points_df = (
        cities.filter(HAS_VALID_COORDINATES)
        .withColumns(as_column_map(lon="if(abs(lat) = 90, 0e0, lon)"))
        .select("city", *aliased_columns(**UNIT_VECTOR))
    )

    # A city may match itself, so search for k + 1. Among cities with identical coordinates, only the first k + 1 by name qualify.
    search_count = k + 1
    candidates_df = _assign_grid_cubes(
        keep_top_per_group(points_df, _AXES, ["city"], search_count), max_radius
    )
    search_cubes_df = _cubes_to_search(
        _with_search_radius(candidates_df, search_count, max_radius), max_radius
    )

    neighbours_df = candidates_df.selectExpr(
        *_CUBE, "city AS neighbour", "struct(x, y, z) AS other"
    )
    chord_length = vector_length(f"{axis} - other.{axis}" for axis in _AXES)
    matches_df = (
        search_cubes_df.join(never_broadcast(neighbours_df), _CUBE)
        .filter(f"{chord_length} <= reach")
        .select(
            *_AXES,
            "neighbour",
            *aliased_columns(distance_km=round_float(great_circle_km(chord_length), 3)),
        )
        .filter(f"distance_km <= {literal(within_km)}")
    )
    order_by = ["distance_km", "neighbour"]
    city_pairs_df = points_df.join(
        keep_top_per_group(matches_df, _AXES, order_by, search_count), _AXES
    ).filter("city != neighbour")
    return top_per_group(city_pairs_df, ["city"], order_by, k).selectExpr(
        "city", "neighbour", "rank AS neighbour_rank", "distance_km"
    )


def _assign_grid_cubes(points_df: DataFrame, max_radius: float) -> DataFrame:
    grid_levels = f"explode(sequence({_grid_level_for_side(max_radius)}, {_grid_level_for_side(_TIE_MARGIN)}))"
    cube_indices = {f"cube_{axis}": _cube_index(axis) for axis in _AXES}
    return points_df.withColumns(as_column_map(grid=grid_levels)).withColumns(
        as_column_map(**cube_indices)
    )


def _with_search_radius(
    candidates_df: DataFrame, search_count: int, max_radius: float
) -> DataFrame:
    """Return each point with its search radius (``reach``), a Euclidean distance guaranteed to cover its nearest neighbours."""
    bounding_box = {
        f"{agg}_{axis}": f"{agg}({axis})" for axis in _AXES for agg in ("min", "max")
    }
    dense_cubes_df = (
        candidates_df.groupBy(*_CUBE)
        .agg(*aliased_columns(places="count(*)", **bounding_box))
        .filter(f"places >= {search_count}")
    )
    max_corner_distance = vector_length(
        f"greatest({axis} - min_{axis}, max_{axis} - {axis})" for axis in _AXES
    )
    return (
        candidates_df.join(never_broadcast(dense_cubes_df), _CUBE, "left")
        .groupBy(*_AXES)
        .agg(
            *aliased_columns(
                reach=f"least(min({max_corner_distance}) + {literal(_TIE_MARGIN)}, {literal(max_radius)})"
            )
        )
    )


def _cubes_to_search(points_df: DataFrame, max_radius: float) -> DataFrame:
    """Return the cubes to search for each point (at most 27), at the finest grid level whose side covers its search radius."""
    search_cubes_df = points_df.withColumns(
        as_column_map(
            grid=f"greatest(int(floor(-log2(reach))), {_grid_level_for_side(max_radius)})"
        )
    )
    for axis in _AXES:
        low = _cube_index(f"{axis} - reach")
        high = _cube_index(f"{axis} + reach")
        search_cubes_df = search_cubes_df.selectExpr(
            "*", f"explode(sequence({low}, {high})) AS cube_{axis}"
        )
    return search_cubes_df


def _grid_level_for_side(side_length: float) -> int:
    return math.floor(-math.log2(side_length))


def _cube_index(coordinate: SqlExpr) -> SqlExpr:
    return f"floor(({coordinate}) * pow(2, grid))"
