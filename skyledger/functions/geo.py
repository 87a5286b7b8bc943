"""Coordinates and distances on a spherical Earth, for rows with ``lat`` and ``lon`` in degrees."""

from collections.abc import Iterable

from skyledger.functions.expressions import SqlExpr, literal, sum_of

EARTH_RADIUS_KM = 6371.0

HAS_VALID_COORDINATES = "abs(lat) <= 90 AND abs(lon) <= 180"

# Cartesian coordinates on the unit sphere avoid special cases at the poles and the antimeridian.
UNIT_VECTOR = {
    "x": "cos(radians(lat)) * cos(radians(lon))",
    "y": "cos(radians(lat)) * sin(radians(lon))",
    "z": "sin(radians(lat))",
}


def vector_length(components: Iterable[SqlExpr]) -> SqlExpr:
    return (
        f"sqrt({sum_of(f'({component}) * ({component})' for component in components)})"
    )


def great_circle_km(chord_length: SqlExpr) -> SqlExpr:
    """Convert the chord length between two unit vectors to a great-circle distance in kilometres."""
    return f"({literal(2 * EARTH_RADIUS_KM)} * asin(least(({chord_length}) / 2, 1e0)))"
