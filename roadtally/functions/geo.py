"""Geospatial expressions on longitude and latitude in degrees. Arguments are column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

EARTH_RADIUS_M = 6_371_000

# Cell size in degrees of the six-digit national map grid (the JIS X 0410 secondary mesh).
MESH_HEIGHT = 1 / 12
MESH_WIDTH = 1 / 8


def is_located() -> Column:
    """Return whether both ``lon`` and ``lat`` are non-null."""
    return expr("lon IS NOT NULL AND lat IS NOT NULL")


def is_on_map() -> Column:
    """Return whether ``lon`` and ``lat`` are within Web Mercator bounds."""
    return expr("lon BETWEEN -180 AND 180 AND lat BETWEEN -85 AND 85")


def distance_m(lon: str, lat: str, other_lon: str, other_lat: str) -> Column:
    """Compute the haversine distance in metres."""
    haversine = (
        f"pow(sin(radians({other_lat} - {lat}) / 2), 2)"
        f" + cos(radians({lat})) * cos(radians({other_lat})) * pow(sin(radians({other_lon} - {lon}) / 2), 2)"
    )
    distance = (
        f"2 * {EARTH_RADIUS_M} * asin(sqrt(least(1D, greatest(0D, {haversine}))))"
    )
    return expr(
        f"if({lon} + {lat} + {other_lon} + {other_lat} IS NULL, NULL, {distance})"
    )


def to_cartesian(lon: str, lat: str) -> dict[str, Column]:
    """Convert a point to Earth-centred ``x``, ``y`` and ``z`` coordinates in metres."""
    return {
        "x": expr(f"{EARTH_RADIUS_M} * cos(radians({lat})) * cos(radians({lon}))"),
        "y": expr(f"{EARTH_RADIUS_M} * cos(radians({lat})) * sin(radians({lon}))"),
        "z": expr(f"{EARTH_RADIUS_M} * sin(radians({lat}))"),
    }


def mesh_centre(mesh_code: str) -> Column:
    """Return the cell centre for a six-digit mesh code as ``struct(lon, lat)``, or null if the code is invalid."""

    def extract_digits(start: int, width: int) -> str:
        return f"try_cast(substr({mesh_code}, {start}, {width}) AS DOUBLE)"

    lon = f"100 + {extract_digits(3, 2)} + ({extract_digits(6, 1)} + 0.5D) / 8"
    lat = f"{extract_digits(1, 2)} / 1.5D + ({extract_digits(5, 1)} + 0.5D) / 12"
    return when(
        col(mesh_code).rlike(r"^[0-9]{4}[0-7]{2}\z"),
        expr(f"struct({lon} AS lon, {lat} AS lat)"),
    )


def inside_ring(ring: str, lon: str, lat: str) -> Column:
    """Run a point-in-polygon test against ``ring``, an array of vertices, using the even-odd rule."""
    a, b = "corner", f"{ring}[(i + 1) % size({ring})]"
    edge_spans_lat = f"({a}.lat > {lat}) != ({b}.lat > {lat})"
    crossing_lon = f"{a}.lon + try_divide(({b}.lon - {a}.lon) * ({lat} - {a}.lat), {b}.lat - {a}.lat)"
    return expr(
        f"size(filter({ring}, (corner, i) -> {edge_spans_lat} AND {lon} < {crossing_lon})) % 2 = 1"
    )
