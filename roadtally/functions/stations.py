"""Column expressions for station ids, licences and GeoJSON features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, expr, lit, to_json

# Values of location_source: where a station's coordinates come from.
LOCATION_SOURCE_API = "mlit_api"
LOCATION_SOURCE_PURCHASED = "tmt_csv"
LOCATION_SOURCE_MESH = "mesh_approx"
LOCATION_SOURCE_NONE = "none"

# Only coordinates from these sources may be redistributed. All others, including unknown sources, are restricted.
OPEN_LOCATION_SOURCES = (LOCATION_SOURCE_API,)


def police_uid(source_code: Column | str, station_no: Column | str) -> Column:
    """Build the id ``police:{source_code}:{station_no}``; null if either part is null."""
    return concat(lit("police:"), source_code, lit(":"), station_no)


def highway_uid(station_code: Column | str) -> Column:
    """Build the id ``mlit:{station_code}``; null if the code is null."""
    return concat(lit("mlit:"), station_code)


def direction_hint(name: str) -> Column:
    """Extract the two-character direction suffix of a police station name; empty if the name is too short."""
    return expr(f"if(length({name}) < 2, '', right({name}, 2))")


def display_source() -> Column:
    """Return the viewer's device type for a station master row, which matches the ``source`` of its counts."""
    return expr(
        "CASE WHEN source = 'police' THEN 'police' WHEN observer_type = 'cctv' THEN 'mlit_cctv'"
        " ELSE 'mlit_tracan' END"
    )


def has_open_licence() -> Column:
    """Return whether the coordinates of a station master row may be published; never null."""
    return coalesce(col("location_source").isin(*OPEN_LOCATION_SOURCES), lit(False))


def point_feature(properties: Sequence[str], keep_nulls: bool = True) -> Column:
    """Serialize the row as a GeoJSON Point feature at its ``lon`` and ``lat``."""
    feature = expr(
        "named_struct('type', 'Feature',"
        " 'geometry', named_struct('type', 'Point', 'coordinates', array(lon, lat)),"
        f" 'properties', struct({', '.join(properties)}))"
    )
    return to_json(feature, {"ignoreNullFields": str(not keep_nulls).lower()})
