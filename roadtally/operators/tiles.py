"""Assign stations to web map tiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, lit, when

from roadtally.functions.columns import named
from roadtally.functions.geo import is_on_map
from roadtally.functions.stations import has_open_licence
from roadtally.operators.viewer import LAYER_PROPERTIES

# Tile-local coordinates range from 0 up to this extent.
TILE_EXTENT = 4096
ZOOMS = range(15)
LICENCES = ("open", "restricted")


def tile_id() -> Column:
    """Return the id of tile ``zoom``, ``x``, ``y``: its Hilbert index plus the tile count of all lower zoom levels."""
    x_bit = "getbit(at.x, level)"
    y_bit = "getbit(at.y, level)"

    def rotate_sql(axis: str, other_axis: str) -> str:
        return f"CASE WHEN {y_bit} = 1 THEN at.{axis} WHEN {x_bit} = 1 THEN ~at.{other_axis} ELSE at.{other_axis} END"

    quadrant_offset = f"shiftleft(bigint(3 * {x_bit} ^ {y_bit}), 2 * level)"
    return expr(f"""aggregate(
            slice(sequence(zoom, 0), 2, zoom),
            struct((shiftleft(1L, 2 * zoom) - 1) DIV 3 AS id, x, y),
            (at, level) -> struct(at.id + {quadrant_offset} AS id, {rotate_sql("x", "y")} AS x, {rotate_sql("y", "x")} AS y),
            at -> at.id)""")


def assign_points_to_tiles(stations: DataFrame, zooms: range = ZOOMS) -> DataFrame:
    """Return each in-bounds station per zoom level, with its ``licence``, Web Mercator tile and local ``px``, ``py``."""

    def build_pixel_sql(map_fraction: str) -> str:
        map_size = f"shiftleft({TILE_EXTENT}L, zoom)"
        return f"least(floor(({map_fraction}) * {map_size}), {map_size} - 1)"

    return (
        stations.filter(is_on_map())
        .select(
            "*",
            when(has_open_licence(), LICENCES[0])
            .otherwise(LICENCES[1])
            .alias("licence"),
        )
        .withColumn("zoom", explode(lit(list(zooms))))
        .select(
            "*",
            *named(
                across=build_pixel_sql("lon / 360 + 0.5D"),
                down=build_pixel_sql("0.5D - asinh(tan(radians(lat))) / 2 / pi()"),
            ),
        )
        .select(
            "licence",
            "zoom",
            *named(
                x=f"int(across DIV {TILE_EXTENT})", y=f"int(down DIV {TILE_EXTENT})"
            ),
            *named(px=f"across % {TILE_EXTENT}", py=f"down % {TILE_EXTENT}"),
            *LAYER_PROPERTIES,
        )
        .withColumn("tile_id", tile_id())
    )
