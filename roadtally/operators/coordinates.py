"""Parse, apply and validate purchased coordinates for police stations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, desc, expr, lit, when

from roadtally.functions.columns import named
from roadtally.functions.geo import (
    MESH_HEIGHT,
    MESH_WIDTH,
    distance_m,
    is_located,
    mesh_centre,
)
from roadtally.functions.numbers import parse_finite_double
from roadtally.functions.stations import (
    LOCATION_SOURCE_MESH,
    LOCATION_SOURCE_PURCHASED,
    police_uid,
)
from roadtally.functions.text import strip_whitespace
from roadtally.operators.ranking import first_per_key
from roadtally.runtime import join_skewed_with_summary


def parse_coordinate_rows(raw: DataFrame) -> DataFrame:
    """Parse raw coordinate rows into typed columns. Keys are trimmed and unparseable numbers become null."""
    trimmed_cols = {
        name: coalesce(strip_whitespace(name), lit(""))
        for name in ("joho_gen_code", "station_no", "lon", "lat")
    }
    return raw.withColumns(trimmed_cols).select(
        "file_path",
        "line_no",
        police_uid("joho_gen_code", "station_no").alias("station_uid"),
        parse_finite_double("lon").alias("lon"),
        parse_finite_double("lat").alias("lat"),
        "joho_gen_code",
    )


def latest_positions(coordinates: DataFrame) -> DataFrame:
    """Return each station's latest valid position, ranked by ``newer``, file path and line number where present."""
    newest_first = [
        desc(name)
        for name in ("newer", "file_path", "line_no")
        if name in coordinates.columns
    ]
    latest = first_per_key(
        coordinates.filter(is_located()), ["station_uid"], newest_first
    )
    return latest.select("station_uid", "lon", "lat")


def apply_purchased_positions(stations: DataFrame, positions: DataFrame) -> DataFrame:
    """Update stations with their purchased position where available, and record the change type in ``action``."""
    purchased = positions.select("station_uid", *named(new_lon="lon", new_lat="lat"))
    action = """CASE
        WHEN new_lon IS NULL THEN 'untouched'
        WHEN lon IS NULL OR lat IS NULL THEN 'located'
        WHEN lon = new_lon AND lat = new_lat THEN 'confirmed'
        ELSE 'moved'
    END"""
    updates = {
        "lon": coalesce("new_lon", "lon"),
        "lat": coalesce("new_lat", "lat"),
        "location_source": expr(
            f"if(new_lon IS NULL, location_source, '{LOCATION_SOURCE_PURCHASED}')"
        ),
        "action": expr(action),
    }
    return (
        stations.join(purchased, "station_uid", "left")
        .withColumns(updates)
        .drop("new_lon", "new_lat")
    )


def find_unmatched_coordinates(
    coordinates: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return the coordinate rows with no match in ``stations``, omitting the coordinate values."""
    unmatched = join_skewed_with_summary(
        coordinates,
        stations.select("station_uid").distinct(),
        "station_uid",
        "left_anti",
    )
    return unmatched.select(
        "file_path",
        "line_no",
        "station_uid",
        is_located().alias("usable"),
        "joho_gen_code",
    )


def match_rate(coordinates: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the position match rate of police ``stations`` and the unmatched row count per source code."""
    station_codes = stations.groupBy("station_uid").agg(
        F.min("joho_gen_code").alias("own_code")
    )
    coordinate_stats = coordinates.groupBy("station_uid").agg(
        F.min("joho_gen_code").alias("row_code"),
        count("*").alias("n_rows"),
        bool_or(is_located()).alias("usable"),
    )
    per_code = (
        station_codes.join(coordinate_stats, "station_uid", "full")
        .groupBy(coalesce("own_code", "row_code").alias("joho_gen_code"))
        .agg(
            *named(
                n_stations="count(own_code)",
                n_matched="count_if(own_code IS NOT NULL AND usable)",
                n_orphan_rows="sum(if(own_code IS NULL, n_rows, 0))",
            )
        )
    )
    match_pct = expr("coalesce(try_divide(100D * n_matched, n_stations), 0D)")
    return per_code.select(
        "joho_gen_code",
        "n_stations",
        "n_matched",
        match_pct.alias("match_pct"),
        "n_orphan_rows",
    )


def apply_mesh_fallback(stations: DataFrame) -> DataFrame:
    """Fill missing station coordinates with the centre of the station's mesh cell, if the mesh code is valid."""
    centre = when(~is_located(), mesh_centre("drm_mesh"))
    updates = {
        "lon": coalesce("centre.lon", "lon"),
        "lat": coalesce("centre.lat", "lat"),
        "location_source": expr(
            f"if(centre IS NULL, location_source, '{LOCATION_SOURCE_MESH}')"
        ),
    }
    return stations.withColumn("centre", centre).withColumns(updates).drop("centre")


def check_location_plausibility(stations: DataFrame, regions: DataFrame) -> DataFrame:
    """Validate located police stations against their region's bounding box and their own mesh cell."""
    checks = (
        stations.filter(is_located())
        .join(
            regions.select("region_key", col("mlit_bbox").alias("box")),
            "region_key",
            "left",
        )
        .withColumn("centre", mesh_centre("drm_mesh"))
        .select(
            "station_uid",
            "region_key",
            *named(
                in_region_box="lon BETWEEN get(box, 0) AND get(box, 2) AND lat BETWEEN get(box, 1) AND get(box, 3)"
            ),
            distance_m("lon", "lat", "centre.lon", "centre.lat").alias("mesh_dist_m"),
            *named(
                in_mesh=f"abs(lat - centre.lat) <= {MESH_HEIGHT / 2}D AND abs(lon - centre.lon) <= {MESH_WIDTH / 2}D"
            ),
        )
    )
    return checks.withColumn("suspect", expr("(in_region_box AND in_mesh) IS FALSE"))
