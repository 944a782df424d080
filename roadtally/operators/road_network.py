"""Match police stations to the directed links of a road network, as input for calibrating a simulation.

A network has ``link_id``, ``junction_name`` (the downstream junction) and ``path``, its points in driving order.
Earth's curvature is negligible at this scale, so distances use a local planar projection around each station.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, struct

from roadtally.functions.columns import named
from roadtally.operators.areas import points_in_polygons
from roadtally.operators.faults import filter_healthy_station_hours
from roadtally.operators.ranking import first_per_key
from roadtally.operators.spatial import TOLERANCE_M, join_bounding_boxes
from roadtally.operators.stations import located
from roadtally.runtime import join_skewed_with_summary

METRES_PER_DEGREE = 111_195
MATCH_RADIUS_M = 50

# Maps each direction hint (origin, then destination) to an (east, north) unit vector.
HEADINGS = {"東西": (-1, 0), "西東": (1, 0), "南北": (0, 1), "北南": (0, -1)}

_IS_FINITE_SQL = "abs(point.lon) < double('inf') AND abs(point.lat) < double('inf')"
_INVALID_REASON_SQL = f"""CASE
    WHEN path IS NULL OR size(path) < 2 THEN 'too_few_points'
    WHEN forall(path, point -> {_IS_FINITE_SQL}) IS NOT TRUE THEN 'bad_coordinate'
END"""


def filter_valid_links(links: DataFrame) -> DataFrame:
    """Return links with at least two points, all of which have finite coordinates."""
    return links.filter(f"({_INVALID_REASON_SQL}) IS NULL")


def filter_invalid_links(links: DataFrame) -> DataFrame:
    """Return links that fail validation, with a ``reason`` column."""
    return links.withColumn("reason", expr(_INVALID_REASON_SQL)).filter(
        "reason IS NOT NULL"
    )


def _normalise_name_sql(name_sql: str) -> str:
    """Build SQL that converts a junction name's digits to ASCII and removes spaces; empty results become null."""
    return f"nullif(translate({name_sql}, '０１２３４５６７８９ 　', '0123456789'), '')"


def _explode_link_segments(links: DataFrame, radius_m: float) -> DataFrame:
    """Explode valid links into straight segments, each with a bounding box buffered by ``radius_m``."""
    lat_margin = f"{(radius_m + TOLERANCE_M) / METRES_PER_DEGREE}D"
    # A degree of longitude is shortest at the box's north or south edge, unless the box reaches a pole.
    min_cos_lat = "least(abs(cos(radians(min_lat))), abs(cos(radians(max_lat))))"
    lon_margin = f"if(pmod(min_lat + 90, 180) + max_lat - min_lat >= 180, double('inf'), {lat_margin} / {min_cos_lat})"
    segments_sql = "transform(slice(path, 1, size(path) - 1), (point, i) -> struct(point AS tail, path[i + 1] AS head))"
    link_vector = {
        f"link_{axis}": f"element_at(path, -1).{axis} - path[0].{axis}"
        for axis in ("lon", "lat")
    }

    def build_bounds(axis: str, margin: str) -> dict[str, str]:
        endpoints = f"tail.{axis}, head.{axis}"
        return {
            f"min_{axis}": f"least({endpoints}) - {margin}",
            f"max_{axis}": f"greatest({endpoints}) + {margin}",
        }

    return (
        filter_valid_links(links)
        .select(
            "link_id",
            *named(junction=_normalise_name_sql("junction_name"), **link_vector),
            "path",
        )
        .selectExpr("link_id", "junction", *link_vector, f"inline({segments_sql})")
        .select("*", *named(**build_bounds("lat", lat_margin)))
        .select("*", *named(**build_bounds("lon", lon_margin)))
    )


def match_to_links(
    stations: DataFrame, links: DataFrame, radius_m: float = MATCH_RADIUS_M
) -> DataFrame:
    """Match each station to its best link within ``radius_m``, or nulls if none. Stations may share a link.

    Candidates are ranked by whether they lead to the junction in the station's name (``name_match``), then by
    whether their end-to-end heading is within 45 degrees of the station's direction hint (``heading_match``),
    then by distance rounded to the centimetre, then by smallest id.
    """
    heading_cases = " ".join(
        f"WHEN '{hint}' THEN struct({east} AS east, {north} AS north)"
        for hint, (east, north) in HEADINGS.items()
    )
    match_columns = named(
        stem=_normalise_name_sql("left(name, length(name) - 2)"),
        heading=f"CASE direction_hint {heading_cases} END",
    )
    # Stations with the same match key get the same link, so deduplicate the keys before matching.
    keyed_stations = stations.select(
        "station_uid", struct("lon", "lat", *match_columns).alias("look")
    )
    match_keys = located(
        keyed_stations.select("look").distinct().select("look", "look.*")
    )

    lon_scale = f"{METRES_PER_DEGREE} * cos(radians(lat))"
    lat_scale = METRES_PER_DEGREE
    projected_columns = named(
        x=f"(tail.lon - lon) * {lon_scale}",
        y=f"(tail.lat - lat) * {lat_scale}",
        dx=f"(head.lon - tail.lon) * {lon_scale}",
        dy=f"(head.lat - tail.lat) * {lat_scale}",
        onward=f"link_lon * {lon_scale} * heading.east + link_lat * {lat_scale} * heading.north",
        aside=f"link_lon * {lon_scale} * heading.north + link_lat * {lat_scale} * heading.east",
    )
    segment_fraction = (
        "least(greatest(try_divide(-(x * dx + y * dy), dx * dx + dy * dy), 0D), 1D)"
    )
    match_metrics = {
        "dist_m": f"hypot(x + {segment_fraction} * dx, y + {segment_fraction} * dy)",
        "name_match": "(stem = junction) IS TRUE",
        "heading_match": "(onward > 0 AND onward >= abs(aside)) IS TRUE",
    }
    candidates = (
        join_bounding_boxes(match_keys, _explode_link_segments(links, radius_m))
        .select("*", *projected_columns)
        .select("look", "link_id", *named(**match_metrics))
        .filter(col("dist_m") <= radius_m)
    )
    sort_order = [
        desc("name_match"),
        desc("heading_match"),
        F.round("dist_m", 2),
        "link_id",
        "dist_m",
    ]
    best_matches = first_per_key(candidates, ["look"], sort_order)
    return join_skewed_with_summary(
        keyed_stations, best_matches, "look", "left"
    ).select("station_uid", "link_id", *match_metrics)


def compute_link_volumes(matches: DataFrame, hourly: DataFrame) -> DataFrame:
    """Return each link's hourly ``volume`` from one healthy station with a matching heading and a complete hour.

    Stations on one link count the same vehicles, so the smallest ``station_uid`` is used rather than a sum.
    """
    eligible_hours = matches.filter("heading_match").join(
        filter_healthy_station_hours(hourly), "station_uid"
    )
    return eligible_hours.groupBy("link_id", "ts_hour").agg(
        *named(volume="min_by(volume_1h, station_uid)")
    )


def find_cordon_links(links: DataFrame, areas: DataFrame) -> DataFrame:
    """Find links with exactly one endpoint inside an area's polygon, and label their ``direction`` in or out."""
    endpoints = filter_valid_links(links).selectExpr(
        "link_id", "stack(2, -1, path[0], 1, element_at(path, -1)) AS (inward, point)"
    )
    return (
        points_in_polygons(endpoints.select("link_id", "inward", "point.*"), areas)
        .groupBy("area_id", "link_id")
        .agg(F.sum("inward").alias("inward"))
        .filter("inward != 0")
        .select("area_id", "link_id", *named(direction="if(inward > 0, 'in', 'out')"))
    )


def cordon_counts(cordon_links: DataFrame, link_volumes: DataFrame) -> DataFrame:
    """Count total and measured cordon links and sum their unscaled volumes per area, direction and hour."""
    cordon_keys = ["area_id", "direction"]
    link_counts = cordon_links.groupBy(cordon_keys).agg(*named(n_links="count(*)"))
    return (
        join_skewed_with_summary(cordon_links, link_counts, cordon_keys)
        .join(link_volumes, "link_id")
        .groupBy(*cordon_keys, "ts_hour", "n_links")
        .agg(*named(n_measured="count(*)", total_volume="sum(volume)"))
    )
