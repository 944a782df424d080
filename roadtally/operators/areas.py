"""Inputs for traffic modellers: volumes by study area, and comparisons with the census."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, hour, lit

from roadtally.functions.columns import named
from roadtally.functions.geo import inside_ring
from roadtally.functions.times import is_weekday
from roadtally.operators.faults import filter_healthy_station_hours
from roadtally.operators.hourly import filter_complete_hours
from roadtally.operators.pairs import (
    SECTION_RADIUS_M,
    dedup_rank,
    within_section_degrees,
)
from roadtally.operators.quantiles import compute_exact_quantiles
from roadtally.operators.spatial import join_bounding_boxes, find_nearest_within_radius
from roadtally.operators.stations import located

NETWORKS = ("police", "mlit")


def stations_in_areas(stations: DataFrame, areas: DataFrame) -> DataFrame:
    """Join each located station to the ``area_id`` of every study area whose bounding box contains it."""
    return join_bounding_boxes(
        located(stations),
        areas.select("area_id", "min_lon", "min_lat", "max_lon", "max_lat"),
    )


def calibration_extract(
    stations: DataFrame, hourly: DataFrame, areas: DataFrame
) -> DataFrame:
    """Return the complete hours of healthy police stations in each area, with station names and coordinates."""
    metadata_cols = ("name", "direction_hint", "lon", "lat")
    area_stations = stations_in_areas(
        stations.filter("source = 'police'").select("station_uid", *metadata_cols),
        areas,
    )
    hours = area_stations.join(filter_healthy_station_hours(hourly), "station_uid")
    return hours.select(
        "area_id", "station_uid", "ts_hour", "volume_1h", *metadata_cols
    )


def points_in_polygons(points: DataFrame, areas: DataFrame) -> DataFrame:
    """Join each point to the ``area_id`` of every area whose ``ring`` contains it. Invalid rings are skipped."""
    bounds = {
        f"{bound}_{axis}": f"array_{bound}(ring.{axis})"
        for bound in ("min", "max")
        for axis in ("lon", "lat")
    }
    valid_areas = areas.filter(
        "size(ring) >= 3 AND forall(ring, corner -> corner.lon + corner.lat IS NOT NULL)"
    )
    candidates = join_bounding_boxes(
        points, valid_areas.select("area_id", "ring", *named(**bounds))
    )
    return candidates.filter(inside_ring("ring", "lon", "lat")).drop("ring")


def station_density(stations: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute each network's station count and density per square kilometre within each area's polygon."""
    location_counts = (
        located(stations).groupBy("source", "lon", "lat").agg(count("*").alias("n"))
    )
    area_counts = (
        points_in_polygons(location_counts, areas)
        .groupBy("area_id", "source")
        .agg(F.sum("n").alias("n_stations"))
    )
    return (
        areas.select(
            "area_id", "area_km2", explode(lit(list(NETWORKS))).alias("source")
        )
        .join(area_counts, ["area_id", "source"], "left")
        .fillna(0, ["n_stations"])
        .select(
            "area_id",
            "source",
            "n_stations",
            *named(per_km2="if(area_km2 > 0, n_stations / area_km2, NULL)"),
        )
    )


def hour_profile(stations: DataFrame, hourly: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute the mean and exact quantiles of complete hourly volumes per area, source and hour of day."""
    keys = ("area_id", "source", "hour_of_day")
    area_stations = stations_in_areas(stations, areas).select("area_id", "station_uid")
    hours = area_stations.join(filter_complete_hours(hourly), "station_uid").withColumn(
        "hour_of_day", hour("ts_hour")
    )
    return compute_exact_quantiles(
        hours, keys, "volume_1h", (50, 90, 99)
    ).withColumnRenamed("mean", "mean_volume")


def deduplicated_volume(
    stations: DataFrame, hourly: DataFrame, areas: DataFrame
) -> DataFrame:
    """Sum hourly volume per area, using only the top-ranked sensor with a reading at each cross-section."""
    area_stations = stations_in_areas(stations, areas).select("area_id", "station_uid")
    section_volumes = (
        area_stations.join(dedup_rank(stations), "station_uid")
        .join(filter_healthy_station_hours(hourly), "station_uid")
        .groupBy("area_id", "ts_hour", "section_uid")
        .agg(*named(volume="min_by(volume_1h, dedup_rank)", n_readings="count(*)"))
    )
    return section_volumes.groupBy("area_id", "ts_hour").agg(
        *named(
            n_sections="count(*)",
            n_suppressed="sum(n_readings - 1)",
            total_volume="sum(volume)",
        )
    )


def weekday_daily_mean(hourly: DataFrame) -> DataFrame:
    """Compute each station's mean, min and max daily volume over weekdays with 24 complete hours."""
    daily_totals = (
        filter_complete_hours(hourly)
        .filter(is_weekday("ts_hour"))
        .groupBy("station_uid", expr("date(ts_hour)"))
        .agg(*named(n_hours="count(*)", volume="sum(volume_1h)"))
        .filter("n_hours = 24")
    )
    return daily_totals.groupBy("station_uid").agg(
        *named(
            n_days="count(*)",
            mean_volume_24h="avg(volume)",
            min_volume_24h="min(volume)",
            max_volume_24h="max(volume)",
        )
    )


def census_comparison(
    stations: DataFrame, daily_means: DataFrame, sections: DataFrame
) -> DataFrame:
    """Compare each census section's weekday volume with that of the nearest station on its cross-section."""
    means = daily_means.select("station_uid", "mean_volume_24h")
    candidates = (
        located(stations).select("station_uid", "lon", "lat").join(means, "station_uid")
    )
    matched = find_nearest_within_radius(
        sections, candidates, SECTION_RADIUS_M, within_section_degrees()
    )
    comparison = matched.select(
        "section_id",
        "nearest.station_uid",
        "dist_m",
        "nearest.mean_volume_24h",
        *named(
            census_volume="weekday_volume_24h",
            ratio="if(weekday_volume_24h > 0, nearest.mean_volume_24h / weekday_volume_24h, NULL)",
        ),
    )
    return comparison.withColumn("same_order", expr("ratio > 0.1D AND ratio < 10"))
