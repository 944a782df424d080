"""Queries on station coordinates, metadata and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadtally.feeds import Feeds
from roadtally.operators import coordinates, coverage, highway, networks, stations


def _read_purchased_coordinates(feeds: Feeds) -> DataFrame:
    return coordinates.parse_coordinate_rows(feeds.table("coord_rows"))


def _locate_police_stations(feeds: Feeds) -> DataFrame:
    positions = feeds.purchased_positions
    return (
        feeds.police_stations
        if positions is None
        else coordinates.apply_purchased_positions(feeds.police_stations, positions)
    )


def coordinate_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the police station coordinate match rate and the number of unmatched rows per source code."""
    feeds = Feeds(spark, data_dir)
    reporting_stations = feeds.police_rows.select(
        "station_uid", "joho_gen_code"
    ).distinct()
    return coordinates.match_rate(
        _read_purchased_coordinates(feeds), reporting_stations
    )


def orphan_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the purchased coordinate rows that do not match any reporting police station."""
    feeds = Feeds(spark, data_dir)
    return coordinates.find_unmatched_coordinates(
        _read_purchased_coordinates(feeds), feeds.police_rows
    ).drop("joho_gen_code")


def mesh_fallback_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fall back to the map grid cell's centre for police stations without purchased coordinates."""
    with_fallback = coordinates.apply_mesh_fallback(
        _locate_police_stations(Feeds(spark, data_dir))
    )
    return with_fallback.select(
        "station_uid", "drm_mesh", "lon", "lat", "location_source"
    )


def coordinate_plausibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check purchased coordinates against the region's bounding box and the station's map grid cell."""
    feeds = Feeds(spark, data_dir)
    return coordinates.check_location_plausibility(
        _locate_police_stations(feeds), feeds.table("region_config")
    )


def highway_station_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """List reported highway station positions that differ from the master and may invalidate station pairs."""
    feeds = Feeds(spark, data_dir)
    return highway.find_station_moves(feeds.highway_rows, feeds.highway_stations)


def station_variant_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every metadata variant reported by each police station, with its period and rank."""
    return stations.build_variant_history(Feeds(spark, data_dir).police_rows)


def station_identity_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track police detectors across renumbering and link revisions so that their time series can be joined."""
    return networks.identity_chains(Feeds(spark, data_dir).police_rows)


def station_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report active, added and removed police stations per region and month."""
    return coverage.compute_station_churn(Feeds(spark, data_dir).police_rows)


def region_code_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find police source codes that appear in a region's data but not in its configuration."""
    feeds = Feeds(spark, data_dir)
    return stations.check_region_codes(feeds.police_rows, feeds.table("region_config"))


def detector_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each fixed counter's detector type (loop coil, ultrasonic or both) from its fault flags."""
    return highway.infer_detector_types(
        Feeds(spark, data_dir).highway_rows.filter("kind = 'tracan'")
    )
