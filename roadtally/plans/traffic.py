"""Traffic statistics and extracts for planners and modellers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from roadtally.feeds import Feeds
from roadtally.functions.columns import named
from roadtally.lake import Lake
from roadtally.operators import areas, highway, networks, road_network, slots
from roadtally.operators.counts import with_month
from roadtally.operators.stations import station_master
from roadtally.runtime import (
    snapshot_with_scaled_partitions,
    materialize,
    run_concurrently,
    scratch_scope,
    snapshot_concurrently,
)
from roadtally.sinks.tables import replace_partitions
from roadtally.sources.tables import check_schema


def weekday_daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's mean 24-hour weekday volume from its complete days."""
    return areas.weekday_daily_mean(Feeds(spark, data_dir).hourly)


def census_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the order of magnitude of the measured weekday volumes against the road traffic census."""
    feeds = Feeds(spark, data_dir)
    daily_means = areas.weekday_daily_mean(feeds.hourly)
    return areas.census_comparison(
        feeds.known_places, daily_means, feeds.table("census_sections")
    )


def expand_partial_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extrapolate incomplete police hours with at least 45 minutes of data and mark the rest as missing."""
    return snapshot_with_scaled_partitions(
        slots.extrapolate_partial_hours(Feeds(spark, data_dir).police_rows)
    )


def daily_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest 60-minute sliding window for each police station and day."""
    return snapshot_with_scaled_partitions(
        slots.find_daily_peak_hour(Feeds(spark, data_dir).police_rows)
    )


def two_way_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair police stations that measure opposite directions of a road and compute two-way hourly volumes."""
    feeds = Feeds(spark, data_dir)
    return networks.two_way_volumes(
        networks.opposite_pairs(feeds.police_stations), feeds.police_hourly
    )


def vehicle_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each highway station's heavy-vehicle share and directional split."""
    return highway.compute_vehicle_mix(Feeds(spark, data_dir).highway_rows)


def region_observation_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write daily regional extracts of the national highway data and return summary counts for each."""
    feeds = Feeds(spark, data_dir)
    partition_cols = ("region_key", "kind", "obs_date")
    extract = highway.extract_region_rows(
        feeds.highway_rows, feeds.table("region_config")
    )
    # Rebalancing writes one file per small partition and splits large partitions across several tasks.
    extract = materialize(extract.hint("rebalance", *partition_cols))
    replace_partitions(
        extract,
        f"{Lake(spark, out_dir).root}/extracts/region_observations",
        partition_cols,
    )
    return extract.groupBy(*partition_cols).agg(
        *named(
            n_rows="count(*)",
            n_stations="count(DISTINCT station_code)",
            n_hours="count(DISTINCT time_code)",
        )
    )


def calibration_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the reliable hourly police volumes in each study area, with station names and coordinates."""
    feeds = Feeds(spark, data_dir)
    extract = areas.calibration_extract(
        feeds.master, feeds.police_hourly, feeds.table("study_areas")
    )
    table = Lake(spark, out_dir).table(
        "restricted/calibration_extract", dict(extract.dtypes), ["year_month"]
    )
    table.replace(with_month(extract, "ts_hour"))
    return table.read().drop("year_month")


def _read_road_links(feeds: Feeds, links: str | None) -> DataFrame:
    road_links = (
        feeds.table("road_links") if links is None else feeds.spark.read.parquet(links)
    )
    check_schema("road_links", dict(road_links.dtypes))
    return road_links


def _match_police_stations_to_links(feeds: Feeds, links: DataFrame) -> DataFrame:
    return road_network.match_to_links(
        station_master(feeds.police_stations, None, feeds.purchased_positions), links
    )


def match_stations_to_road_network(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    links: str | None = None,
) -> DataFrame:
    """Match each police station to a link in a user-supplied road network by position, junction name and heading.

    ``links`` is the path to the network's Parquet table and defaults to ``road_links`` in ``data_dir``.
    """
    feeds = Feeds(spark, data_dir)
    lake = Lake(spark, out_dir)
    road_links = _read_road_links(feeds, links)
    matches, _ = run_concurrently(
        spark,
        lambda: lake.store_whole(
            "restricted/link_matches",
            _match_police_stations_to_links(feeds, road_links),
        ),
        partial(
            lake.store_whole,
            "quarantine/road_links",
            road_network.filter_invalid_links(road_links),
        ),
    )
    return matches


def cordon_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    links: str | None = None,
) -> DataFrame:
    """Sum the measured hourly traffic entering and leaving each study area on a user-supplied road network."""
    feeds = Feeds(spark, data_dir)
    lake = Lake(spark, out_dir)
    road_links = _read_road_links(feeds, links)
    with scratch_scope(spark):
        cordon_links, link_volumes = snapshot_concurrently(
            road_network.find_cordon_links(road_links, feeds.table("study_areas")),
            road_network.compute_link_volumes(
                _match_police_stations_to_links(feeds, road_links), feeds.police_hourly
            ),
        )
        return lake.store_whole(
            "restricted/cordon_counts",
            road_network.cordon_counts(cordon_links, link_volumes),
        )


def area_station_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each network's station count and density per square kilometre within each study area polygon."""
    feeds = Feeds(spark, data_dir)
    return areas.station_density(feeds.places(), feeds.table("study_areas"))


def area_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the distribution of hourly volumes by study area, device type and hour of day."""
    feeds = Feeds(spark, data_dir)
    return areas.hour_profile(
        feeds.known_places, feeds.hourly, feeds.table("study_areas")
    )


def deduplicated_area_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each study area's hourly traffic across both networks, counting each cross-section once."""
    feeds = Feeds(spark, data_dir)
    locations, hourly = snapshot_concurrently(feeds.known_places, feeds.hourly)
    return areas.deduplicated_volume(locations, hourly, feeds.table("study_areas"))
