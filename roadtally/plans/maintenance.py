"""Incremental updates to stored tables: corrections, new API responses and new coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadtally.feeds import Feeds
from roadtally.jobs import load, maintain
from roadtally.lake import ALL_MONTHS_PARTITION, Lake
from roadtally.operators.counts import highway_counts
from roadtally.plans.exports import get_or_build_master
from roadtally.runtime import run_concurrently
from roadtally.sources import responses


def upsert_police_slots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the police publications in order, keeping the latest value per station and timestamp."""
    feeds = Feeds(spark, data_dir)
    lake = Lake(spark, out_dir)
    maintain.merge_publications(lake, feeds.police_rows)
    return maintain.slot_table(lake).read().drop("ymd")


def upsert_mlit_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert newly fetched API responses into the long-term highway archive; return each row's merge action."""
    feeds = Feeds(spark, data_dir)
    lake = Lake(spark, out_dir)
    maintain.seed_highway_archive(
        lake, highway_counts(feeds.highway_rows, "fetched_at")
    )
    fetched_counts = responses.unpivot_response_counts(
        responses.parse_payloads(feeds.table("api_payloads")), "fetched_at"
    )
    return maintain.upsert_highway_archive(lake, fetched_counts)


def apply_coordinate_delivery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply a new delivery of coordinate files to the stored station master, building the master first if missing.

    The files are also landed so that future builds of the master include their coordinates.
    """
    files = Feeds(spark, data_dir).table("coord_files")
    lake = Lake(spark, out_dir)

    def ingest_coordinates() -> DataFrame:
        load.land_coordinates(lake, files)
        return load.load_coordinates(lake, files)

    _, new_coordinates = run_concurrently(
        spark, lambda: get_or_build_master(lake, data_dir), ingest_coordinates
    )
    updated_master = maintain.apply_delivery(
        lake, new_coordinates, ALL_MONTHS_PARTITION
    )
    return updated_master.select(
        "station_uid", "source", "lon", "lat", "location_source", "action"
    )
