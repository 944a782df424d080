"""Download planning and ingestion of raw archives, API responses and coordinate files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from roadtally.feeds import Feeds
from roadtally.functions.times import normalise_month
from roadtally.jobs import fetch, load
from roadtally.lake import Lake
from roadtally.runtime import materialize, scratch_scope, snapshot
from roadtally.settings import Settings
from roadtally.sources import archives, catalog, responses

ARCHIVE_MONTHS = ("202510", "202511", "202512", "202601", "202602", "202603")
REQUEST_MONTHS = ("202512", "202601")


def plan_police_downloads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    months: Sequence[str] = ARCHIVE_MONTHS,
    settings: Settings = Settings(),
) -> DataFrame:
    """Look up each region's monthly archive in the latest catalogue and flag those that still need downloading."""
    feeds = Feeds(spark, data_dir)
    plan = catalog.plan_downloads(
        feeds.table("catalog_snapshots"),
        feeds.table("region_config"),
        feeds.table("police_archives").filter("length(zip_bytes) > 0"),
        [normalise_month(month) for month in months],
        settings.archive_base_url,
    )
    plan = materialize(plan)
    fetch.report_unlisted(Lake(spark, out_dir), plan)
    return plan


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archives that were added, removed or reissued between catalogue snapshots."""
    return catalog.diff_snapshots(Feeds(spark, data_dir).table("catalog_snapshots"))


def plan_api_requests(
    spark: SparkSession, data_dir: str, months: Sequence[str] = REQUEST_MONTHS
) -> DataFrame:
    """Generate the daily highway API requests for each region and flag those that already have a response."""
    feeds = Feeds(spark, data_dir)
    fetched_payloads = feeds.table("api_payloads").filter("payload IS NOT NULL")
    return responses.plan_requests(
        feeds.table("region_config"),
        fetched_payloads,
        [normalise_month(month) for month in months],
    )


def validate_archives(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate downloaded police archives before loading and quarantine rejected ones for re-download."""
    downloads = Feeds(spark, data_dir).table("police_archives")
    lake = Lake(spark, out_dir)
    with scratch_scope(spark):
        lines = snapshot(archives.parse_lines(archives.unpack_archives(downloads)))
        validation_results = materialize(archives.check_archives(lines))
        load.quarantine_archives(lake, archives.get_archive_statuses(lines))
    return validation_results


def parse_police_archives(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land and parse the downloaded police archives; return each count with its archive ID and line number."""
    feeds = Feeds(spark, data_dir)
    lake = Lake(spark, out_dir)
    load.land_archives(lake, feeds.table("police_archives"))
    load.load_archives(lake, feeds.optional("region_config"))
    counts = lake.archives.counts.read()
    return counts.select(
        "archive_id", "line_no", "station_uid", "ts", "volume", "quality"
    )


def land_api_payloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land raw API responses as plain CSV files with longitude and latitude; return the files' records."""
    lake = Lake(spark, out_dir)
    load.land_responses(lake, Feeds(spark, data_dir).table("api_payloads"))
    landed_files = responses.scan_landed_files(spark, lake.landed_responses)
    return responses.records(landed_files).select("response_id", "line_no", "cells")


def ingest_mlit_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land API responses and parse each file using its own header; return each count with its line number."""
    lake = Lake(spark, out_dir)
    load.land_responses(lake, Feeds(spark, data_dir).table("api_payloads"))
    load.load_responses(lake)
    return lake.responses.counts.read().select(
        "response_id",
        "line_no",
        "direction",
        "vehicle_class",
        "station_uid",
        "ts",
        "volume",
        "quality",
        "source",
    )


def read_coordinate_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land purchased coordinate files in their directories and read all rows after each file's header."""
    lake = Lake(spark, out_dir)
    load.land_coordinates(lake, Feeds(spark, data_dir).table("coord_files"))
    return load.load_coordinates(lake).drop("joho_gen_code")
