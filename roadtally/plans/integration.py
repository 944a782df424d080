"""Pipelines that integrate the raw feeds into a unified count table, hourly table and station master."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from roadtally.feeds import Feeds
from roadtally.functions.times import normalise_month
from roadtally.jobs import collate, load, monthly, publish
from roadtally.lake import Lake, with_all_months_partition
from roadtally.operators import slots
from roadtally.operators.coordinates import latest_positions, apply_purchased_positions
from roadtally.operators.counts import (
    highway_rows,
    summarise_counts,
    union_present,
    with_month,
)
from roadtally.runtime import run_concurrently, task_count, writing
from roadtally.schemas import (
    COUNTS,
    FIVE_MINUTE,
    HIGHWAY_STATIONS,
    HOURLY,
    MASTER,
    POLICE_STATIONS,
)
from roadtally.settings import Settings

VOLUME_BY_PREFECTURE_SQL = """
    SELECT hours.source, coalesce(stations.pref_code, '') AS pref_code, count(*) AS station_hours,
        count(DISTINCT station_uid) AS n_stations, round(avg(volume_1h), 1) AS mean_volume
    FROM counts_unified_1h AS hours LEFT JOIN stations USING (station_uid)
    GROUP BY 1, 2
"""


def monthly_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    steps: str | Sequence[str] = "all",
    regions: str | Sequence[str] | None = None,
    month: str | None = None,
    settings: Settings = Settings(),
    rebuild: bool = False,
) -> DataFrame:
    """Run the selected steps of the monthly pipeline and summarise the published data."""
    lake = Lake(spark, out_dir)
    run = monthly.run_steps(
        Feeds(spark, data_dir), lake, steps, regions, month, settings, rebuild=rebuild
    )
    return monthly.published_summary(lake, run.month)


def publish_from_downloads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    regions: Sequence[str] | None = None,
    month: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Publish downloaded archives, responses and coordinate files; return the updated hourly table.

    If ``regions`` is omitted, the first region runs alone as a canary to fail fast, and the rest are added in a
    second batch. Publishing is idempotent and independent of region order.
    """
    feeds = Feeds(spark, data_dir)
    lake = Lake(spark, out_dir)
    batches = [regions]
    if regions is None:
        tables = filter(None, map(feeds.optional, ("police_archives", "api_payloads")))
        downloaded_regions = union_present(
            (table.select("region_key") for table in tables), f"downloads in {data_dir}"
        )
        region_keys = sorted(key for (key,) in downloaded_regions.distinct().collect())
        batches = [region_keys[:1], region_keys[1:]]
    for batch in filter(None, batches):
        monthly.publish_downloads(
            feeds,
            lake,
            load.Selection(month and normalise_month(month), batch),
            settings,
        )
    hourly = lake.hourly.read().join(
        lake.master.read().drop("source"), ["station_uid", "year_month"], "left"
    )
    return hourly.select(
        "station_uid",
        "ts_hour",
        "year_month",
        "volume_1h",
        "n_obs",
        "quality",
        "source",
        "location_source",
    )


def parse_police_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the raw police rows as long-format counts per region and month, and quarantine invalid rows."""
    feeds = Feeds(spark, data_dir)
    lake = Lake(spark, out_dir)
    run_concurrently(
        spark,
        partial(
            lake.police.store_counts,
            load.parsed_police_counts(with_month(feeds.police_rows)),
        ),
        partial(load.quarantine_raw, lake, "police_raw", feeds.table("police_raw")),
    )
    return lake.police.counts.read().select(*COUNTS)


def parse_police_stations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the police station list, using each station's top-ranked metadata variant."""
    table = Lake(spark, out_dir).table(
        "parsed/police_station_list", POLICE_STATIONS, ["year_month"]
    )
    table.replace(with_all_months_partition(Feeds(spark, data_dir).police_stations))
    return table.read().drop("source", "lon", "lat", "location_source", "year_month")


def ingest_mlit_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Unpivot highway rows to long-format counts and write them by month, deriving quality from the device flags."""
    lake = Lake(spark, out_dir)
    load.load_highway(lake, Feeds(spark, data_dir).highway_feeds)
    return lake.highway.read(lake.highway.counts).select(*COUNTS)


def ingest_mlit_stations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the highway station list, using each station's most frequent metadata and position."""
    table = Lake(spark, out_dir).table(
        "parsed/highway_station_list", HIGHWAY_STATIONS, ["year_month"]
    )
    table.replace(with_all_months_partition(Feeds(spark, data_dir).highway_stations))
    return table.read().select(*HIGHWAY_STATIONS)


def build_station_master(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish a single station master for both networks, enriched with the purchased police coordinates."""
    feeds = Feeds(spark, data_dir)
    lake = Lake(spark, out_dir)
    coordinates = collate.coordinates(lake, feeds.coordinates)
    master = (
        feeds.master
        if coordinates is feeds.coordinates
        else apply_purchased_positions(feeds.master, latest_positions(coordinates))
    )
    return publish.publish_master(
        lake, with_all_months_partition(master), coordinates
    ).select(*MASTER)


def unify_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish all counts as one table partitioned by month and source, then read it back and summarise it."""
    lake = Lake(spark, out_dir)
    lake.counts.replace(with_month(Feeds(spark, data_dir).counts))
    group_keys = (
        "year_month",
        "source",
        "direction",
        "vehicle_class",
        "quality",
        "interval",
    )
    return summarise_counts(lake.counts.read(), *group_keys).drop("n_not_ok")


def unify_hourly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish hourly cross-section totals per station for both networks, graded by completeness."""
    lake = Lake(spark, out_dir)
    publish.publish_hourly(lake, with_month(Feeds(spark, data_dir).hourly, "ts_hour"))
    return lake.hourly.read().select(*HOURLY)


def unified_5m(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the latest cross-section total per station and five-minute slot for both networks."""
    feeds = Feeds(spark, data_dir)
    lake = Lake(spark, out_dir)
    highway_totals = slots.compute_highway_five_minute_totals(
        highway_rows(feeds.table("mlit_5m_raw"))
    )
    with writing(spark, task_count(feeds.police_rows)):
        lake.five_minute.replace(
            with_month(
                slots.compute_police_five_minute_totals(feeds.police_rows).unionByName(
                    highway_totals
                )
            )
        )
    return lake.five_minute.read().select(*FIVE_MINUTE)


def query_published_views(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sql: str = VOLUME_BY_PREFECTURE_SQL,
) -> DataFrame:
    """Publish counts, hourly totals and stations, then run ``sql`` against the written files only."""
    feeds = Feeds(spark, data_dir)
    lake = Lake(spark, out_dir)
    run_concurrently(
        spark,
        partial(lake.counts.replace, with_month(feeds.counts)),
        partial(lake.hourly.replace, with_month(feeds.hourly, "ts_hour")),
        partial(lake.all_stations.replace, with_all_months_partition(feeds.master)),
    )
    return publish.run_sql(lake, sql)
