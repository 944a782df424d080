"""Station exports for publication and GIS tools, separated by coordinate licence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.feeds import Feeds
from roadtally.functions.geo import is_located
from roadtally.functions.stations import has_open_licence, point_feature
from roadtally.jobs import export
from roadtally.jobs.publish import store_master
from roadtally.lake import ALL_MONTHS_PARTITION, Lake, with_all_months_partition
from roadtally.operators import stations
from roadtally.runtime import materialize
from roadtally.schemas import MASTER, POSITION
from roadtally.settings import Settings
from roadtally.sinks.geoparquet import read_geoparquet


def get_or_build_master(lake: Lake, data_dir: str) -> DataFrame:
    """Return the stored all-months station master, including applied coordinate updates. Build it only if missing."""
    if (ALL_MONTHS_PARTITION,) not in lake.master.partitions():
        store_master(
            lake, with_all_months_partition(Feeds(lake.spark, data_dir).master)
        )
    return lake.read_master(ALL_MONTHS_PARTITION)


def export_open_stations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the stations whose coordinates may be redistributed, as Parquet and GeoJSON.

    Only highway stations can have an open licence, so if no master is stored, one is built without the police feed.
    """
    feeds = Feeds(spark, data_dir, ignoring=["police_raw", "coord_rows"])
    lake = Lake(spark, out_dir)
    if (ALL_MONTHS_PARTITION,) in lake.master.partitions() or not feeds.highway_feeds:
        master = get_or_build_master(lake, data_dir)
    else:
        master = materialize(with_all_months_partition(feeds.master))
    export.export_open_stations(lake, master, [ALL_MONTHS_PARTITION])
    columns = (
        "station_uid",
        "source",
        "pref_code",
        "road_class",
        "observer_type",
        "lon",
        "lat",
        "location_source",
    )
    return lake.open_stations.read_month(ALL_MONTHS_PARTITION).select(
        *columns, is_located().alias("in_geojson")
    )


def export_restricted_geojson(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all located stations, including purchased coordinates, as GeoJSON for internal use."""
    lake = Lake(spark, out_dir)
    master = get_or_build_master(lake, data_dir)
    export.export_restricted_geojson(lake, master, [ALL_MONTHS_PARTITION])
    feature = point_feature(export.GIS_PROPERTIES).alias("feature")
    return stations.located(master).select(
        "station_uid", "lon", "lat", (~has_open_licence()).alias("restricted"), feature
    )


def export_geoparquet(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all located stations as GeoParquet, then read them back with hex-encoded geometry."""
    lake = Lake(spark, out_dir)
    export.export_geoparquet(
        lake, get_or_build_master(lake, data_dir), ALL_MONTHS_PARTITION
    )
    attributes = {
        name: data_type for name, data_type in MASTER.items() if name not in POSITION
    }
    layer = read_geoparquet(
        spark, export.geoparquet_folder(lake, ALL_MONTHS_PARTITION), attributes
    )
    return layer.select(*attributes, F.hex("geometry").alias("geometry_hex"))


def export_vector_tiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Export the stations as one vector tile archive per licence for nationwide maps; return the tile listing."""
    lake = Lake(spark, out_dir)
    return export.export_vector_tiles(
        lake,
        get_or_build_master(lake, data_dir),
        ALL_MONTHS_PARTITION,
        settings.attribution,
    )


def licence_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stations by network and coordinate source, showing which may be published."""
    return stations.summarise_by_licence(Feeds(spark, data_dir).places())
