"""Export GIS layers, map viewer files and verification reports. Inputs have a ``year_month`` column."""

from __future__ import annotations

import gzip
import json
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, count_if, expr, get, lit, struct, to_json

from roadtally import storage
from roadtally.errors import LicenceConflict
from roadtally.functions.columns import named
from roadtally.functions.geo import is_located
from roadtally.functions.stations import has_open_licence, point_feature
from roadtally.functions.times import day_code, step_code
from roadtally.lake import Lake
from roadtally.operators import viewer
from roadtally.operators.counts import union_present, with_month
from roadtally.operators.report import SOURCE_METRICS, VerificationReport
from roadtally.operators.stations import located
from roadtally.operators.tiles import ZOOMS, assign_points_to_tiles
from roadtally.runtime import (
    snapshot_with_scaled_partitions,
    run_concurrently,
    snapshot,
)
from roadtally.sinks.documents import (
    json_entry,
    json_value,
    write_feature_collections,
    write_json_objects,
)
from roadtally.sinks.files import write_files
from roadtally.sinks.geoparquet import write_geoparquet
from roadtally.sinks.vector_tiles import write_tile_archives

GIS_PROPERTIES = (
    "station_uid",
    "source",
    "name",
    "pref_code",
    "direction_hint",
    "road_class",
    "observer_type",
    "location_source",
)

# Legacy station files that mixed open and purchased coordinates without being labelled as such.
MIXED_LICENCE_FILES = (
    "stations.geojson",
    "stations.parquet",
    "stations_restricted.parquet",
)

HOURLY_FRAMES = "traffic_1h.json.gz"

NO_PAIRS_NOTICE = "No police station is located; load the purchased coordinates to compare the networks."

JAPAN_TIME = timezone(timedelta(hours=9))


def check_no_mixed_licence_files(lake: Lake, months: Sequence[str]) -> None:
    """Raise ``LicenceConflict`` if any of ``months`` has a legacy file that could be mistaken for the open export.

    Jobs never delete files they did not create, so someone who knows the file's origin must remove it manually.
    """
    paths = (
        f"{lake.months}/year_month={month}/{name}"
        for month in months
        for name in MIXED_LICENCE_FILES
    )
    if conflicts := list(filter(storage.exists, paths)):
        raise LicenceConflict(
            f"remove these mixed-licence station files before publishing: {', '.join(conflicts)}"
        )


def export_open_stations(lake: Lake, master: DataFrame, months: Sequence[str]) -> None:
    """Write stations with redistributable coordinates for ``months`` as Parquet and GeoJSON."""
    check_no_mixed_licence_files(lake, months)
    stations_df = master.filter(has_open_licence())
    path = lake.month_file("stations_open.geojson")
    run_concurrently(
        lake.spark,
        partial(lake.open_stations.replace, stations_df),
        partial(
            write_feature_collections,
            located(stations_df),
            months,
            path,
            point_feature(GIS_PROPERTIES),
        ),
    )


def export_restricted_geojson(
    lake: Lake, master: DataFrame, months: Sequence[str]
) -> None:
    """Write all located stations for ``months`` as GeoJSON for internal use, and report how many are restricted."""
    path = lake.month_file("stations_all_restricted.geojson")
    metrics_df = master.groupBy("year_month").agg(
        count_if(is_located()).alias("n_located"),
        count_if(is_located() & ~has_open_licence()).alias("n_restricted"),
    )
    run_concurrently(
        lake.spark,
        partial(
            write_feature_collections,
            located(master),
            months,
            path,
            point_feature(GIS_PROPERTIES),
        ),
        partial(lake.report, "restricted_stations", metrics_df),
    )


def geoparquet_folder(lake: Lake, month: str) -> str:
    """Return the GeoParquet output directory for ``month``."""
    return f"{lake.months}/year_month={month}/dataset=stations_all_restricted_geo"


def export_geoparquet(lake: Lake, master: DataFrame, month: str) -> None:
    """Write all located stations for ``month`` as GeoParquet."""
    stations_df = located(master).filter(col("year_month") == month).drop("year_month")
    write_geoparquet(stations_df, geoparquet_folder(lake, month))


def export_vector_tiles(
    lake: Lake, master: DataFrame, month: str, attribution: Sequence[str]
) -> DataFrame:
    """Write the stations for ``month`` to open and restricted tile archives, and return the tiles."""
    points_df = assign_points_to_tiles(master.filter(col("year_month") == month), ZOOMS)
    return write_tile_archives(
        points_df, f"{lake.months}/year_month={month}", ZOOMS, attribution
    )


def export_station_layer(lake: Lake, master: DataFrame, months: Sequence[str]) -> None:
    """Write the lightweight GeoJSON station layer that the viewer loads on startup."""
    path = lake.viewer_file(lit("stations.geojson"))
    write_feature_collections(
        viewer.build_station_layer(located(master)), months, path, col("feature")
    )


def _export_frames(lake: Lake, df: DataFrame, name: Column) -> list[str]:
    prefix = concat(lit('"'), step_code("ts"), lit('":{'))
    entries = expr("btrim(to_json(map_from_entries(entries)), '{}')")
    return write_json_objects(
        with_month(viewer.build_frame_parts(df)),
        None,
        lake.viewer_file(name),
        prefix,
        entries,
    )


def export_hourly_frames(
    lake: Lake, hourly: DataFrame, months: Sequence[str] = ()
) -> DataFrame:
    """Write each month's complete hours as gzipped JSON, ``{step: {station: volume}}``, and return the values.

    The viewer always loads this file, so it is written for each of ``months`` even if there are no complete hours.
    """
    values_df = snapshot(viewer.get_hourly_values(hourly))
    written_paths = _export_frames(lake, values_df, lit(HOURLY_FRAMES))
    for path in {f"{lake.viewer}/{month}/{HOURLY_FRAMES}" for month in months} - set(
        written_paths
    ):
        storage.write_bytes(path, gzip.compress(b"{}"))
    return values_df


def export_five_minute_frames(lake: Lake, police_rows: DataFrame) -> DataFrame:
    """Write each day's five-minute police counts as gzipped JSON, ``{step: {station: volume}}``, and return them."""
    values_df = snapshot_with_scaled_partitions(
        viewer.get_five_minute_values(police_rows)
    )
    _export_frames(
        lake, values_df, concat(lit("traffic_5m/"), day_code("ts"), lit(".json.gz"))
    )
    return values_df


def export_viewer_index(
    lake: Lake, index_df: DataFrame, attribution: Sequence[str]
) -> None:
    """Write each row of the viewer's monthly index as ``meta.json``, including the data attribution."""
    by_source = named(
        stations_by_source="""map_filter(
            map('mlit', struct(mlit_stations AS stations), 'police', struct(police_stations AS stations)),
            (source, network) -> network.stations > 0)""",
        unified_stations_by_source="""map_filter(
            map('mlit_cctv', cctv_stations, 'mlit_tracan', tracan_stations, 'police', police_stations),
            (source, n) -> n > 0)""",
    )
    content = to_json(
        struct(
            "*",
            *by_source,
            lit(list(attribution)).cast("array<string>").alias("attribution"),
        )
    )
    files_df = index_df.select(
        *named(file_name="concat(target_month, '/meta.json')"), content.alias("content")
    )
    write_files(files_df, lake.viewer)


def export_report(
    lake: Lake, report: VerificationReport, region_keys: Sequence[str]
) -> None:
    """Write one nested JSON report per month. Lists are streamed to the file rather than collected in memory."""
    header_json = json.dumps(
        {
            "regions": list(region_keys),
            "created_at": datetime.now(JAPAN_TIME).isoformat(timespec="seconds"),
        },
        ensure_ascii=False,
    )
    section_prefixes = (
        f'{header_json[1:-1]},"year_month":',
        '"stations":{',
        '"sources":{',
        '"low_coverage_days":[',
        '"zero_stations":[',
        '"pair_correlation":[',
        f'"pair_correlation":{json.dumps(NO_PAIRS_NOTICE)}',
    )
    month, stations, sources, low_days, zero_stations, pairs, notice = range(
        len(section_prefixes)
    )

    def build_section(
        df: DataFrame,
        section_index: Column | int,
        item: Column | None,
        *sort_cols: Column,
    ) -> DataFrame:
        columns = (
            lit(section_index).alias("section"),
            lit(item).cast("string").alias("item"),
        )
        return df.select("year_month", *columns, *sort_cols)

    months = report.networks.groupBy("year_month").agg(
        *named(can_pair="any(source = 'police' AND n_located > 0)")
    )
    required_sections = expr(
        f"explode(array({sources}, {low_days}, {zero_stations}, if(can_pair, {pairs}, {notice})))"
    )
    pair_struct = struct(
        "police_uid", "mlit_uid", "dist_m", "corr", "n_hours", "healthy"
    )
    sections = (
        build_section(months, month, json_value("year_month")),
        build_section(months, required_sections, None),
        build_section(
            report.networks,
            stations,
            json_entry("source", struct("n_stations", "n_located")),
        ),
        build_section(
            report.sources, sources, json_entry("source", struct(*SOURCE_METRICS))
        ),
        build_section(
            report.low_days,
            low_days,
            json_value(struct("source", "obs_date", "n_records", "median_records")),
        ),
        build_section(
            report.zero_stations,
            zero_stations,
            json_value("station_uid"),
            col("station_uid"),
        ),
        build_section(report.pairs, pairs, json_value(pair_struct), col("dist_m")),
    )
    write_json_objects(
        union_present(sections, "report section"),
        ["year_month", "section", "dist_m", "station_uid", "item"],
        concat(lit(f"{lake.reports}/"), "year_month", lit("_verify.json")),
        get(lit(list(section_prefixes)), col("section")),
        col("item"),
    )
