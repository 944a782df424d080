"""Merge and deduplicate parsed data from raw tables and downloads for an observation month.

Downloads can overlap: an archive may be fetched twice, neighbouring regions request the same stations where their
bounding boxes meet, and a download may duplicate rows in a raw table. Parsing keeps all records and deduplication
happens here, so the result does not depend on the order in which regions were loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from roadtally import storage
from roadtally.jobs.load import load_coordinates
from roadtally.lake import DownloadedFeed, Lake, ParsedFeed
from roadtally.operators.counts import union_present
from roadtally.operators.ranking import first_per_key
from roadtally.operators.stations import highway_variant_order, police_variant_order
from roadtally.runtime import broadcast_if_small, materialize
from roadtally.schemas import COUNTS
from roadtally.sources import archives, responses

_READING_KEYS = ["source", "station_uid", "ts"]


def has_month(lake: Lake, month: str | None) -> bool:
    """Return whether parsed data exists for ``month``, or for any month if ``None``."""
    return any(
        feed.months(month)
        for feed in (lake.police, lake.highway, lake.archives, lake.responses)
    )


def regions(lake: Lake, month: str | None) -> list[str]:
    """Return the regions with parsed police counts for ``month``, or for any month if ``None``."""
    return sorted(
        {
            region
            for region, *_ in (
                *lake.police.finished(month),
                *lake.archives.partitions(month),
            )
        }
    )


def _merge_downloaded_counts(
    raw: ParsedFeed,
    downloads: DownloadedFeed,
    downloaded_df: DataFrame | None,
    month: str | None,
    *extra_cols: str,
) -> DataFrame:
    """Merge raw and downloaded counts. Downloaded rows take precedence for the same source, station and time."""
    counts_df = raw.read(raw.counts, month)
    if raw.months(month) & downloads.months(month):
        counts_df = counts_df.join(downloaded_df, _READING_KEYS, "left_anti")
    return union_present((counts_df, downloaded_df), "counts").select(
        *COUNTS, "year_month", *extra_cols
    )


def police_counts(lake: Lake, month: str | None) -> DataFrame:
    """Return police counts with ``year_month`` and ``published_at``, deduplicating identical archives."""
    downloaded_df = None
    if lake.archives.months(month):
        dupes_df = archives.copies(lake.archive_statuses.read()).drop("same_as")
        dupes_df = broadcast_if_small(
            materialize(dupes_df.withColumnRenamed("year_month", "named_month"))
        )
        downloaded_df = lake.archives.read(lake.archives.counts, month).join(
            dupes_df, dupes_df.columns, "left_anti"
        )
    return _merge_downloaded_counts(
        lake.police, lake.archives, downloaded_df, month, "published_at"
    )


def highway_counts(lake: Lake, month: str | None) -> DataFrame:
    """Return highway counts with ``year_month``, keeping the latest downloaded record for each reading."""
    downloaded_df = None
    if lake.responses.months(month):
        rank = F.rank().over(
            Window.partitionBy(_READING_KEYS).orderBy(responses.newest_first())
        )
        downloaded_df = (
            lake.responses.read(lake.responses.counts, month)
            .withColumn("age", rank)
            .filter("age = 1")
        )
    return _merge_downloaded_counts(lake.highway, lake.responses, downloaded_df, month)


def station_lists(lake: Lake, month: str | None) -> list[DataFrame]:
    """Return the police and highway stations, keeping the preferred record per station and ``year_month``."""
    networks = (
        (lake.police, lake.archives, police_variant_order()),
        (lake.highway, lake.responses, highway_variant_order()),
    )
    return [
        first_per_key(
            union_present(
                (feed.read(feed.stations, month) for feed in feeds), "stations"
            ),
            ["year_month", "station_uid"],
            sort_order,
        )
        for *feeds, sort_order in networks
    ]


def coordinates(lake: Lake, existing_df: DataFrame | None) -> DataFrame | None:
    """Union ``existing_df`` with the rows from landed coordinate files, which are flagged as ``newer``."""
    if not storage.exists(lake.coordinate_files):
        return existing_df
    return union_present(
        (existing_df, load_coordinates(lake).withColumn("newer", lit(True))),
        "coordinates",
    )
