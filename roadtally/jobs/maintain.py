"""Incrementally update stored tables with late-arriving, redelivered or corrected data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.functions.columns import named
from roadtally.functions.times import day_code
from roadtally.jobs.publish import store_master
from roadtally.lake import Lake
from roadtally.operators.coordinates import (
    latest_positions,
    apply_purchased_positions,
    find_unmatched_coordinates,
)
from roadtally.operators.counts import highway_counts, police_counts, with_month
from roadtally.operators.highway import (
    ARCHIVE_KEY,
    get_latest_counts,
    get_counts_to_upsert,
)
from roadtally.operators.slots import get_latest_slots
from roadtally.runtime import (
    broadcast_if_small,
    materialize,
    run_concurrently,
    new_scratch_path,
    scratch_scope,
    task_count,
    writing,
)
from roadtally.schemas import COUNTS
from roadtally.sinks.tables import Table, partition_predicate
from roadtally.sinks.versioned import VersionedTable
from roadtally.storage import Partition


def regional_counts(lake: Lake) -> Table:
    """Return the counts table partitioned down to region, the granularity at which the police reissue data."""
    schema = {**COUNTS, "delivered_at": "timestamp_ntz"}
    return lake.table(
        "current/counts_by_region", schema, ("year_month", "source", "region_key")
    )


def store_highway_counts(lake: Lake, rows: DataFrame) -> None:
    """Write highway rows to ``regional_counts``. The feed is national, so ``region_key`` is empty."""
    counts = with_month(highway_counts(rows, "fetched_at"))
    regional_counts(lake).replace(
        counts.select("*", *named(delivered_at="fetched_at", region_key="''"))
    )


def _to_regional_police_counts(rows: DataFrame) -> DataFrame:
    counts = with_month(police_counts(rows, "region_key", "published_at"))
    return counts.withColumnRenamed("published_at", "delivered_at")


def store_police_counts(lake: Lake, rows: DataFrame) -> None:
    """Write police rows to ``regional_counts``, overwriting their region-month partitions."""
    regional_counts(lake).replace(_to_regional_police_counts(rows))


def reload_reissued(lake: Lake, rows: DataFrame) -> list[Partition]:
    """Overwrite each police region-month in ``regional_counts`` for which ``rows`` has a newer publication.

    ``rows`` must contain the complete data for those region-months. Returns the partitions written; all other
    partitions are unchanged.
    """
    table = regional_counts(lake)
    counts = _to_regional_police_counts(rows)

    def get_latest_delivery_times(df: DataFrame, alias: str) -> DataFrame:
        return (
            df.filter("source = 'police'")
            .groupBy(*table.partition_by)
            .agg(F.max("delivered_at").alias(alias))
        )

    delivery_times = get_latest_delivery_times(counts, "offered").join(
        get_latest_delivery_times(table.read(), "stored"),
        list(table.partition_by),
        "left",
    )
    stale_partitions = delivery_times.filter(
        "stored IS NULL OR offered > stored"
    ).select(*table.partition_by)
    partitions = sorted(tuple(partition) for partition in stale_partitions.collect())
    if partitions:
        table.replace(
            counts.filter(partition_predicate(table.partition_by, partitions))
        )
    return partitions


def slot_table(lake: Lake) -> VersionedTable:
    """Return the table of current values per police station and timestamp. Merges rewrite only affected days."""
    schema = {
        **{name: COUNTS[name] for name in ("station_uid", "ts", "volume", "quality")},
        **dict.fromkeys(("published_at", "first_published_at"), "timestamp_ntz"),
    }
    return lake.current("police_slots", schema, ["ymd"])


def merge_publication(lake: Lake, rows: DataFrame) -> None:
    """Upsert police rows into ``slot_table``. The merge is atomic and idempotent."""

    def deduplicate_slots(candidates: DataFrame) -> DataFrame:
        return get_latest_slots(candidates).withColumn("ymd", day_code("ts"))

    with writing(lake.spark, task_count(rows)):
        slot_table(lake).merge(
            deduplicate_slots(rows), ("station_uid", "ts"), deduplicate_slots
        )


def merge_publications(lake: Lake, rows: DataFrame) -> None:
    """Merge police rows with one commit per publication, oldest first.

    The input is read once and staged in a table partitioned by publication, so each merge reads one partition.
    """
    slots = rows.selectExpr(
        "station_uid",
        "ts",
        "volume",
        "published_at",
        "string(published_at) AS publication",
    )
    with scratch_scope(lake.spark):
        staging_table = Table(
            lake.spark,
            new_scratch_path(lake.spark, "publications"),
            dict(slots.dtypes),
            ["publication"],
        )
        staging_table.replace(slots)
        for publication in sorted(staging_table.partitions()):
            merge_publication(lake, staging_table.read_partition(publication))


def highway_archive(lake: Lake) -> VersionedTable:
    """Return the long-term archive of highway counts, which the API retains for only a few months."""
    schema = {
        **{name: COUNTS[name] for name in (*ARCHIVE_KEY, "volume", "quality")},
        "fetched_at": "timestamp_ntz",
    }
    return lake.current("highway_archive", schema, ["year_month", "source"])


def seed_highway_archive(lake: Lake, counts: DataFrame) -> None:
    """Backfill missing month/source partitions of ``highway_archive``. ``counts`` must include ``fetched_at``."""
    archive = highway_archive(lake)
    backfill_counts = with_month(counts).filter(
        ~partition_predicate(archive.partition_by, archive.partitions())
    )
    archive.replace(with_month(get_latest_counts(backfill_counts)))


def upsert_highway_archive(lake: Lake, counts: DataFrame) -> DataFrame:
    """Upsert newly fetched ``counts`` into ``highway_archive`` and return the archive with each row's ``action``."""
    archive = highway_archive(lake)
    merge_keys = list(ARCHIVE_KEY)
    incoming = materialize(with_month(get_latest_counts(counts)))
    incoming_keys = broadcast_if_small(incoming.select(merge_keys))
    existing_matches = archive.read(archive.partitions_of(incoming)).join(
        incoming_keys, merge_keys, "left_semi"
    )
    upserts = materialize(get_counts_to_upsert(existing_matches, incoming))
    archive.merge(
        upserts,
        merge_keys,
        lambda candidates: with_month(get_latest_counts(candidates)),
    )
    actions = broadcast_if_small(upserts.select(*merge_keys, "action"))
    stored = archive.read().drop("year_month")
    return stored.join(actions, merge_keys, "left").select(
        *stored.columns, *named(action="coalesce(action, 'kept')")
    )


def apply_delivery(
    lake: Lake, delivery: DataFrame, month: str | None = None
) -> DataFrame:
    """Update the stored station master with delivered coordinates and return it with each row's ``action``."""
    master = lake.read_master(month)
    updated_master = materialize(
        apply_purchased_positions(master, latest_positions(delivery))
    )
    run_concurrently(
        lake.spark,
        lambda: lake.all_stations.replace(store_master(lake, updated_master)),
        partial(
            lake.store_whole,
            "quarantine/orphan_coordinates",
            find_unmatched_coordinates(delivery, master),
        ),
    )
    return updated_master
