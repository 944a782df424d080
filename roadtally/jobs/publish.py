"""Publish the integrated tables: the station master, counts and hourly totals."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from roadtally.functions.columns import named
from roadtally.lake import ALL_MONTHS_PARTITION, Lake
from roadtally.operators.coordinates import find_unmatched_coordinates
from roadtally.operators.hourly import summarise_by_source
from roadtally.operators.ranking import first_per_key
from roadtally.operators.stations import build_station_inventory
from roadtally.runtime import run_concurrently


def store_master(lake: Lake, master: DataFrame) -> DataFrame:
    """Atomically overwrite the station master for the months in ``master`` and return the stored rows."""
    lake.master.replace(master)
    return lake.master.read(lake.master.last_changed())


def publish_master(
    lake: Lake, master: DataFrame, coordinates: DataFrame | None
) -> DataFrame:
    """Store the station master, write an unversioned copy per month and report coordinate match metrics."""
    stored_master = store_master(lake, master)
    metrics = build_station_inventory(stored_master, "year_month").withColumn(
        "located_pct", expr("100D * n_located / n_stations")
    )
    steps = [
        partial(lake.all_stations.replace, stored_master),
        partial(lake.report, "stations", metrics),
    ]
    if coordinates is not None:
        unmatched_summary = find_unmatched_coordinates(coordinates, stored_master).agg(
            *named(n_orphan_rows="count(*)")
        )
        steps.append(partial(lake.report, "orphan_coordinates", unmatched_summary))
    run_concurrently(lake.spark, *steps)
    return stored_master


def publish_hourly(lake: Lake, hourly: DataFrame, month: str | None = None) -> None:
    """Overwrite the month/source partitions in ``hourly`` and report station-hours for ``month`` (default: all)."""
    lake.hourly.replace(hourly)
    lake.report(
        "counts_unified_1h",
        summarise_by_source(lake.hourly.read_month(month), ["year_month"]),
    )


def register_views(lake: Lake) -> None:
    """Register the published tables as the temporary views ``counts``, ``counts_unified_1h`` and ``stations``.

    Filters on ``source`` and ``year_month`` enable partition pruning. ``stations`` is deduplicated to one row per
    station, preferring the all-months master and falling back to the station's latest month.
    """
    priority_order = [
        (col("year_month") == ALL_MONTHS_PARTITION).desc(),
        desc("year_month"),
    ]
    stations = first_per_key(
        lake.all_stations.read(), ["station_uid"], priority_order
    ).drop("year_month")
    lake.counts.read().createOrReplaceTempView("counts")
    lake.hourly.read().createOrReplaceTempView("counts_unified_1h")
    stations.createOrReplaceTempView("stations")


def run_sql(lake: Lake, sql: str) -> DataFrame:
    """Run a SQL query against the views created by ``register_views``."""
    register_views(lake)
    return lake.spark.sql(sql)
