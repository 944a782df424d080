"""Run each streaming job on the data currently in ``data_dir`` and return the table it maintains.

Rerunning a query with the same ``out_dir`` processes only the files added since the last run. A backlog is
processed in a bounded number of micro-batches, each committed separately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadtally.feeds import Feeds
from roadtally.functions.columns import named
from roadtally.lake import Lake
from roadtally.operators.counts import summarise_counts
from roadtally.schemas import HIGHWAY_KINDS
from roadtally.sources.tables import read_stream
from roadtally.streaming import tables, updates


def _await_queries(*queries: StreamingQuery) -> None:
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def _read_highway_streams(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {kind: read_stream(spark, data_dir, f"{kind}_raw") for kind in HIGHWAY_KINDS}


def stream_hourly_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain hourly police totals and their completeness, including arbitrarily late rows."""
    lake = Lake(spark, out_dir)
    _await_queries(
        updates.roll_up_hours(lake, read_stream(spark, data_dir, "police_raw"))
    )
    return (
        tables.police_hours(lake)
        .read()
        .select("station_uid", "ts_hour", "volume_1h", "n_obs", "quality")
    )


def stream_dedupe_slots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate police readings, dropping redeliveries but keeping corrections."""
    lake = Lake(spark, out_dir)
    _await_queries(
        updates.dedupe_readings(lake, read_stream(spark, data_dir, "police_raw"))
    )
    return tables.police_readings(lake).read().drop("ymd")


def stream_land_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land the three raw feeds in one count table exactly once, and summarise it per source and day."""
    lake = Lake(spark, out_dir)
    _await_queries(
        *updates.land_counts(
            lake,
            read_stream(spark, data_dir, "police_raw"),
            _read_highway_streams(spark, data_dir),
        )
    )
    daily_summary = summarise_counts(
        tables.landed_counts(lake).read(),
        "source",
        *named(obs_date="date(ts)"),
        "year_month",
    )
    return daily_summary.drop("first_ts", "last_ts")


def stream_api_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert hourly highway totals from incoming API responses, keeping the latest record per key."""
    lake = Lake(spark, out_dir)
    _await_queries(
        updates.upsert_latest_responses(
            lake, read_stream(spark, data_dir, "api_payloads")
        )
    )
    return tables.highway_hours(lake).read().drop("line_no", "fetched_at", "ymd")


def stream_station_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each police station's latest reading, flagging stations that stop reporting or report only zeros."""
    lake = Lake(spark, out_dir)
    _await_queries(
        updates.track_station_status(lake, read_stream(spark, data_dir, "police_raw"))
    )
    return tables.station_status(lake).read()


def stream_fault_episodes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group the flagged hours of fixed counters into fault episodes, which late rows can extend or merge."""
    lake = Lake(spark, out_dir)
    _await_queries(
        updates.track_fault_episodes(lake, read_stream(spark, data_dir, "tracan_raw"))
    )
    return tables.fault_episodes(lake).read().drop("ymd")
