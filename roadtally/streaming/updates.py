"""Stream raw rows into lake tables. Each function starts its streaming query and returns it.

Police rows can arrive weeks late and must still be counted, so no watermark could safely evict their state.
The target table holds the state instead: each batch is aggregated separately and merged into only the affected
daily partitions. A table commits the batch ID atomically with the rows, so replay after a restart is idempotent.

``interval`` is the trigger interval, such as ``"5 minutes"``. Without one, a query processes all available
data and terminates; the next run resumes from the checkpoint.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, to_date
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roadtally.functions.columns import named
from roadtally.functions.quality import completeness, police_quality
from roadtally.functions.times import day_code, hour_start
from roadtally.lake import Lake
from roadtally.operators import validation
from roadtally.operators.counts import (
    highway_counts,
    highway_rows,
    police_counts,
    police_rows,
    union_highway_feeds,
    union_present,
    with_month,
    with_section_total,
)
from roadtally.operators.highway import FAULT_KINDS, faulty_times, merge_fault_episodes
from roadtally.operators.hourly import (
    merge_partial_aggregates,
    counts_to_partial_aggregates,
    wide_rows_to_partial_aggregates,
)
from roadtally.operators.pairs import paired_hours, paired_stations
from roadtally.operators.ranking import first_per_key
from roadtally.runtime import (
    broadcast_if_small,
    materialize,
    scratch_scope,
    snapshot,
    split_by_bloom_filter,
    task_count,
)
from roadtally.sinks.versioned import VersionedTable
from roadtally.sources import responses
from roadtally.streaming import tables

# A station is silent if it lags the latest reading overall by this long, and stuck after this long without traffic.
SILENT_AFTER = "INTERVAL 60 MINUTES"
STUCK_AFTER = "INTERVAL 6 HOURS"

_STATION_HOUR = ("station_uid", "ts_hour")

# A 512 KiB Bloom filter, sized for about half a million station-days or station-hours.
_PERIOD_FILTER_WORDS = 1 << 16


def _start_query(
    writer: DataStreamWriter, table_path: str, interval: str | None
) -> StreamingQuery:
    # Store the checkpoint inside the table directory, so batch IDs and rows are retained or deleted together.
    writer = writer.option("checkpointLocation", f"{table_path}/_checkpoint")
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()


def _start_foreach_batch(
    table: VersionedTable,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` for each batch not yet committed to ``table``; it must write to ``table`` last."""

    def process_if_uncommitted(batch: DataFrame, batch_id: int) -> None:
        if not table.has_batch(batch_id):
            process_batch(batch, batch_id)

    return _start_query(
        stream.writeStream.foreachBatch(process_if_uncommitted), table.path, interval
    )


def _with_day_partition(df: DataFrame, ts_column: str) -> DataFrame:
    return df.withColumn("ymd", day_code(ts_column))


def _aggregate_hourly_totals(shares: DataFrame) -> DataFrame:
    return _with_day_partition(merge_partial_aggregates(shares), "ts_hour")


def roll_up_hours(
    lake: Lake, police: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Merge incoming police rows into the stored hourly totals."""
    table = tables.police_hours(lake)

    def process_batch(shares: DataFrame, batch_id: int) -> None:
        table.merge(
            _aggregate_hourly_totals(shares),
            _STATION_HOUR,
            _aggregate_hourly_totals,
            batch_id,
        )

    return _start_foreach_batch(
        table,
        counts_to_partial_aggregates(police_counts(police_rows(police))),
        process_batch,
        interval,
    )


def dedupe_readings(
    lake: Lake, police: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append new police readings, deduplicating on station, time and volume.

    Each batch is shuffled once, together with the stored readings of only the station-hours it may overlap.
    """
    table = tables.police_readings(lake)
    dedupe_keys = ("station_uid", "ts", "volume")

    def process_batch(counts: DataFrame, batch_id: int) -> None:
        with scratch_scope(lake.spark):
            incoming = snapshot(
                counts.select(*dedupe_keys, lit(False).alias("is_stored"))
            )
            candidates = incoming
            if table.partitions():
                stored = table.read(
                    table.partitions_of(
                        _with_day_partition(incoming.select("ts").distinct(), "ts")
                    )
                )
                # A large batch saturates the hourly Bloom filter but not the daily one, so apply both.
                for period in (to_date("ts"), hour_start("ts")):
                    stored, _ = split_by_bloom_filter(
                        stored, incoming, ["station_uid", period], _PERIOD_FILTER_WORDS
                    )
                candidates = incoming.union(
                    snapshot(stored.select(*dedupe_keys, lit(True).alias("is_stored")))
                )
            new_readings = (
                candidates.withColumn("ts_hour", hour_start("ts"))
                .repartition(task_count(candidates), "station_uid", "ts_hour")
                .groupBy("ts_hour", *dedupe_keys)
                .agg(*named(is_stored="bool_or(is_stored)"))
                .filter("NOT is_stored")
            )
            table.append(
                _with_day_partition(new_readings, "ts").withColumn(
                    "quality", police_quality()
                ),
                batch_id,
            )

    return _start_foreach_batch(
        table, police_counts(police_rows(police)), process_batch, interval
    )


def land_counts(
    lake: Lake,
    police: DataFrame,
    highway: Mapping[str, DataFrame],
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Append the counts from all feeds to one table, and their invalid rows to a quarantine table.

    Both writes are append-only, so Spark's file sink already tracks committed batches in its own log.
    """
    counts = police_counts(police_rows(police)).unionByName(
        highway_counts(highway_rows(union_highway_feeds(highway)))
    )
    feeds = {
        "police_raw": police,
        **{f"{kind}_raw": raw for kind, raw in highway.items()},
    }
    invalid_dfs = [
        validation.filter_invalid_rows(raw, validation.RULES_BY_TABLE[name]).withColumn(
            "feed", lit(name)
        )
        for name, raw in feeds.items()
    ]

    def start_append_query(
        df: DataFrame, path: str, *partition_by: str
    ) -> StreamingQuery:
        writer = (
            df.writeStream.format("parquet")
            .partitionBy(*partition_by)
            .options(path=path, compression="zstd")
        )
        return _start_query(writer, path, interval)

    table = tables.landed_counts(lake)
    return [
        start_append_query(with_month(counts), table.path, *table.partition_by),
        start_append_query(
            union_present(invalid_dfs, "raw feed"),
            f"{lake.root}/quarantine/streamed_rows",
            "feed",
        ),
    ]


def upsert_latest_responses(
    lake: Lake, payloads: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert hourly totals, keeping the latest API record per source, station and time."""
    table = tables.highway_hours(lake)
    quarantine_table = tables.empty_responses(lake)
    merge_keys = ("ts", "station_uid", "source")

    def get_latest_records(totals: DataFrame) -> DataFrame:
        return first_per_key(totals, merge_keys, responses.newest_first())

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        totals = with_section_total(responses.parse_payloads(batch)).withColumns(
            {
                "volume_1h": col("volume"),
                "quality": completeness("n_obs", "size(cells_found)"),
            }
        )
        totals = materialize(_with_day_partition(totals, "ts").select(*table.schema))
        if not quarantine_table.has_batch(batch_id):
            quarantine_table.append(
                batch.join(
                    totals.select("response_id").distinct(), "response_id", "left_anti"
                ),
                batch_id,
            )
        table.merge(
            get_latest_records(totals), merge_keys, get_latest_records, batch_id
        )

    return _start_foreach_batch(table, payloads, process_batch, interval)


def track_station_status(
    lake: Lake, police: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Track each police station's latest reading and status: ``live``, ``silent`` or stuck at ``zero``.

    State is bounded at one row per station, so it is kept in Spark's state store.
    """
    table = tables.station_status(lake)
    latest_readings = (
        police_rows(police)
        .filter("volume IS NOT NULL")
        .groupBy("station_uid")
        .agg(
            *named(
                last="max(struct(ts, published_at, volume))",
                last_traffic_ts="max(if(volume > 0, ts, NULL))",
            )
        )
        .select(
            "station_uid",
            *named(last_ts="last.ts", last_volume="last.volume"),
            "last_traffic_ts",
        )
    )
    status_sql = f"""CASE
        WHEN last_ts < newest - {SILENT_AFTER} THEN 'silent'
        WHEN last_traffic_ts IS NULL OR last_traffic_ts <= last_ts - {STUCK_AFTER} THEN 'zero'
        ELSE 'live'
    END"""

    # Replayed batches are reprocessed: the update is idempotent, and the state store needs the batch to be consumed.
    def process_batch(changed: DataFrame, batch_id: int) -> None:
        stored = table.read().drop("status")
        # Each task adds driver overhead, so base the task count on table size, not the number of state partitions.
        n_tasks = task_count(stored)
        combined = stored.withColumn("age", lit(1)).unionByName(
            changed.coalesce(n_tasks).withColumn("age", lit(0))
        )
        stations = materialize(
            first_per_key(
                combined.repartition(n_tasks, "station_uid"), ["station_uid"], ["age"]
            )
        )
        with_max_ts = stations.withColumn(
            "newest", stations.agg(F.max("last_ts")).scalar()
        )
        table.replace(with_max_ts.withColumn("status", expr(status_sql)), batch_id)

    return _start_query(
        latest_readings.writeStream.outputMode("update").foreachBatch(process_batch),
        table.path,
        interval,
    )


def track_fault_episodes(
    lake: Lake, tracan: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Extend and merge the stored fixed-counter fault episodes as flagged hours arrive."""
    episodes_table = tables.fault_episodes(lake)
    seen_times_table = tables.faulty_times(lake)
    sensor_keys = ["station_uid", "direction"]
    join_keys = [*sensor_keys, "ts"]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        faults = materialize(_with_day_partition(faulty_times(batch), "ts"))
        # A previously seen timestamp may carry new flags, but does not increase its episode's hour count.
        batch_partitions = seen_times_table.partitions_of(faults)
        seen_times = seen_times_table.read(batch_partitions).select(
            *join_keys, lit(0).cast("bigint").alias("n_hours")
        )
        faults = faults.join(seen_times, join_keys, "left").fillna(1, ["n_hours"])
        if batch_partitions and not episodes_table.has_batch(batch_id):
            new_episodes = faults.select(
                *sensor_keys,
                *named(first_ts="ts", last_ts="ts"),
                "n_hours",
                *FAULT_KINDS,
            )
            # Only episodes ending in the last stored partition before the batch's first day, or later, can change.
            stored_partitions = episodes_table.partitions()
            affected_partitions = stored_partitions[
                max(0, bisect_left(stored_partitions, min(batch_partitions)) - 1) :
            ]
            merged_episodes = merge_fault_episodes(
                episodes_table.read(affected_partitions)
                .drop("ymd")
                .unionByName(new_episodes)
            )
            episodes_table.replace(
                _with_day_partition(merged_episodes, "last_ts"),
                batch_id,
                clearing=affected_partitions,
            )
        seen_times_table.append(faults.filter("n_hours = 1"), batch_id)

    return _start_foreach_batch(
        seen_times_table,
        highway_rows(union_highway_feeds({"tracan": tracan})),
        process_batch,
        interval,
    )


def align_pair_hours(
    lake: Lake,
    pairs: DataFrame,
    police: DataFrame,
    highway: Mapping[str, DataFrame],
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the hours that are complete for both stations of the static ``pairs``, regardless of arrival order."""
    totals_table = tables.paired_station_hours(lake)
    aligned_table = tables.pair_hours(lake)
    pairs = materialize(pairs)
    paired_station_ids = broadcast_if_small(paired_stations(pairs))
    partial_aggregates = counts_to_partial_aggregates(
        police_counts(police_rows(police))
    ).unionByName(
        wide_rows_to_partial_aggregates(highway_rows(union_highway_feeds(highway)))
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if not totals_table.has_batch(batch_id):
            batch_totals = _aggregate_hourly_totals(
                batch.join(paired_station_ids, "station_uid", "left_semi")
            )
            totals_table.merge(
                batch_totals, _STATION_HOUR, _aggregate_hourly_totals, batch_id
            )
        # A late row can invalidate a complete hour, so recompute the changed partitions instead of appending.
        changed_partitions = totals_table.last_changed()
        aligned_table.replace(
            _with_day_partition(
                paired_hours(pairs, totals_table.read(changed_partitions)), "ts_hour"
            ),
            batch_id,
            clearing=changed_partitions,
        )

    return _start_foreach_batch(
        aligned_table, partial_aggregates, process_batch, interval
    )
