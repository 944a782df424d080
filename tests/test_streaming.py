"""Tests that streaming results match batch results regardless of arrival order, batching, restarts and replays."""

import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from roadtally.schemas import INPUTS
from roadtally.sources.tables import read_stream
from roadtally.streaming import queries, tables, updates
from tests import plain
from tests.builders import arrow_table, highway_row, local_path, read_rows
from tests.compare import assert_matches_sql, assert_rows

STREAMED_TABLES = ("police_raw", "tracan_raw", "cctv_raw", "api_payloads")
N_INPUT_BATCHES = 2


def write_input_batch(source_dir, feed_dir, batch_index):
    """Write a random subset of each streamed table as a new file and copy the static tables."""
    feed_dir.mkdir(exist_ok=True)
    for name in INPUTS:
        source = Path(source_dir, f"{name}.parquet")
        target = feed_dir / f"{name}.parquet"
        if name in STREAMED_TABLES:
            table = pq.read_table(source)
            target.mkdir(exist_ok=True)
            row_indices = np.random.default_rng(1).permutation(len(table))[
                batch_index::N_INPUT_BATCHES
            ]
            pq.write_table(table.take(row_indices), target / f"{batch_index}.parquet")
        else:
            shutil.copyfile(source, target)


def remove_last_checkpoint_commits(lake):
    """Simulate each stream stopping after writing its last batch but before committing it to the checkpoint."""
    for commits_dir in local_path(lake.root).rglob("_checkpoint/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def run_incrementally(spark, query, source_dir, lake, feed_dir):
    for batch_index in range(N_INPUT_BATCHES):
        write_input_batch(source_dir, feed_dir, batch_index)
        query(spark, str(feed_dir), lake.root)
        remove_last_checkpoint_commits(lake)
    return query(spark, str(feed_dir), lake.root)


@pytest.mark.parametrize(
    "query",
    [
        queries.stream_hourly_rollup,
        queries.stream_dedupe_slots,
        queries.stream_land_counts,
        queries.stream_station_status,
        queries.stream_fault_episodes,
    ],
)
def test_incremental_runs_with_replays_match_batch_result(
    spark, tiny_dir, lake, tmp_path, query
):
    result_df = run_incrementally(spark, query, tiny_dir, lake, tmp_path / "feed")
    assert result_df.count() > 0
    assert_matches_sql(result_df, tiny_dir, f"FROM {query.__name__}")
    if query is queries.stream_land_counts:
        quarantine_counts_df = (
            spark.read.parquet(f"{lake.root}/quarantine/streamed_rows")
            .groupBy("feed", "verdict")
            .count()
        )
        expected_sql = "SELECT feed, verdict, n_rows AS count FROM validate_raw_feeds WHERE quarantined"
        assert_matches_sql(quarantine_counts_df, tiny_dir, expected_sql)


def test_api_archive_keeps_latest_record_per_key(spark, data_dir, lake, tmp_path):
    responses = sorted(
        read_rows(data_dir, "api_payloads"),
        key=lambda row: (row["fetched_at"], row["response_id"]),
    )
    records = {}
    for response in responses:
        for (
            response_id,
            line_no,
            _,
            _,
            uid,
            ts,
            volume,
            _,
            source,
        ) in plain.parse_response_counts(response):
            records.setdefault((source, uid, ts, response_id, line_no), []).append(
                volume
            )
    expected = {}
    for (*key, response_id, _), volumes in records.items():
        non_null = [volume for volume in volumes if volume is not None]
        quality = "ok" if non_null == volumes else "partial" if non_null else "missing"
        expected[tuple(key)] = (
            *key,
            sum(non_null) if non_null else None,
            len(non_null),
            quality,
            response_id,
        )

    archive_df = run_incrementally(
        spark, queries.stream_api_archive, data_dir, lake, tmp_path / "feed"
    )
    assert_rows(archive_df, expected.values())
    empty_response_ids = {response["response_id"] for response in responses} - {
        key[3] for key in records
    }
    assert empty_response_ids
    assert_rows(
        tables.empty_responses(lake).read().select("response_id"),
        [(empty_id,) for empty_id in empty_response_ids],
    )


def test_backlog_batches_rewrite_only_affected_episode_partitions(
    spark, lake, tmp_path
):
    feed_dir = tmp_path / "tracan_raw.parquet"
    feed_dir.mkdir()
    episodes_table = tables.fault_episodes(lake)

    def process_backlog(*timestamps):
        for ts in timestamps:
            pq.write_table(
                arrow_table("tracan_raw", [highway_row(ts, up_loop="1")]),
                feed_dir / f"{ts}.parquet",
            )
        stream_df = read_stream(spark, str(tmp_path), "tracan_raw", files_per_batch=1)
        updates.track_fault_episodes(lake, stream_df).awaitTermination()

    process_backlog("202601010500", "202601042300")
    assert episodes_table.has_batch(1)
    unaffected_files = episodes_table.read([("20260101",)]).inputFiles()
    process_backlog("202601050000")
    assert episodes_table.read([("20260101",)]).inputFiles() == unaffected_files
    assert_rows(
        episodes_table.read().select("ymd", "n_hours"),
        [("20260101", 1), ("20260105", 2)],
    )


def test_late_row_merges_two_episodes_in_running_stream(spark, lake, tmp_path):
    feed_dir = tmp_path / "tracan_raw.parquet"
    feed_dir.mkdir()
    query = updates.track_fault_episodes(
        lake, read_stream(spark, str(tmp_path), "tracan_raw"), "100 milliseconds"
    )

    def ingest_rows(file_name, *rows):
        pq.write_table(arrow_table("tracan_raw", rows), feed_dir / f"_{file_name}")
        (feed_dir / f"_{file_name}").rename(feed_dir / file_name)
        query.processAllAvailable()
        episodes_df = tables.fault_episodes(lake).read()
        return episodes_df.selectExpr(
            "hour(first_ts)", "hour(last_ts)", "n_hours", "had_power", "had_sensor"
        )

    try:
        initial_df = ingest_rows(
            "1.parquet",
            highway_row("202601050100", up_loop="1"),
            highway_row("202601050300", up_loop="1"),
        )
        assert_rows(initial_df, [(1, 1, 1, False, True), (3, 3, 1, False, True)])
        late_rows = (
            highway_row("202601050200", up_loop="1"),
            highway_row("202601050300", up_power="1"),
        )
        merged_df = ingest_rows("2.parquet", *late_rows)
        assert_rows(merged_df, [(1, 3, 3, True, True)])
    finally:
        query.stop()
