"""Tests that memory use, shuffles and tasks stay bounded at scale. All stations are synthetic."""

import time
import uuid
from contextlib import contextmanager
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from roadtally.feeds import Feeds
from roadtally.jobs import export, load, maintain, publish
from roadtally.lake import Lake
from roadtally.operators import slots, viewer
from roadtally.operators.counts import police_counts, police_rows, with_month
from roadtally.operators.hourly import police_hourly
from roadtally.plans import quality, traffic
from roadtally.runtime import snapshot, split_by_bloom_filter, writing
from roadtally.sources import archives
from roadtally.streaming import queries, tables
from tests.builders import (
    arrow_table,
    input_frame,
    local_path,
    police_archive,
    police_hour,
    police_row,
    read_json,
    write_tables,
)
from tests.compare import assert_rows
from tests.test_physical_plans import get_physical_plan

MONDAY = datetime(2026, 1, 5)


@pytest.fixture
def session(spark):
    """Return an isolated Spark session without the library's default configuration."""
    return spark.newSession()


def write_police_batch(data_dir, name, rows):
    (data_dir / "police_raw.parquet").mkdir(exist_ok=True)
    pq.write_table(
        arrow_table("police_raw", rows),
        data_dir / "police_raw.parquet" / f"{name}.parquet",
    )


def test_large_backlog_is_deduplicated_within_batch_limit(
    spark, lake, tmp_path, monkeypatch
):
    monkeypatch.setattr("roadtally.sources.tables.FILES_PER_BATCH", 1)
    monkeypatch.setattr("roadtally.sources.tables.MAX_BACKLOG_BATCHES", 2)
    for n in range(6):
        write_police_batch(
            tmp_path,
            n,
            [
                police_row(volume=None),
                *police_hour(MONDAY + timedelta(hours=n % 4), n % 4, slots=1),
            ],
        )
    readings_df = queries.stream_dedupe_slots(spark, str(tmp_path), lake.root)
    assert_rows(
        readings_df.select("volume", "quality"),
        [(None, "missing"), *((n, "ok") for n in range(4))],
    )
    assert tables.police_readings(lake).has_batch(1) and not tables.police_readings(
        lake
    ).has_batch(2)


@pytest.mark.parametrize(("n_words", "most"), [(1, 5000), (1000, 550)])
def test_bloom_filter_split_preserves_all_rows_at_any_filter_size(spark, n_words, most):
    splits = split_by_bloom_filter(spark.range(5000), spark.range(500), ["id"], n_words)
    candidate_ids, unmatched_ids = (df.toArrow()["id"].to_pylist() for df in splits)
    assert set(range(500)) <= set(candidate_ids) and len(candidate_ids) <= most
    assert sorted(candidate_ids + unmatched_ids) == list(range(5000))


def large_police_frame(session):
    """Build a single-partition DataFrame of typed police rows with 20 interleaved regions."""
    return session.range(0, 50_000, numPartitions=1).selectExpr(
        "concat('police:9001:', id) AS station_uid",
        "TIMESTAMP_NTZ'2026-01-05' AS ts",
        "int(id % 100) AS volume",
        "TIMESTAMP_NTZ'2026-03-01' AS published_at",
        "string(id % 20) AS region_key",
    )


def require_incremental_write(df, lake, n_files):
    """Wrap ``df`` to fail unless ``n_files`` files are opened before it is exhausted, which a sort would prevent."""
    lake_dir = local_path(lake.root)

    def wait_for_output_files(batches):
        yield from batches
        deadline = time.monotonic() + 30
        while len(list(lake_dir.rglob("*.parquet"))) < n_files:
            if time.monotonic() > deadline:
                raise TimeoutError("the rows are held back")
            time.sleep(0.05)

    return df.mapInArrow(wait_for_output_files, df.schema)


def test_parsed_counts_are_written_incrementally_without_changing_session_config(
    session, tmp_path
):
    lake = Lake(session, str(tmp_path))
    original_conf = session.conf.getAll
    police_df = require_incremental_write(large_police_frame(session), lake, 20)
    lake.police.store_counts(load.parsed_police_counts(with_month(police_df)))
    assert lake.police.counts.read().count() == 50_000
    assert session.conf.getAll == original_conf


def test_published_counts_are_written_incrementally(session, tmp_path):
    lake = Lake(session, str(tmp_path))
    lake.counts.replace(
        with_month(
            police_counts(
                require_incremental_write(large_police_frame(session), lake, 1)
            )
        )
    )
    assert lake.counts.read().count() == 50_000


def test_frames_rendered_across_partitions_are_complete_and_sorted(
    spark, lake, monkeypatch
):
    monkeypatch.setattr("roadtally.operators.viewer.task_count", lambda df: 25)
    start_times = {str(no): MONDAY + timedelta(minutes=no % 2 * 32) for no in range(8)}
    raw_rows = [
        row
        for no, start in start_times.items()
        for row in police_hour(start, int(no), no)
    ]
    export.export_five_minute_frames(
        lake, police_rows(input_frame(spark, "police_raw", raw_rows))
    )
    expected = {}
    for row in raw_rows:
        time_key = "".join(filter(str.isdigit, row["obs_time"]))
        expected.setdefault(time_key, {})[f"police:9001:{row['station_no']}"] = int(
            row["volume"]
        )
    actual = read_json(f"{lake.viewer}/202601/traffic_5m/20260105.json.gz")
    assert list(actual.items()) == sorted(expected.items())


def test_merge_above_broadcast_limit_reduces_only_possible_key_matches(
    spark, lake, monkeypatch
):
    monkeypatch.setattr("roadtally.runtime.BROADCAST_MAX_ROWS", 0)
    table = lake.current("t", {"id": "bigint", "n": "bigint"}, ["part"])
    reduced_row_counts = []

    def sum_by_key(combined_df):
        reduced_row_counts.append(combined_df.count())
        return (
            combined_df.groupBy("id", "part").sum("n").withColumnRenamed("sum(n)", "n")
        )

    for start, end in ((0, 1005), (995, 2000)):
        table.merge(
            spark.range(start, end).selectExpr(
                "id", "1L AS n", "string(id DIV 1000) AS part"
            ),
            ["id"],
            sum_by_key,
        )
    assert_rows(
        table.read().select("id", "n"),
        [(n, 2 if 995 <= n < 1005 else 1) for n in range(2000)],
    )
    assert reduced_row_counts == [20]


def test_decompressed_text_is_not_sent_back_to_python(spark):
    download = {"archive_id": 1, "zip_bytes": police_archive(police_row())}
    blocks_df = archives.unpack_archives(
        input_frame(spark, "police_archives", [download])
    )
    plan_nodes, _ = get_physical_plan(blocks_df)
    assert [node for node in plan_nodes if "Arrow" in node or "Python" in node] == [
        "MapInArrow"
    ]
    assert blocks_df.filter("text LIKE '%試験町%'").count() == 1


@pytest.fixture
def three_hours(spark, tmp_path, monkeypatch):
    """Return file-backed duplicated rows and their task count, which is patched to exceed the core count."""
    data_dir = write_tables(
        tmp_path / "a folder", police_raw=police_hour(MONDAY, 5, slots=36) * 2
    )
    file_size = (tmp_path / "a folder" / "police_raw.parquet").stat().st_size
    n_tasks = spark.sparkContext.defaultParallelism + 3
    monkeypatch.setattr(
        "roadtally.runtime.STORED_BYTES_PER_TASK", file_size / (n_tasks - 0.5)
    )
    return Feeds(spark, data_dir).police_rows, n_tasks


def test_peak_hour_parallelism_scales_with_input_size(three_hours):
    police_df, n_tasks = three_hours
    peaks_df = slots.find_daily_peak_hour(police_df)
    assert get_physical_plan(peaks_df)[0].count("Exchange") == 2
    assert peaks_df.rdd.getNumPartitions() == n_tasks
    assert_rows(peaks_df.select("peak_start", "peak_volume"), [(MONDAY, 60)])


def test_frames_explode_slots_after_single_shuffle(spark):
    police_df = police_rows(
        input_frame(spark, "police_raw", police_hour(MONDAY, 5, slots=11))
    )
    values_df = snapshot(viewer.get_five_minute_values(police_df))
    frames_df = viewer.build_frames(values_df)
    assert values_df.count() == 1
    assert [
        node
        for node in get_physical_plan(frames_df)[0]
        if node in ("Exchange", "Generate")
    ] == ["Exchange", "Generate"]
    assert_rows(
        frames_df.selectExpr("minute(ts)", "frame"),
        [(5 * n, [("police:9001:1", 5)]) for n in range(11)],
    )


def test_regional_counts_are_written_incrementally(session, tmp_path):
    lake = Lake(session, str(tmp_path))
    maintain.store_police_counts(
        lake, require_incremental_write(large_police_frame(session), lake, 20)
    )
    assert maintain.regional_counts(lake).read().count() == 50_000


def test_status_table_avoids_one_write_task_per_state_partition(session, tmp_path):
    n_cores = session.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", 3 * n_cores)
    write_police_batch(
        tmp_path, "all", [police_row(no=str(no)) for no in range(30 * n_cores)]
    )
    status_df = queries.stream_station_status(
        session, str(tmp_path), str(tmp_path / "lake")
    )
    assert status_df.count() == 30 * n_cores
    assert len(status_df.inputFiles()) <= n_cores


def test_partial_hour_extrapolation_parallelism_scales_with_input_size(three_hours):
    police_df, n_tasks = three_hours
    hourly_df = slots.extrapolate_partial_hours(police_df)
    assert hourly_df.rdd.getNumPartitions() == n_tasks
    assert_rows(
        hourly_df.select("observed_minutes", "expanded_volume"), [(60, 60.0)] * 3
    )


def test_stuck_readings_parallelism_scales_with_input_size(three_hours):
    police_df, n_tasks = three_hours
    stuck_df = slots.find_stuck_readings(police_df)
    assert f", {n_tasks}), REPARTITION_BY_NUM" in get_physical_plan(stuck_df)[1]
    assert_rows(stuck_df.select("first_hour", "n_hours", "volume"), [(MONDAY, 3, 5)])


def test_duplicate_slot_audit_aggregates_hours_without_extra_shuffle(three_hours):
    police_df, n_tasks = three_hours
    audit_df = slots.audit_duplicate_slots(police_df)
    assert get_physical_plan(audit_df)[0].count("Exchange") == 2
    assert audit_df.rdd.getNumPartitions() == n_tasks
    assert_rows(
        audit_df.select("n_rows", "n_times", "clean_volume"), [(24, 12, 60)] * 3
    )


def test_hourly_totals_are_written_incrementally(session, tmp_path):
    lake = Lake(session, str(tmp_path))
    hourly_df = require_incremental_write(
        police_hourly(large_police_frame(session)).coalesce(1), lake, 1
    )
    publish.publish_hourly(lake, with_month(hourly_df, "ts_hour"))
    assert lake.hourly.read().count() == 50_000


def test_write_limits_partition_size_unless_configured_by_caller(session):
    scan_size_key = "spark.sql.files.maxPartitionBytes"
    shuffle_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    session.conf.set(scan_size_key, "1g")
    with writing(session):
        snapshot(session.range(1))
        assert (
            session.conf.get(scan_size_key),
            session.conf.get(shuffle_size_key),
        ) == ("1g", "16m")
    assert (
        session.conf.get(scan_size_key),
        session.conf.get(shuffle_size_key, None),
    ) == ("1g", None)


@pytest.fixture
def narrow_session(session, tmp_path, monkeypatch):
    """Return a session with two uncoalesced shuffle partitions and a 300-station input that needs more tasks."""
    session.conf.set("spark.sql.shuffle.partitions", 2)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    rows = [
        row for no in range(300) for row in police_hour(MONDAY, 5, str(no), slots=24)
    ]
    data_dir = write_tables(tmp_path / "input", police_raw=rows * 2)
    file_size = (tmp_path / "input" / "police_raw.parquet").stat().st_size
    monkeypatch.setattr("roadtally.runtime.STORED_BYTES_PER_TASK", file_size / 10)
    return session, data_dir


@contextmanager
def slots_in_many_tasks(session):
    """Assert that both slot deduplication stages after the single-file scan run more than two tasks."""
    sc = session.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = sorted(
        {
            stage
            for job in tracker.getJobIdsForGroup(job_group)
            for stage in tracker.getJobInfo(job).stageIds
        }
    )
    scan_tasks, *downstream_tasks = (
        stage.numTasks
        for stage in map(tracker.getStageInfo, stage_ids)
        if stage and stage.numCompletedTasks
    )
    assert (
        scan_tasks == 1 and len(downstream_tasks) >= 2 and min(downstream_tasks[:2]) > 2
    ), downstream_tasks


@pytest.mark.parametrize(
    ("query", "column", "n_rows"),
    [
        (traffic.expand_partial_hours, "observed_volume", 600),
        (traffic.daily_peak_hour, "peak_volume", 300),
        (quality.repeated_slot_audit, "clean_volume", 600),
    ],
)
def test_slot_queries_scale_beyond_session_shuffle_partitions(
    narrow_session, query, column, n_rows
):
    session, data_dir = narrow_session
    original_conf = session.conf.getAll
    with slots_in_many_tasks(session):
        assert_rows(query(session, data_dir).select(column), [(60,)] * n_rows)
    assert session.conf.getAll == original_conf


def test_publication_merge_scales_beyond_session_shuffle_partitions(
    narrow_session, tmp_path
):
    session, data_dir = narrow_session
    lake = Lake(session, str(tmp_path / "lake"))
    with slots_in_many_tasks(session):
        maintain.merge_publication(lake, Feeds(session, data_dir).police_rows)
    assert maintain.slot_table(lake).read().count() == 300 * 24


def test_overlapping_writes_use_max_partition_count_unless_configured_by_caller(
    session,
):
    partition_count_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    with writing(session, 300), writing(session, 500), writing(session, 400):
        assert session.conf.get(partition_count_key) == "500"
    assert session.conf.get(partition_count_key, None) is None
    session.conf.set(partition_count_key, 7)
    with writing(session, 500):
        assert session.conf.get(partition_count_key) == "7"
    assert session.conf.get(partition_count_key) == "7"


def test_frame_export_scales_beyond_session_shuffle_partitions(
    narrow_session, tmp_path
):
    session, data_dir = narrow_session
    lake = Lake(session, str(tmp_path / "lake"))
    with slots_in_many_tasks(session):
        export.export_five_minute_frames(lake, Feeds(session, data_dir).police_rows)
    actual = read_json(f"{lake.viewer}/202601/traffic_5m/20260105.json.gz")
    assert list(actual.values()) == [{f"police:9001:{no}": 5 for no in range(300)}] * 24


def test_stuck_readings_query_scales_beyond_session_shuffle_partitions(narrow_session):
    session, data_dir = narrow_session
    with slots_in_many_tasks(session):
        stuck_df = quality.stuck_readings(session, data_dir)
        assert_rows(
            stuck_df.select("first_hour", "n_hours", "volume"), [(MONDAY, 2, 5)] * 300
        )
