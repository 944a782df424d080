"""Tests for the table and JSON document sinks."""

import json
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, format_string, lit, when

from roadtally.errors import ConcurrentWrite
from roadtally.runtime import scratch_scope, snapshot, snapshot_concurrently
from roadtally.sinks.documents import json_entry, write_json_objects
from roadtally.sinks.files import write_files
from roadtally.sinks.geoparquet import read_geoparquet, write_geoparquet
from tests.builders import frame, local_path, stored_files
from tests.compare import assert_rows

SCHEMA = {"key": "string", "n": "bigint"}


def rows(spark, *values):
    return frame(spark, values, **SCHEMA, part="string")


def add(both):
    return both.groupBy("key", "part").agg(F.sum("n").alias("n"))


def test_replace_overwrites_only_written_partitions_and_keeps_values_as_strings(
    spark, lake
):
    table = lake.table("t", SCHEMA, ["part"])
    assert_rows(table.read(), [])
    table.replace(rows(spark, ("a", 1, "01"), ("b", 2, "a/b=%"), ("c", 3, "")))
    table.mark_complete(table.partitions())
    original_files = stored_files(table.folder(("01",)))

    table.replace(rows(spark, ("d", 4, "a/b=%")))
    assert_rows(table.read(), [("a", 1, "01"), ("d", 4, "a/b=%"), ("c", 3, "")])
    assert stored_files(table.folder(("01",))) == original_files
    assert table.complete_partitions() == {("01",), ("",)}


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_versioned_table_merges_appends_and_clears_partitions(
    spark, lake, monkeypatch, broadcast_limit
):
    monkeypatch.setattr("roadtally.runtime.BROADCAST_MAX_ROWS", broadcast_limit)
    table = lake.current("t", SCHEMA, ["part"])
    table.merge(rows(spark, ("a", 1, "01"), ("b", 2, "02")), ["key"], add)
    original_df = table.read()
    original_files = stored_files(table.path)

    table.merge(rows(spark, ("a", 10, "01"), ("c", 3, "03")), ["key"], add, batch_id=0)
    assert table.has_batch(0) and not table.has_batch(1)
    assert sorted(table.last_changed()) == [("01",), ("03",)]
    table.append(rows(spark, ("c", 3, "03")))
    table.replace(rows(spark), clearing=[("02",)])

    assert_rows(table.read(), [("a", 11, "01"), ("c", 3, "03"), ("c", 3, "03")])
    assert_rows(original_df, [("a", 1, "01"), ("b", 2, "02")])
    assert original_files.items() <= stored_files(table.path).items()
    active_dirs = {
        local_path(path).parents[1].name for path in table.read().inputFiles()
    }
    unused_dirs = {
        path.name for path in local_path(table.path).glob("write=*")
    } - active_dirs
    assert (
        unused_dirs
        and {local_path(folder).name for folder in table.unused_folders()}
        == unused_dirs
    )


def test_partition_is_compacted_after_repeated_appends(spark, lake, monkeypatch):
    monkeypatch.setattr("roadtally.sinks.versioned.MAX_WRITES_PER_PARTITION", 2)
    table = lake.current("t", SCHEMA, ["part"])
    for n in range(3):
        table.append(rows(spark, ("a", n, "01")))
    assert len(table.read().inputFiles()) == 1
    assert_rows(table.read().select("n"), zip(range(3)))


def test_scratch_scope_deletes_only_its_own_snapshots(spark):
    outer_df = snapshot(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = snapshot_concurrently(outer_df)
        scoped_files = list(map(local_path, scoped_df.inputFiles()))
    assert scoped_files and not any(path.exists() for path in scoped_files)
    assert outer_df.count() == 3


def test_geoparquet_overwrite_removes_stale_points(spark, tmp_path):
    points_df = spark.range(30).selectExpr("id", "double(id) AS lon", "0D AS lat")
    for n_points in (30, 2, 0):
        write_geoparquet(points_df.limit(n_points), str(tmp_path), points_per_file=10)
        assert sorted(pq.read_table(tmp_path)["id"].to_pylist()) == list(
            range(n_points)
        )


def test_interrupted_merge_preserves_previous_state(spark, lake):
    def interrupt(_):
        raise KeyboardInterrupt

    table = lake.current("t", SCHEMA, ["part"])
    table.merge(rows(spark, ("a", 1, "01")), ["key"], add)
    with pytest.raises(KeyboardInterrupt):
        table.merge(rows(spark, ("a", 10, "01"), ("b", 2, "02")), ["key"], interrupt)
    assert_rows(table.read(), [("a", 1, "01")])


def test_merge_does_not_overwrite_concurrent_write(spark, lake):
    table = lake.current("t", SCHEMA, ["part"])
    table.append(rows(spark, ("a", 1, "01")))

    def add_with_concurrent_write(both):
        table.append(rows(spark, ("b", 2, "01")))
        return add(both)

    with pytest.raises(ConcurrentWrite):
        table.merge(rows(spark, ("a", 10, "01")), ["key"], add_with_concurrent_write)
    assert_rows(table.read(), [("a", 1, "01"), ("b", 2, "01")])


def test_json_documents_rendered_across_partitions_are_complete_and_sorted(
    spark, many_partitions, tmp_path
):
    expected = {
        "plain.json": {
            "a": {f'道"{n:04d}\\': n for n in range(3000)},
            "b": {},
            "c": {"x": 1},
        },
        "packed.json.gz": {"a": {}, "b": {f"{n:04d}": n for n in range(3000)}},
    }
    entries = [
        (name, member, key, value)
        for name, document in expected.items()
        for member, items in document.items()
        for key, value in [(None, None), *items.items()]
    ]
    written_paths = write_json_objects(
        frame(
            spark,
            reversed(entries),
            name="string",
            member="string",
            key="string",
            value="int",
        ),
        ["name", "member", "key"],
        concat(lit(f"{tmp_path}/"), "name"),
        format_string('"%s":{', "member"),
        when(col("key").isNotNull(), json_entry("key", "value")),
    )
    assert written_paths == [f"{tmp_path}/{name}" for name in sorted(expected)]

    single_member_decompressor = zlib.decompressobj(wbits=31)
    contents = [
        (tmp_path / "plain.json").read_bytes(),
        single_member_decompressor.decompress(
            (tmp_path / "packed.json.gz").read_bytes()
        ),
    ]
    assert single_member_decompressor.eof and not single_member_decompressor.unused_data
    assert contents == [
        json.dumps(doc, ensure_ascii=False, separators=(",", ":")).encode()
        for doc in expected.values()
    ]


def test_task_retries_leave_no_duplicate_output(spark, lake):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")

    flaky_df = spark.range(0, 40, numPartitions=4).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    points_df = flaky_df.selectExpr("id", "double(id) AS lon", "0D AS lat")
    write_geoparquet(points_df, f"{lake.root}/points")
    assert_rows(
        read_geoparquet(spark, f"{lake.root}/points", {"id": "bigint"}).select("id"),
        zip(range(40)),
    )

    assert (
        write_files(
            flaky_df.selectExpr("string(id) AS file_name", "'text' AS content"),
            f"{lake.root}/files",
        )
        == 40
    )
    assert set(stored_files(f"{lake.root}/files")) == set(map(str, range(40)))

    for table in (
        lake.table("plain", SCHEMA, ["part"]),
        lake.current("versioned", SCHEMA, ["part"]),
    ):
        table.replace(
            flaky_df.selectExpr("'k' AS key", "id AS n", "string(id % 2) AS part")
        )
        assert_rows(table.read().select("n"), zip(range(40)))


def test_write_files_rejects_path_traversal(spark, lake):
    files_df = frame(
        spark, [("../escaped.txt", "text")], file_name="string", content="string"
    )
    with pytest.raises(Exception, match="would lie outside"):
        write_files(files_df, f"{lake.root}/files")
    assert not (local_path(lake.root) / "escaped.txt").exists()
