"""Spark session setup and execution helpers shared by all jobs."""

from __future__ import annotations

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial, reduce
from typing import Any
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from roadtally import storage
from roadtally.errors import InvalidRequest
from roadtally.schemas import Schema

# Keeps a broadcast of narrow rows (IDs and a few numeric columns) within tens of megabytes.
BROADCAST_MAX_ROWS = 500_000

# Count data takes about two bytes per row on disk, so each task gets one to two million rows.
STORED_BYTES_PER_TASK = 3 << 20

# Applied temporarily during this library's writes, in any session; see ``writing``.
WRITE_DEFAULTS = {
    # Let each task keep one writer open per output partition (region-month or day). Otherwise Spark sorts the
    # task's rows first, spilling many times more data than it writes.
    "spark.sql.maxConcurrentOutputFileWriters": "128",
    # Count data is many times larger in memory than on disk or in a shuffle, so use a quarter of the default sizes.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # With the default file open cost, a partition of that size would hold at most eight files, however small.
    "spark.sql.files.openCostInBytes": "512k",
}

SQL_DEFAULTS = {
    # Count data compresses to about two bytes per row, so Spark's minimum split size of 4 MB would leave most
    # cores idle when reading a single region or month.
    "spark.sql.files.openCostInBytes": str(128 * 1024),
    # For the same reason, file sizes underestimate the data size and Spark would broadcast millions of rows.
    "spark.sql.sources.fileCompressionFactor": "20",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Many jobs start with the same parsing stage; a stable class name lets them reuse its compiled code.
    "spark.sql.codegen.useIdInClassName": "false",
}

# Parallelism settings whose defaults suit a cluster; in local mode, one task per core is faster.
_PARALLELISM_CONF_KEYS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism",
)

# AQE coalesces small shuffle partitions but never splits them for an aggregation, so this caps the task count.
_INITIAL_PARTITIONS_CONF_KEY = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)

_writes_lock = threading.Lock()
_running_writes: list[SparkSession] = []
_temporary_conf_overrides: list[tuple[SparkSession, str]] = []


def get_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session; ``master`` defaults to the one passed to ``spark-submit``."""
    builder = (
        SparkSession.builder.appName("roadtally")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(conf or {}))
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def apply_defaults(spark: SparkSession) -> None:
    """Apply this library's SQL defaults without overriding values already set on the session."""
    local_defaults = (
        dict.fromkeys(
            _PARALLELISM_CONF_KEYS, str(spark.sparkContext.defaultParallelism)
        )
        if _is_local(spark)
        else {}
    )
    for key, value in (SQL_DEFAULTS | local_defaults).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def _increase_shuffle_partitions(spark: SparkSession, n_tasks: int) -> None:
    initial_partitions = spark.conf.get(_INITIAL_PARTITIONS_CONF_KEY, None)
    can_override = (
        initial_partitions is None
        or (spark, _INITIAL_PARTITIONS_CONF_KEY) in _temporary_conf_overrides
    )
    if can_override and n_tasks > int(
        initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    ):
        spark.conf.set(_INITIAL_PARTITIONS_CONF_KEY, n_tasks)
        _temporary_conf_overrides.append((spark, _INITIAL_PARTITIONS_CONF_KEY))


@contextmanager
def writing(spark: SparkSession, n_tasks: int | None = None) -> Iterator[None]:
    """Apply ``WRITE_DEFAULTS`` within the block without overriding values already set on the session.

    If ``n_tasks`` is given, shuffles start with at least that many partitions, unless the session sets its own
    initial count. Concurrent writes share these settings, so they are only unset when the last write finishes.
    """
    try:
        with _writes_lock:
            _running_writes.append(spark)
            for key, value in WRITE_DEFAULTS.items():
                if spark.conf.get(key, None) is None:
                    spark.conf.set(key, value)
                    _temporary_conf_overrides.append((spark, key))
            if n_tasks:
                _increase_shuffle_partitions(spark, n_tasks)
        yield
    finally:
        with _writes_lock:
            _running_writes.remove(spark)
            while _temporary_conf_overrides and not _running_writes:
                session, key = _temporary_conf_overrides.pop()
                session.conf.unset(key)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's folder under ``spark.checkpoint.dir``, which all executors can access."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if configured_dir is None and not _is_local(spark):
            raise InvalidRequest(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="roadtally-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the current ``scratch_scope``, or under the shared folder if there is none."""
    return (
        f"{_scope_folder.get() or get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store snapshots created within the block in a temporary folder that is deleted on exit.

    The block must write its results elsewhere and must not return a DataFrame that still reads from a snapshot.
    """
    with storage.working_folder(get_shared_folder(spark), "job") as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def create_empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    columns = [
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in schema.items()
    ]
    return spark.range(0).filter("false").selectExpr(*columns)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so that the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def snapshot(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` as Parquet. Prefer this to ``materialize`` for large or repeatedly read results.

    Parquet supports column pruning and predicate pushdown and gives Spark the actual data size, whereas a
    checkpoint inherits its plan's size estimate, which every join inflates.
    """
    folder = new_scratch_path(rows.sparkSession, "snapshot")
    with writing(rows.sparkSession):
        rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def snapshot_with_scaled_partitions(rows: DataFrame) -> DataFrame:
    """Snapshot an aggregation of stored counts, scaling the task count at every stage with the input size.

    If evaluated lazily, it would use the session's fixed shuffle partition count regardless of the number of groups.
    """
    with writing(rows.sparkSession, task_count(rows)):
        return snapshot(rows)


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether narrow ``rows`` fit in a broadcast. Runs a count, so they should be stored or materialised."""
    return rows.count() <= BROADCAST_MAX_ROWS


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``is_broadcastable`` is true; otherwise return ``rows`` as is for a shuffle join."""
    return broadcast(rows) if is_broadcastable(rows) else rows


def task_count(rows: DataFrame) -> int:
    """Estimate the task count for ``rows`` from the input file sizes, with at least one task per core.

    Spark uses shuffle size instead, which greatly underestimates the in-memory size of count data.
    """
    input_bytes = sum(storage.get_file_size(unquote(uri)) for uri in rows.inputFiles())
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(input_bytes / STORED_BYTES_PER_TASK),
    )


def split_by_bloom_filter(
    rows: DataFrame,
    build_side: DataFrame,
    key_cols: Sequence[Column | str],
    n_words: int = BROADCAST_MAX_ROWS,
) -> list[DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches against ``build_side`` on ``key_cols``.

    Neither result is shuffled. The keys are broadcast as a Bloom filter of at most ``n_words`` 64-bit words,
    regardless of the key count; more keys mean more false positives in the first result.
    """
    key_hash = xxhash64(*key_cols)
    word_index = pmod(shiftright(key_hash, 18), lit(n_words))
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bit_mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (call_function("shiftleft", expr("1L"), pos) for pos in bit_positions),
    )
    bloom_filter = broadcast(
        materialize(
            build_side.groupBy(word_index.alias("_word")).agg(
                bit_or(bit_mask).alias("_marks")
            )
        )
    )
    might_match = (word_index == col("_word")) & (
        col("_marks").bitwiseAND(bit_mask) == bit_mask
    )
    return [
        rows.join(bloom_filter, might_match, how) for how in ("left_semi", "left_anti")
    ]


def join_skewed_with_summary(
    rows: DataFrame, summary: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be skewed on the join key, with a ``summary`` that has one row per key.

    Spark splits a skewed partition only if both sides of the join come directly from a shuffle. A summary
    just aggregated on the same key does not, so it is rebalanced to force another shuffle.
    """
    return rows.join(summary.hint("rebalance"), on, how)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the context. Lost cache blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that small jobs can use cores left idle by a large one."""
    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def snapshot_concurrently(*dfs: DataFrame) -> list[DataFrame]:
    """Snapshot several independent DataFrames concurrently."""
    return run_concurrently(dfs[0].sparkSession, *(partial(snapshot, df) for df in dfs))
