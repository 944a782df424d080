"""Versioned Parquet tables with atomic commits, for merges and streaming writes.

Spark writes every change to a new folder. The change is committed by creating a small numbered manifest that lists
the folders of each partition. A job that stops before committing leaves the previous version intact, and nothing
is ever deleted. Concurrency control is optimistic: if two jobs write at once, the second to commit fails.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from roadtally import storage
from roadtally.errors import ConcurrentWrite
from roadtally.runtime import (
    create_empty_dataframe,
    is_broadcastable,
    scratch_scope,
    snapshot,
    split_by_bloom_filter,
    writing,
)
from roadtally.schemas import Schema, to_ddl, text
from roadtally.storage import Partition

# Maps each partition to the IDs of the writes that contain its rows.
FilesByPartition = dict[Partition, list[str]]
Reducer = Callable[[DataFrame], DataFrame]

MAX_WRITES_PER_PARTITION = 16


@dataclass(frozen=True)
class _Version:
    number: int = 0
    contents: FilesByPartition = field(default_factory=dict)
    changed: Sequence[Partition] = ()
    batch_id: int = -1


class VersionedTable:
    """A versioned table with string partition values. Commits may record a streaming ``batch_id``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.partition_by = tuple(partition_by)
        self.schema = {**schema, **text(*partition_by)}

    def partitions(self) -> list[Partition]:
        """Return the partitions of the current version."""
        return sorted(self._latest().contents)

    def last_changed(self) -> list[Partition]:
        """Return the partitions changed by the latest commit."""
        return list(self._latest().changed)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed, in which case replaying it must be a no-op."""
        return batch_id <= self._latest().batch_id

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the distinct partition values in ``df``."""
        return [
            tuple(row) for row in df.select(*self.partition_by).distinct().collect()
        ]

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the current rows of ``partitions`` (all by default). Later commits do not affect the result."""
        contents = self._latest().contents
        return self._scan(contents, contents if partitions is None else partitions)

    def replace(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        clearing: Iterable[Partition] = (),
    ) -> None:
        """Overwrite the partitions present in ``df``, and truncate any others listed in ``clearing``."""
        base = self._latest()
        self._commit(base, {**dict.fromkeys(clearing, []), **self._write(df)}, batch_id)

    def update(self, df: DataFrame, keys: DataFrame) -> None:
        """Delete the rows that match ``keys`` and insert ``df``. Intended for small, unpartitioned tables."""
        self.replace(self.read().join(keys, keys.columns, "left_anti").unionByName(df))

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append ``df``, compacting any partition that has accumulated too many small writes."""
        base = self._latest()
        changes = {
            key: base.contents.get(key, []) + write_ids
            for key, write_ids in self._write(df).items()
        }
        to_compact = [
            key
            for key, write_ids in changes.items()
            if len(write_ids) > MAX_WRITES_PER_PARTITION
        ]
        if to_compact:
            changes |= self._write(
                self._scan(changes, to_compact).hint("rebalance", *self.partition_by)
            )
        self._commit(base, changes, batch_id)

    def merge(
        self,
        df: DataFrame,
        key: Sequence[str],
        reducer: Reducer,
        batch_id: int | None = None,
    ) -> None:
        """Upsert ``df``, using ``reducer`` to combine new and stored rows that share a non-null ``key``.

        ``df`` must already be reduced. Only partitions present on both sides are rewritten, and rows whose key
        is known to exist on only one side are copied without a shuffle.
        """
        base = self._latest()
        changes = self._write(df)
        overlapping = [partition for partition in changes if partition in base.contents]
        if overlapping:
            candidates, unmatched = self._rivals(
                base.contents, changes, overlapping, key
            )
            with scratch_scope(self.spark):
                changes |= self._write(
                    unmatched.unionByName(
                        reducer(snapshot(candidates)).select(*self.schema)
                    )
                )
        self._commit(base, changes, batch_id)

    def unused_folders(self) -> list[str]:
        """Return the folders that the current version does not reference, for a retention policy to expire."""
        in_use = {
            f"write={write_id}"
            for write_ids in self._latest().contents.values()
            for write_id in write_ids
        }
        names = storage.list_children(self.path)
        return [
            f"{self.path}/{name}"
            for name in names
            if name.startswith("write=") and name not in in_use
        ]

    def _rivals(
        self,
        stored: FilesByPartition,
        new: FilesByPartition,
        overlapping: Sequence[Partition],
        key: Sequence[str],
    ) -> tuple[DataFrame, DataFrame]:
        """Split the stored and new rows of the ``overlapping`` partitions into merge candidates and unmatched rows."""
        build_side = self._scan(new, overlapping)
        if is_broadcastable(build_side):
            probe_side, keys = self._scan(stored, overlapping), broadcast(
                build_side.select(*key)
            )
            candidates, unmatched = (
                probe_side.join(keys, list(key), how)
                for how in ("left_semi", "left_anti")
            )
        else:
            # A full month may overlap only a few stored rows, so take the keys from each partition's smaller side.
            n_stored = self._sizes(stored, overlapping)
            n_new = self._sizes(new, overlapping)
            swapped = [
                partition
                for partition in overlapping
                if n_stored.get(partition, 0) < n_new.get(partition, 0)
            ]
            build_side = self._scan(
                new | {partition: stored[partition] for partition in swapped},
                overlapping,
            )
            probe_side = self._scan(
                stored | {partition: new[partition] for partition in swapped},
                overlapping,
            )
            candidates, unmatched = split_by_bloom_filter(probe_side, build_side, key)
        return candidates.unionByName(build_side), unmatched

    def _sizes(
        self, contents: FilesByPartition, partitions: Iterable[Partition]
    ) -> dict[Partition, int]:
        row_counts = (
            self._scan(contents, partitions).groupBy(*self.partition_by).count()
        )
        return {tuple(partition): n for *partition, n in row_counts.collect()}

    def _scan(
        self, contents: FilesByPartition, partitions: Iterable[Partition]
    ) -> DataFrame:
        folders = [
            storage.get_partition_path(
                f"{self.path}/write={write_id}", self.partition_by, partition
            )
            for partition in partitions
            for write_id in contents.get(partition, [])
        ]
        if not folders:
            return create_empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(
            to_ddl({**self.schema, "write": "string"})
        ).option("basePath", self.path)
        return (
            reader.parquet(*folders).select(*self.schema).fillna("", self.partition_by)
        )

    def _write(self, df: DataFrame) -> FilesByPartition:
        write_id = uuid.uuid4().hex
        folder = f"{self.path}/write={write_id}"
        with writing(df.sparkSession):
            df.select(*self.schema).write.parquet(
                folder, partitionBy=list(self.partition_by), compression="zstd"
            )
        return {
            partition: [write_id]
            for partition in storage.list_partitions(folder, self.partition_by)
        }

    def _latest(self) -> _Version:
        names = [
            name
            for name in storage.list_children(f"{self.path}/_versions")
            if name.endswith(".json")
        ]
        if not names:
            return _Version()
        manifest = json.loads(storage.read_bytes(f"{self.path}/_versions/{names[-1]}"))
        contents = {
            tuple(partition): write_ids for partition, write_ids in manifest["contents"]
        }
        return _Version(
            manifest["number"],
            contents,
            [tuple(key) for key in manifest["changed"]],
            manifest["batch_id"],
        )

    def _commit(
        self, base: _Version, changes: FilesByPartition, batch_id: int | None
    ) -> None:
        manifest_path = f"{self.path}/_versions/{base.number + 1:012d}.json"
        manifest = {
            "number": base.number + 1,
            "contents": [
                entry for entry in (base.contents | changes).items() if entry[1]
            ],
            "changed": list(changes),
            "batch_id": base.batch_id if batch_id is None else batch_id,
        }
        try:
            storage.write_bytes(
                manifest_path, json.dumps(manifest).encode(), exclusive=True
            )
        except FileExistsError:
            raise ConcurrentWrite(
                f"{self.path} was changed by another job; run this one again"
            ) from None
