"""Partitioned tables stored as plain Parquet, readable by any tool."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from roadtally import storage
from roadtally.runtime import create_empty_dataframe, writing
from roadtally.schemas import Schema, to_ddl, text
from roadtally.storage import Partition

_SUCCESS_MARKER = "_SUCCESS"


def partition_predicate(
    partition_cols: Sequence[str], partitions: Iterable[Partition]
) -> Column:
    """Build a predicate matching rows in any of ``partitions``; enables partition pruning on stored tables."""
    return concat_ws("\0", *partition_cols).isin(
        ["\0".join(partition) for partition in partitions]
    )


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write ``df`` as zstd Parquet with dynamic partition overwrite, leaving other partitions unchanged.

    Rows are not shuffled by partition key first, so many tasks can write a skewed partition in parallel.
    """
    writer = df.write.options(compression="zstd", partitionOverwriteMode="dynamic")
    with writing(df.sparkSession):
        writer.mode("overwrite").partitionBy(*partition_by).parquet(path)


class Table:
    """A Parquet table with an explicit schema and string-typed partition columns."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partition_by: Sequence[str],
    ):
        self.spark = spark
        self.path = path
        self.partition_by = tuple(partition_by)
        self.schema = {**schema, **text(*partition_by)}

    def replace(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``."""
        replace_partitions(df.select(*self.schema), self.path, self.partition_by)

    def partitions(self) -> list[Partition]:
        """List the existing partitions."""
        return storage.list_partitions(self.path, self.partition_by)

    def folder(self, partition: Partition) -> str:
        """Return the path of a partition's folder."""
        return storage.get_partition_path(self.path, self.partition_by, partition)

    def _scan_paths(self, partitions: Sequence[Partition]) -> list[str]:
        return [self.path]

    def read(self) -> DataFrame:
        """Read the full table, or return an empty DataFrame if nothing has been written."""
        partitions = self.partitions()
        if not partitions:
            return create_empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(to_ddl(self.schema)).option(
            "basePath", self.path
        )
        return (
            reader.parquet(*self._scan_paths(partitions))
            .select(*self.schema)
            .fillna("", self.partition_by)
        )

    def read_partition(self, partition: Partition) -> DataFrame:
        """Read one existing partition without listing files in other partitions."""
        reader = self.spark.read.schema(to_ddl(self.schema)).option(
            "basePath", self.path
        )
        return (
            reader.parquet(self.folder(partition))
            .select(*self.schema)
            .fillna("", self.partition_by)
        )

    def mark_complete(self, partitions: Iterable[Partition]) -> None:
        """Write a ``_SUCCESS`` marker to each partition. Overwriting a partition removes its marker."""
        for partition in partitions:
            storage.write_bytes(f"{self.folder(partition)}/{_SUCCESS_MARKER}", b"")

    def complete_partitions(self) -> set[Partition]:
        """Return the partitions that have the ``_SUCCESS`` marker written by ``mark_complete``."""
        return {
            partition
            for partition in self.partitions()
            if storage.exists(f"{self.folder(partition)}/{_SUCCESS_MARKER}")
        }


class MonthlyDataset(Table):
    """A table that shares its monthly partition folders with other datasets: ``year_month=*/dataset=<name>/...``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str,
        schema: Schema,
        subpartition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, ("year_month", *subpartition_by))
        self.name = name
        self._folders = ("year_month", "dataset", *subpartition_by)

    def replace(self, df: DataFrame) -> None:
        replace_partitions(
            df.select(*self.schema, lit(self.name).alias("dataset")),
            self.path,
            self._folders,
        )

    def partitions(self) -> list[Partition]:
        all_partitions = storage.list_partitions(self.path, self._folders)
        return [
            (month, *rest)
            for month, dataset, *rest in all_partitions
            if dataset == self.name
        ]

    def folder(self, partition: Partition) -> str:
        return storage.get_partition_path(
            self.path, self._folders, (partition[0], self.name, *partition[1:])
        )

    def _scan_paths(self, partitions: Sequence[Partition]) -> list[str]:
        return [self.folder(partition) for partition in partitions]

    def read_month(self, month: str | None) -> DataFrame:
        """Read the rows for ``month``, or for all months if it is ``None``."""
        return (
            self.read()
            if month is None
            else self.read().filter(col("year_month") == month)
        )

    def has_month(self, month: str | None) -> bool:
        """Return whether data exists for ``month``, or for any month if it is ``None``."""
        return any(month in (None, partition[0]) for partition in self.partitions())
