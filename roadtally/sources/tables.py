"""Readers for the input tables at ``<data_dir>/<name>.parquet``, each a Parquet file or directory."""

from __future__ import annotations

import math

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from roadtally import storage
from roadtally.errors import MissingInput, SchemaMismatch
from roadtally.schemas import INPUTS, Schema, to_ddl

# Process a backlog in micro-batches of this many files, so an interruption loses at most one batch of work.
FILES_PER_BATCH = 200
# Each batch reads the output of earlier ones, so a large backlog increases the batch size, not the batch count.
MAX_BACKLOG_BATCHES = 8


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the fully qualified path of the input table ``name``."""
    return storage.qualify_path(spark, f"{data_dir}/{name}.parquet")


def check_schema(name: str, actual_schema: Schema) -> None:
    """Raise ``SchemaMismatch`` if a column declared for the table ``name`` is missing or has the wrong type."""
    mismatches = [
        (
            f"{column} is {actual_schema[column]}, not {expected_type}"
            if column in actual_schema
            else f"{column} is absent"
        )
        for column, expected_type in INPUTS[name].items()
        if actual_schema.get(column) != expected_type
    ]
    if mismatches:
        raise SchemaMismatch(f"{name}: {'; '.join(mismatches)}")


def read_optional(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """Read the table ``name`` and validate its schema, or return ``None`` if it does not exist."""
    path = table_path(spark, data_dir, name)
    if not storage.exists(path):
        return None
    reader = spark.read
    if storage.is_file(path):
        # Read the schema from the Parquet footer to avoid a Spark schema inference job.
        with storage.open_file(path) as stream:
            reader = reader.schema(
                from_arrow_schema(pq.read_schema(stream), prefer_timestamp_ntz=True)
            )
    df = reader.parquet(path)
    check_schema(name, dict(df.dtypes))
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read and validate a required table, raising ``MissingInput`` if it does not exist."""
    df = read_optional(spark, data_dir, name)
    if df is None:
        raise MissingInput(f"found no {name}.parquet in {data_dir}")
    return df


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the table ``name`` as a streaming file source with its declared schema."""
    path = table_path(spark, data_dir, name)
    if not storage.exists(path):
        raise MissingInput(f"found no {name}.parquet in {data_dir}")
    if files_per_batch is None:
        n_files = 1 if storage.is_file(path) else len(storage.list_visible_files(path))
        files_per_batch = max(FILES_PER_BATCH, math.ceil(n_files / MAX_BACKLOG_BATCHES))
    if storage.is_file(path):
        # The file source only accepts directories and globs, so express a single file as a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return (
        spark.readStream.schema(to_ddl(INPUTS[name]))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )
