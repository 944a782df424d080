"""Read folders of source files into DataFrames with one row per file."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from roadtally import storage
from roadtally.runtime import create_empty_dataframe
from roadtally.schemas import Schema, to_ddl

# The Windows variant of Shift_JIS, which includes the vendor characters (such as ①) used in place names.
SHIFT_JIS = "cp932"

_BINARY_FILE_SCHEMA = {
    "path": "string",
    "modificationTime": "timestamp",
    "length": "bigint",
    "content": "binary",
}


def scan_files(
    spark: SparkSession,
    folder: str,
    pattern: str,
    partition_schema: Schema | None = None,
) -> DataFrame:
    """Return the non-empty files matching ``pattern``, or no rows if ``folder`` is missing. Content is read lazily.

    With ``partition_schema``, files are expected in ``column=value`` folders; otherwise the lookup is recursive.
    """
    schema = {**_BINARY_FILE_SCHEMA, **(partition_schema or {})}
    if not storage.exists(folder):
        return create_empty_dataframe(spark, schema)
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=not partition_schema
    )
    return (
        reader.schema(to_ddl(schema))
        .load(folder)
        .fillna("", list(partition_schema or ()))
    )


def try_decode_shift_jis(content: bytes | None) -> str | None:
    """Decode ``content`` as Shift_JIS, returning ``None`` if it is ``None`` or contains invalid bytes."""
    try:
        return None if content is None else content.decode(SHIFT_JIS)
    except UnicodeDecodeError:
        return None


def _decode_batch(contents: pa.Array) -> pa.Array:
    return pa.array(
        [try_decode_shift_jis(content.as_py()) for content in contents], pa.string()
    )


def from_shift_jis(column: str) -> Column:
    """Apply ``try_decode_shift_jis`` to a binary column.

    Spark's ``decode`` does not support this encoding and cannot return null for invalid input.
    """
    return arrow_udf(_decode_batch, "string")(column)
