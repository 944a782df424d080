"""Read and write GeoParquet point layers. Writes use Arrow because Spark cannot add the ``geo`` footer metadata."""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from roadtally import storage
from roadtally.errors import MissingInput
from roadtally.schemas import Schema, to_ddl

# When no CRS is specified, GeoParquet defaults to WGS 84 longitude and latitude.
GEO_METADATA = {
    "version": "1.1.0",
    "primary_column": "geometry",
    "columns": {"geometry": {"encoding": "WKB", "geometry_types": ["Point"]}},
}

POINTS_PER_FILE = 1_000_000

_WKB_POINT = np.dtype(
    [("little_endian", "u1"), ("geometry_type", "<u4"), ("lon", "<f8"), ("lat", "<f8")]
)


def _with_geometry(batch: pa.RecordBatch) -> pa.RecordBatch:
    points = np.ones(batch.num_rows, _WKB_POINT)
    points["lon"], points["lat"] = batch["lon"].to_numpy(), batch["lat"].to_numpy()
    wkb = pa.Array.from_buffers(
        pa.binary(_WKB_POINT.itemsize),
        len(points),
        [None, pa.py_buffer(points.tobytes())],
    )
    geo_batch = batch.drop_columns(["lon", "lat"]).append_column(
        "geometry", wkb.cast(pa.binary())
    )
    return geo_batch.replace_schema_metadata({"geo": json.dumps(GEO_METADATA)})


def write_geoparquet(
    points: DataFrame, folder: str, points_per_file: int = POINTS_PER_FILE
) -> None:
    """Write ``points`` as GeoParquet, replacing the required ``lon`` and ``lat`` with ``geometry``. Runs a count first.

    Part files are numbered, and at least as many are written as in the previous export. This overwrites every
    existing part file, so readers of the folder see each point exactly once.
    """
    folder = storage.qualify_path(points.sparkSession, folder)
    n_existing_files = sum(
        name.startswith("part-") for name in storage.list_children(folder)
    )
    n_files = max(1, n_existing_files, math.ceil(points.count() / points_per_file))
    schema = _with_geometry(
        pa.RecordBatch.from_pylist([], to_arrow_schema(points.schema.toNullable()))
    ).schema

    def write_file(partition_id: int, batches: Iterator[pa.RecordBatch]) -> None:
        path = f"{folder}/part-{partition_id:05d}.parquet"
        with storage.create_file(path) as stream, pq.ParquetWriter(
            stream, schema, compression="zstd"
        ) as writer:
            for batch in batches:
                writer.write_batch(_with_geometry(batch).cast(schema))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        write_file(partition_id, batches)
        yield pa.record_batch({"number": [partition_id]})

    written_partitions = (
        points.repartition(n_files, *points.columns)
        .mapInArrow(write_partition, "number bigint")
        .collect()
    )
    # Spark launches no tasks for an empty DataFrame, so write any remaining part files as empty files.
    for partition_id in set(range(n_files)) - {
        row.number for row in written_partitions
    }:
        write_file(partition_id, iter(()))


def read_geoparquet(spark: SparkSession, folder: str, attributes: Schema) -> DataFrame:
    """Read the ``attributes`` and ``geometry`` columns from the GeoParquet export in ``folder``."""
    if not storage.exists(storage.qualify_path(spark, folder)):
        raise MissingInput(f"found no GeoParquet export in {folder}")
    return spark.read.schema(to_ddl({**attributes, "geometry": "binary"})).parquet(
        folder
    )
