"""Write one file per row from the executors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from roadtally import storage


def write_files(rows: DataFrame, root: str, partition_by: Sequence[str] = ()) -> int:
    """Write each row's ``content`` to ``file_name`` in its partition folder and return the file count.

    Each file is written atomically. Existing files with identical content are skipped but still counted.
    """
    root = storage.qualify_path(rows.sparkSession, root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_files = 0
        for batch in batches:
            for row in batch.to_pylist():
                if ".." in row["file_name"].split("/"):
                    raise ValueError(f"{row['file_name']!r} would lie outside {root}")
                folder = storage.get_partition_path(
                    root, partition_by, [row[name] for name in partition_by]
                )
                path = f"{folder}/{row['file_name']}"
                content = row["content"]
                if not (
                    0 < storage.get_file_size(path) == len(content)
                    and storage.read_bytes(path) == content
                ):
                    storage.write_bytes(path, content)
                n_files += 1
        yield pa.record_batch({"written": [n_files]})

    files = rows.select(*partition_by, "file_name", col("content").cast("binary"))
    return sum(
        result.written
        for result in files.mapInArrow(write_partition, "written bigint").collect()
    )
