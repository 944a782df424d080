"""Shared helpers for the corpus operators: word patterns, size-limited Arrow batches and training samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sha2,
    struct,
    to_json,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from roadtally.errors import InvalidRequest
from roadtally.runtime import broadcast_if_small, snapshot

SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"
WORD = f"{NOT_SPACE}+"

BATCH_BYTES = 2 << 20
MAX_LABELS = 1000
# Typical size of a Parquet row group, the smallest split that a task can read.
SPLIT_BYTES = 128 << 20


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often the lambdas inside ``body`` reference it."""
    return transform(array(value), lambda x: body(x))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    return (
        unique_column_name(df, f"{name}_")
        if name in map(str.lower, df.columns)
        else name
    )


def _count_file_splits(spark: SparkSession, uri: str) -> int:
    """Estimate a file's number of input splits. Uses the Hadoop file system so that any Spark input is supported."""
    path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri))
    fs = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs.getFileStatus(path).getLen() // SPLIT_BYTES + 1


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores if it has so few input splits that most cores would be idle."""
    spark, files = df.sparkSession, df.inputFiles()
    n_cores = spark.sparkContext.defaultParallelism
    cumulative_splits = accumulate(_count_file_splits(spark, uri) for uri in files)
    has_few_splits = 0 < len(files) <= n_cores // 2 and all(
        n_splits <= n_cores // 2 for n_splits in cumulative_splits
    )
    return df.repartition(n_cores) if has_few_splits else df


def _find_duplicate_ids(docs: DataFrame) -> DataFrame:
    return (
        docs.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
        .select("doc_id")
    )


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep one row per non-null ``doc_id``: the last when ordered by ``text`` and then by the other columns.

    The choice depends only on row content, so it is deterministic across recomputation and task retries.
    Duplicates are partially aggregated in each task before the shuffle.
    """
    docs = docs.filter("doc_id IS NOT NULL")
    if _find_duplicate_ids(docs).isEmpty():
        return docs
    duplicate_ids = broadcast_if_small(snapshot(_find_duplicate_ids(docs)))
    unique_docs, duplicate_docs = (
        docs.join(duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], how)
        for how in ("anti", "semi")
    )
    last_row = max_by(struct("*"), struct("text", to_json(struct("*"))))
    return unique_docs.union(
        duplicate_docs.groupBy("doc_id").agg(last_row.alias("row")).select("row.*")
    )


def add_document_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add a surrogate key per distinct document, ordered by id. Return the DataFrame and the new column's name.

    Different texts with the same id are ordered by their SHA-256. Rows with a null id get a null key.
    """
    key_col = unique_column_name(docs, "number")
    doc_id = col("doc_id").cast("long")
    if _find_duplicate_ids(docs).isEmpty():
        return docs.withColumn(key_col, doc_id), key_col
    docs = docs.withColumn(
        key_col, struct(doc_id.alias("id"), sha2("text", 256).alias("digest"))
    )
    sorted_keys = (
        docs.filter("doc_id IS NOT NULL").select(key_col).distinct().orderBy(key_col)
    )
    key_lookup = broadcast_if_small(
        snapshot(
            sorted_keys.toDF("identity").withColumn(
                key_col, monotonically_increasing_id()
            )
        )
    )
    return (
        docs.join(key_lookup, docs[key_col] == key_lookup["identity"], "left").drop(
            docs[key_col], key_lookup["identity"]
        ),
        key_col,
    )


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert each text to bytes, treating null as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def to_strings(texts: pa.Array | pa.ChunkedArray) -> list[str]:
    """Convert each text to a string, treating null as empty and replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in to_utf8_bytes(texts)]


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of concatenated items with the given sizes, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def slices_by_size(sizes: Sequence[int] | np.ndarray, limit: int) -> list[slice]:
    """Split items into consecutive slices. A slice may exceed ``limit``, but by less than the size of its last item."""
    starts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1))
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    ]


def with_arrow_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    added: str,
    batch_fn: Callable[..., Sequence[pa.Array]],
    batch_size: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns declared in the DDL string ``added``, replacing existing columns with the same names.

    ``batch_fn`` takes ``input_cols`` as Arrow arrays and returns one array per added column. Each call receives
    about ``batch_size`` bytes (or list elements) of the first input column, regardless of the row count.
    """
    added_schema = StructType.fromDDL(added)
    column_names = [name.lower() for name in df.columns]
    input_indices = [column_names.index(name) for name in input_cols]
    passthrough_indices = [
        index
        for index, name in enumerate(column_names)
        if name not in added_schema.names
    ]
    output_schema = StructType(
        [*(df.schema[index] for index in passthrough_indices), *added_schema]
    )
    output_names = output_schema.names

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first_input = batch.column(input_indices[0])
            sizes = (
                pc.list_value_length(first_input)
                if pa.types.is_list(first_input.type)
                else pc.binary_length(first_input)
            )
            for chunk in (
                batch[span]
                for span in slices_by_size(
                    sizes.fill_null(0).to_numpy() + 1, batch_size
                )
            ):
                results = batch_fn(*map(chunk.column, input_indices))
                yield pa.RecordBatch.from_arrays(
                    [*map(chunk.column, passthrough_indices), *results],
                    names=output_names,
                )

    return df.mapInArrow(append_columns, output_schema)


def balanced_sample(df: DataFrame, label: str, key: str, max_rows: int) -> DataFrame:
    """Return a class-balanced training sample of at most ``max_rows`` labelled rows, selected by hashing ``key``.

    Every label gets an equal quota, or all its rows if it has fewer. Adds ``stands_for``, the sample weight (the
    number of input rows each row represents), and ``draw``, a sort key under which any prefix is also a sample.
    """
    df = df.filter(col(label).isNotNull())
    label_counts = dict(df.groupBy(label).count().limit(MAX_LABELS + 1).collect())
    if len(label_counts) > MAX_LABELS:
        raise InvalidRequest(f"{label} has more than {MAX_LABELS} distinct values")
    label_weights = {
        value: max(1.0, count * len(label_counts) / max_rows)
        for value, count in label_counts.items()
    }
    weight = (
        create_map(*map(lit, chain(*label_weights.items())))[col(label)]
        if label_weights
        else lit(1.0)
    )
    draw = pmod(xxhash64(key), lit(1 << 52)) / (1 << 52) * weight
    sampled_df = df.withColumns({"stands_for": weight, "draw": draw}).filter("draw < 1")
    return sampled_df.orderBy("draw", key, label).limit(max_rows)
