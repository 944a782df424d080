"""Pack token ids into fixed-length training sequences using best-fit decreasing, and write them as binary files.

Only documents longer than a sequence are split, into full sequences plus a remainder, which avoids both truncation
and unnecessary fragmentation. The corpus is hash-partitioned into shards of bounded size. Each shard is tokenised,
packed and written by a single task, as NumPy files that a trainer can memory-map:

- ``input_ids.npy``: one row per sequence, padded with the end-of-text id;
- ``cu_seqlens.npy``: the cumulative lengths of all segments over the flattened matrix, padding included;
- ``position_resets.npy``: one bit per token (``numpy.packbits`` by row), set where positions restart at 0;
- ``n_tokens.npy``: the number of non-padding tokens in each row.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadtally import storage
from roadtally.errors import InvalidRequest
from roadtally.llm.bpe import SPLIT_PATTERN
from roadtally.llm.corpus import to_strings

INDEX_FOLDER = "index"
# Estimated row size for shard sizing. The fixed overhead is there because empty texts also take up space.
_ROW_BYTES_EXPR = "(coalesce(octet_length(text), 0) + 16)"
_CHUNKS_PER_SHARD = 16
_INDEX_SCHEMA = """
    shard int, row int, n_tokens int, doc_ids array<bigint>, doc_offsets array<bigint>, cu_seqlens array<int>,
    ids_sha256 string
"""


class PackedShard(NamedTuple):
    """The arrays of one shard. Field names match the file names."""

    input_ids: np.ndarray
    cu_seqlens: np.ndarray
    position_resets: np.ndarray
    n_tokens: np.ndarray

    def position_ids(self) -> np.ndarray:
        """Return each token's position within its segment."""
        columns = np.arange(self.input_ids.shape[1])
        resets = np.unpackbits(self.position_resets, axis=1, count=len(columns))
        return columns - np.maximum.accumulate(resets * columns, axis=1)


class _OpenBins:
    """Open bins indexed by free space, using a segment tree that tracks the maximum free space in each subtree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._bins = defaultdict(list)

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most[node] = free_space if self._bins[free_space] else 0
        while node := node >> 1:
            self._most[node] = max(self._most[2 * node], self._most[2 * node + 1])

    def put(self, bin_id: int, free_space: int) -> None:
        self._bins[free_space].append(bin_id)
        self._update(free_space)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``size`` and return ``(bin_id, free_space)``, or ``None`` if no bin fits."""
        if self._most[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < size)
        free_space = node - self._leaves
        bin_id = self._bins[free_space].pop()
        self._update(free_space)
        return bin_id, free_space


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack ``sizes`` (each from 1 to ``capacity``) and return the item indices in each bin. Ties keep input order."""
    bins, open_bins = [], _OpenBins(capacity)
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        bin_id, free_space = open_bins.take_tightest(sizes[item]) or (
            len(bins),
            capacity,
        )
        if bin_id == len(bins):
            bins.append([])
        bins[bin_id].append(item)
        if free_space > sizes[item]:
            open_bins.put(bin_id, free_space - sizes[item])
    return bins


def _pack_shard(
    doc_ids: list[int | None], tokens: list[np.ndarray], length: int, pad_token_id: int
) -> tuple[PackedShard, list[dict]]:
    """Pack documents into a shard and return it with one index record per sequence."""
    chunks = [
        (doc_id, offset, ids[offset : offset + length])
        for doc_id, ids in zip(doc_ids, tokens)
        for offset in range(0, len(ids), length)
    ]
    bins = best_fit_decreasing([len(ids) for *_, ids in chunks], length)
    input_ids = np.full((len(bins), length), pad_token_id, tokens[0].dtype)
    resets = np.zeros(input_ids.shape, bool)
    index_records = []
    for row, items in enumerate(bins):
        row_doc_ids, offsets, segments = zip(*(chunks[item] for item in items))
        bounds = np.cumsum([0, *map(len, segments)])
        input_ids[row, : bounds[-1]] = np.concatenate(segments)
        resets[row, bounds[bounds < length]] = True
        digest = sha256(input_ids[row]).hexdigest()
        index_records.append(
            dict(
                row=row,
                n_tokens=bounds[-1],
                doc_ids=row_doc_ids,
                doc_offsets=offsets,
                cu_seqlens=bounds,
                ids_sha256=digest,
            )
        )
    n_tokens = np.array([record["n_tokens"] for record in index_records], np.int32)
    cu_seqlens = np.append(np.flatnonzero(resets), input_ids.size)
    return (
        PackedShard(input_ids, cu_seqlens, np.packbits(resets, axis=1), n_tokens),
        index_records,
    )


def _chunk_duplicate_rows(docs: DataFrame, chunk_bytes: int) -> DataFrame:
    """Group duplicate rows into chunks of about ``chunk_bytes``, with start offset ``first`` and row count ``copies``."""
    max_copies = f"greatest(1, {chunk_bytes} DIV {_ROW_BYTES_EXPR})"
    counts = docs.groupBy("doc_id", "text").count()
    chunks = counts.withColumn(
        "first", expr(f"explode(sequence(0, count - 1, {max_copies}))")
    )
    return chunks.withColumn("copies", expr(f"least({max_copies}, count - first)"))


def _partition_into_shards(docs: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Repartition by ``shard``, salting heavily duplicated rows to avoid skew. Each row represents ``copies`` rows."""
    id_stats = docs.groupBy("doc_id").agg(
        expr(f"sum{_ROW_BYTES_EXPR} AS size"), expr("count(*) > 1 AS repeated")
    )
    total_bytes, hot_key_bytes = (
        id_stats.selectExpr("sum(size)", "max(size) FILTER (WHERE repeated)")
        .fillna(1)
        .first()
    )
    # Use one shard per core for a small corpus, provided each shard has enough documents to pack efficiently.
    min_shards = min(
        docs.sparkSession.sparkContext.defaultParallelism, total_bytes // (512 * length)
    )
    n_shards = max(math.ceil(total_bytes / shard_bytes), min_shards)
    if hot_key_bytes > shard_bytes:
        rows = _chunk_duplicate_rows(docs, shard_bytes // _CHUNKS_PER_SHARD)
        row_hash = xxhash64("doc_id", "text", "first")
    else:
        rows = docs.withColumn("copies", lit(1))
        row_hash = xxhash64("doc_id", "text")
    shard_id = pmod(row_hash, lit(n_shards)).cast("int")
    return rows.select(
        "doc_id", "text", "copies", shard_id.alias("shard")
    ).repartitionById(n_shards, "shard")


def _shard_file_path(folder: str, shard_id: int, name: str) -> str:
    return f"{folder}/shard-{shard_id:06d}/{name}.npy"


def read_shard(folder: str, shard_id: int) -> PackedShard:
    """Load one shard written by ``write_packed``."""
    arrays = []
    for name in PackedShard._fields:
        with storage.open_file(_shard_file_path(folder, shard_id, name)) as stream:
            arrays.append(np.lib.format.read_array(stream))
    return PackedShard(*arrays)


def write_packed(
    docs: DataFrame,
    folder: str,
    ranks: dict[bytes, int],
    length: int = 2048,
    pattern: str = SPLIT_PATTERN,
    shard_bytes: int = 16 << 20,
) -> DataFrame:
    """Tokenise and pack all documents into a new ``folder``, and return an index with one row per sequence.

    Each sequence is identified by ``shard`` and ``row``. ``doc_ids`` and ``doc_offsets`` give each segment's document
    and starting token offset, ``cu_seqlens`` gives the segment boundaries, and ``ids_sha256`` is the digest of the
    stored row. The index is written last, and task retries are idempotent.

    Every document ends with the end-of-text id (the highest id in ``ranks`` plus one), so null or empty text yields
    only that token. Duplicate rows and rows with a null id are packed normally; other columns are ignored.
    """
    spark = docs.sparkSession
    folder = storage.qualify_path(spark, folder)
    if length < 1 or storage.exists(f"{folder}/{INDEX_FOLDER}"):
        raise InvalidRequest(
            f"packing needs a positive length and a folder without an index: {folder}"
        )
    broadcast_ranks = spark.sparkContext.broadcast(ranks)
    eot_token_id = max(ranks.values()) + 1
    token_dtype = "<u2" if eot_token_id < 1 << 16 else "<u4"
    schema = StructType.fromDDL(_INDEX_SCHEMA)

    def write_shard(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        shard_id = key[0].as_py()
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        encoding = tiktoken.Encoding(
            "packing",
            pat_str=pattern,
            mergeable_ranks=broadcast_ranks.value,
            special_tokens={},
        )
        tokens = [
            np.array([*encoding.encode_ordinary(text), eot_token_id], token_dtype)
            for text in to_strings(table["text"])
        ]
        row_indices = np.repeat(np.arange(len(table)), table["copies"].to_numpy())
        packed, index = _pack_shard(
            table["doc_id"].take(row_indices).to_pylist(),
            [tokens[i] for i in row_indices],
            length,
            eot_token_id,
        )
        for name, array in packed._asdict().items():
            with storage.create_file(
                _shard_file_path(folder, shard_id, name)
            ) as stream:
                np.lib.format.write_array(stream, array)
        return pa.Table.from_pylist(
            [{"shard": shard_id, **record} for record in index], to_arrow_schema(schema)
        )

    sharded = _partition_into_shards(
        docs.select(col("doc_id").cast("long"), "text"), length, shard_bytes
    )
    index = sharded.groupBy("shard").applyInArrow(write_shard, schema)
    index.write.parquet(f"{folder}/{INDEX_FOLDER}")
    return spark.read.schema(schema).parquet(f"{folder}/{INDEX_FOLDER}")
