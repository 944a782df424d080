"""Exact top-k search by integer inner product, with MaxScore over sharded inverted indexes.

A vector is a row of ``id``, ``terms`` and ``weights``: impact scores of words, or quantised components of an
embedding. Weights may be negative. Each shard is indexed in segments that store every term's minimum and maximum
weight, which bound the term's contribution to a score.

For a query, the terms with the lowest upper bounds that together cannot reach the current k-th score are
non-essential. Only the postings of essential terms are traversed. Non-essential terms are probed, highest bound
first, for the rows that can still reach that score. The per-shard results are then merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    floor,
    forall,
    row_number,
    transform,
)

from roadtally.errors import InvalidRequest

_FIRST_SEGMENT_ROWS = 512
_SEGMENT_GROWTH = 8
_INT64_INFO = np.iinfo(np.int64)
_HITS_SCHEMA = "query_id long, id long, score long"


def quantize(
    df: DataFrame, id_column: str, vector_column: str, scale: int = 1024
) -> DataFrame:
    """Convert dense vectors to ``id``, ``terms`` (the positions) and ``weights`` (``floor(scale * x)``).

    Vectors that are null, or contain a null or non-finite component, are dropped.
    """
    vector = col(vector_column).cast("array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return df.filter(is_finite).select(
        col(id_column).alias("id"),
        transform(vector, lambda _, position: position).alias("terms"),
        transform(vector, lambda x: floor(scale * x)).alias("weights"),
    )


class Postings(NamedTuple):
    """A term's posting list: ascending ``rows`` and their ``weights``. ``rows`` is a slice if it covers every row."""

    rows: np.ndarray | slice
    weights: np.ndarray

    def probe(self, rows: np.ndarray) -> np.ndarray:
        """Return the term's weight in each of ``rows``, or 0 where it is absent."""
        if isinstance(self.rows, slice):
            return self.weights[rows]
        indices = np.minimum(self.rows.searchsorted(rows), len(self.rows) - 1)
        return np.where(self.rows[indices] == rows, self.weights[indices], 0)


class Segment:
    """An inverted index over a batch of vectors, with the minimum and maximum weight of each term."""

    def __init__(self, vectors: pa.RecordBatch, number: type):
        self.ids = vectors["id"].to_numpy()
        terms, weights = (
            vectors[name].flatten().fill_null(0).to_numpy()
            for name in ("terms", "weights")
        )
        rows = np.repeat(
            np.arange(len(vectors)), vectors["terms"].value_lengths().to_numpy()
        )
        order = np.argsort(terms, kind="stable")
        terms, rows = terms[order], rows[order]
        group_starts = np.flatnonzero(
            (np.diff(terms, prepend=0) != 0) | (np.diff(rows, prepend=-1) != 0)
        )
        rows, weights = rows[group_starts], np.add.reduceat(
            weights[order].astype(number), group_starts
        )
        self.terms, starts = np.unique(terms[group_starts], return_index=True)
        self.lowest, self.highest = (
            ufunc.reduceat(weights, starts) for ufunc in (np.minimum, np.maximum)
        )
        self.postings = [
            Postings(
                term_rows if len(term_rows) < len(self.ids) else slice(None),
                term_weights,
            )
            for term_rows, term_weights in zip(
                np.split(rows, starts[1:]), np.split(weights, starts[1:])
            )
        ]

    def rivals(
        self, terms: np.ndarray, weights: np.ndarray, min_score: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the vectors that score at least ``min_score`` for a query."""
        indices = np.searchsorted(self.terms, terms)
        is_indexed = indices < np.searchsorted(self.terms, terms, side="right")
        indices, weights = indices[is_indexed], weights[is_indexed]
        upper_bounds = np.maximum(
            np.maximum(weights * self.lowest[indices], weights * self.highest[indices]),
            0,
        )
        order = np.argsort(upper_bounds, kind="stable")
        sorted_postings = [
            (self.postings[i], weight)
            for i, weight in zip(indices[order].tolist(), weights[order])
        ]
        cumulative_bounds = [0, *np.cumsum(upper_bounds[order]).tolist()]
        n_non_essential = sum(total < min_score for total in cumulative_bounds[1:])

        partial_scores = np.zeros(len(self.ids), self.lowest.dtype)
        for postings, weight in sorted_postings[n_non_essential:]:
            partial_scores[postings.rows] += weight * postings.weights
        rows = np.flatnonzero(
            partial_scores + cumulative_bounds[n_non_essential] >= min_score
        )
        scores = partial_scores[rows]
        for n_remaining in reversed(range(n_non_essential)):
            if not len(rows):
                break
            postings, weight = sorted_postings[n_remaining]
            scores += weight * postings.probe(rows)
            is_competitive = scores + cumulative_bounds[n_remaining] >= min_score
            rows = rows[is_competitive]
            scores = scores[is_competitive]
        return self.ids[rows], scores


def _largest_norm(vectors: pa.RecordBatch) -> float:
    weights = vectors["weights"]
    magnitudes = np.abs(weights.flatten().fill_null(0).to_numpy().astype(float))
    return np.bincount(weights.value_parent_indices().to_numpy(), magnitudes, 1).max()


def _build_segments(vectors: pa.RecordBatch, number: type) -> Iterator[Segment]:
    """Yield segments of increasing size, so that a good pruning threshold is known before most rows are scanned."""
    start, size = 0, _FIRST_SEGMENT_ROWS
    while start < len(vectors):
        yield Segment(vectors[start : start + size], number)
        start, size = start + size, size * _SEGMENT_GROWTH


def _search_shard(
    queries: pa.Table, shard: pa.Table, k: int, skip_own: bool
) -> pa.Table:
    hits = [np.empty((0, 3), np.int64)]
    if len(queries) and len(shard):
        query_batch, vectors = (
            table.combine_chunks().to_batches()[0] for table in (queries, shard)
        )
        dtype = (
            np.int64
            if (_largest_norm(query_batch) + 1) * (_largest_norm(vectors) + 1) < 2**61
            else object
        )
        segments = list(_build_segments(vectors, dtype))
        for query_id, terms, weights in zip(
            query_batch["id"].to_pylist(), query_batch["terms"], query_batch["weights"]
        ):
            terms = terms.values.fill_null(0).to_numpy()
            weights = weights.values.fill_null(0).to_numpy().astype(dtype)
            ids = np.empty(0, np.int64)
            scores = np.empty(0, dtype)
            for segment in segments:
                new_ids, new_scores = segment.rivals(
                    terms, weights, scores[-1] if len(ids) == k else -math.inf
                )
                is_eligible = (new_ids != query_id) | (not skip_own)
                ids = np.append(ids, new_ids[is_eligible])
                scores = np.append(scores, new_scores[is_eligible])
                top_indices = np.lexsort((ids, -scores))[:k]
                ids = ids[top_indices]
                scores = scores[top_indices]
            scores = np.clip(scores, _INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
            hits.append(np.column_stack([np.full(len(ids), query_id), ids, scores]))
    return pa.table(list(np.concatenate(hits).T), names=["query_id", "id", "score"])


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.selectExpr(
        "CAST(id AS BIGINT)",
        "CAST(terms AS ARRAY<BIGINT>)",
        "CAST(weights AS ARRAY<BIGINT>)",
    ).toDF("id", "terms", "weights")
    return typed.filter("id IS NOT NULL AND array_size(terms) = array_size(weights)")


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    skip_own: bool = True,
    shard_rows: int = 32_768,
    block_rows: int = 8192,
) -> DataFrame:
    """Return up to ``k`` highest-scoring vectors per query as ``query_id``, ``rank``, ``id`` and ``score``.

    Ties go to the smaller id, and ``skip_own`` excludes the query's own id. Missing terms and null weights
    count as 0, so vectors of any length can be compared, and an empty one scores 0. Rows with a null id, or
    whose two arrays are null or of unequal length, are dropped. Duplicate rows count once, scores are clamped to
    the int64 range, and other columns are ignored. Each task searches one shard of about ``shard_rows`` vectors
    for one block of about ``block_rows`` queries.
    """
    if k < 1:
        raise InvalidRequest("k must be positive")
    queries = _filter_valid_vectors(queries)
    vectors = _filter_valid_vectors(vectors)
    n_blocks = max(1, math.ceil(queries.count() / block_rows))
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        math.ceil(parallelism / n_blocks), math.ceil(vectors.count() / shard_rows)
    )

    def group_by_cell(df: DataFrame, cells_expr: str) -> DataFrame:
        replicated = df.withColumn("cell", explode(expr(cells_expr).cast("array<int>")))
        return (
            replicated.repartitionById(n_blocks * n_shards, "cell")
            .distinct()
            .groupBy("cell")
        )

    block = f"pmod(xxhash64(id), {n_blocks})"
    shard = f"pmod(xxhash64(id), {n_shards})"
    hits = (
        group_by_cell(
            queries,
            f"transform(sequence(0, {n_shards - 1}), shard -> {block} * {n_shards} + shard)",
        )
        .cogroup(
            group_by_cell(
                vectors,
                f"transform(sequence(0, {n_blocks - 1}), block -> block * {n_shards} + {shard})",
            )
        )
        .applyInArrow(
            lambda query_block, vector_shard: _search_shard(
                query_block, vector_shard, k, skip_own
            ),
            _HITS_SCHEMA,
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return hits.select("query_id", rank.alias("rank"), "id", "score").filter(
        col("rank") <= k
    )
