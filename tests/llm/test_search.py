"""Tests for MaxScore top-k search, checked against brute-force scoring of all pairs."""

import math
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from roadtally.llm import queries, search
from tests.compare import assert_rows
from tests.llm.corpora import write_corpus_tables, run_sql_spec

VECTORS_SCHEMA = "id long, terms array<long>, weights array<long>"


def reference_top_k(query_vectors, vectors, k):
    for query_id, terms, weights in query_vectors:
        query = dict(zip(terms, weights))
        scored = {
            (
                -sum(query.get(term, 0) * weight for term, weight in zip(*entries)),
                candidate_id,
            )
            for candidate_id, *entries in vectors
            if candidate_id != query_id
        }
        yield from (
            (query_id, rank, candidate_id, -neg_score)
            for rank, (neg_score, candidate_id) in enumerate(sorted(scored)[:k], 1)
        )


@pytest.mark.parametrize(
    "lowest, shard_rows, block_rows", [(1, 32_768, 8192), (-3, 2000, 9)]
)
def test_sparse_top_k_with_ties_matches_reference_for_any_shard_and_block_size(
    spark, lowest, shard_rows, block_rows
):
    rng = random.Random(3)
    vectors = []
    for vector_id in rng.sample(range(-9000, 9000), 9000):
        terms = rng.sample(range(-5, 25), rng.randint(0, 6))
        vectors.append((vector_id, terms, [rng.randint(lowest, 3) for _ in terms]))
    query_vectors = [
        *vectors[:25],
        (10**6, [99], [1]),
        (10**6 + 1, list(range(25)), [-1] * 25),
    ]
    dfs_with_duplicates = (
        spark.createDataFrame(rows + rows[:40], VECTORS_SCHEMA)
        for rows in (query_vectors, vectors)
    )
    input_dfs = (
        df.selectExpr("*", "1 AS cell", "1 AS score") for df in dfs_with_duplicates
    )
    assert_rows(
        search.top_k(*input_dfs, 5, True, shard_rows, block_rows),
        reference_top_k(query_vectors, vectors, 5),
    )


def test_prunes_rows_matching_only_non_essential_terms():
    columns = {
        "id": [1, 2, 3, 4],
        "terms": [[7], [7, 8], [8], [8, 8]],
        "weights": [[2], [1, 10], [9], [5, 6]],
    }
    ids, scores = search.Segment(pa.record_batch(columns), np.int64).rivals(
        np.array([7, 8]), np.array([1, 1]), 11
    )
    assert (ids.tolist(), scores.tolist()) == ([2, 4], [11, 11])


def test_top_k_handles_small_inputs_malformed_vectors_and_overflow(spark):
    rows = [(1, [0], [2**62]), (2, [0], [4]), (3, [0], [3]), (4, [0], [None])]
    rows += [(None, [0], [1]), (5, None, None), (6, [0], [1, 2])]
    vectors = spark.createDataFrame(rows, VECTORS_SCHEMA)
    actual = search.top_k(vectors.filter("id = 2"), vectors, skip_own=False)
    assert_rows(
        actual, [(2, 1, 1, 2**63 - 1), (2, 2, 2, 16), (2, 3, 3, 12), (2, 4, 4, 0)]
    )
    assert_rows(search.top_k(vectors, vectors.limit(0)), [])
    assert_rows(search.top_k(vectors.limit(0), vectors), [])


def test_nearest_embeddings_query_matches_sql_spec(spark, data_dir, tmp_path):
    base_embeddings = pq.read_table(
        f"{data_dir}/embeddings.parquet", columns=["vec_id", "embedding"]
    )
    vector = base_embeddings["embedding"][0].as_py()
    edge_cases = [
        None,
        [],
        [0.0] * 64,
        vector,
        vector,
        vector[:9],
        [math.nan] * 64,
        [*vector[1:], None],
        [-math.inf, *vector[1:]],
    ]
    extra_embeddings = pa.table(
        [range(-100 * len(edge_cases), 0, 100), edge_cases],
        schema=base_embeddings.schema,
    )
    corpus_dir = write_corpus_tables(
        tmp_path, embeddings=pa.concat_tables([base_embeddings, extra_embeddings])
    )
    assert_rows(
        queries.nearest_embeddings(spark, corpus_dir),
        run_sql_spec(corpus_dir, "nearest_embeddings"),
    )
