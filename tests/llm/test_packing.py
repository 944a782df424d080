"""Tests for sequence packing, checked against a linear best-fit search and by reading the shards back."""

import hashlib
from collections import defaultdict
from itertools import pairwise

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from roadtally.errors import InvalidRequest
from roadtally.llm import bpe, packing, queries
from tests.builders import read_rows
from tests.compare import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text

END_OF_TEXT = 50256


@settings(deadline=None, database=None)
@given(
    st.integers(1, 33).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n), max_size=60))
    )
)
def test_best_fit_decreasing_matches_linear_search(case):
    capacity, sizes = case
    loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in loads if load + size <= capacity), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + size)
    bins = packing.best_fit_decreasing(sizes, capacity)
    assert sorted(item for items in bins for item in items) == list(range(len(sizes)))
    assert sorted(sum(sizes[item] for item in items) for items in bins) == sorted(loads)


def test_equal_sizes_preserve_input_order():
    assert packing.best_fit_decreasing([2, 5, 2, 2, 2], 7) == [[1, 0], [2, 3, 4]]


def read_stored_segments(output_dir, index, seq_length):
    """Yield each segment's document id, offset and token ids, validating the shard arrays against the index."""
    rows_by_shard = defaultdict(list)
    for row in index.orderBy("row").collect():
        rows_by_shard[row.shard].append(row)
    for shard_id, rows in rows_by_shard.items():
        shard = packing.read_shard(output_dir, shard_id)
        assert shard.input_ids.shape == (len(rows), seq_length)
        bounds = set()
        for row, ids, positions, n_tokens in zip(
            rows, shard.input_ids, shard.position_ids(), shard.n_tokens
        ):
            ends = [*row.cu_seqlens, seq_length]
            bounds |= {row.row * seq_length + end for end in ends}
            assert positions.tolist() == [
                n for start, end in pairwise(ends) for n in range(end - start)
            ]
            assert n_tokens == row.n_tokens == ends[-2] and set(ids[n_tokens:]) <= {
                END_OF_TEXT
            }
            assert hashlib.sha256(ids.tobytes()).hexdigest() == row.ids_sha256
            for doc_id, offset, (start, end) in zip(
                row.doc_ids, row.doc_offsets, pairwise(ends)
            ):
                yield doc_id, offset, ids[start:end].tolist()
        assert shard.cu_seqlens.tolist() == sorted(bounds)


def reference_segments(rows, seq_length):
    tokenizer = tiktoken.Encoding(
        "test",
        pat_str=bpe.SPLIT_PATTERN,
        mergeable_ranks=bpe.read_ranks(),
        special_tokens={},
    )
    for doc_id, text in rows:
        ids = [*tokenizer.encode_ordinary(text or ""), END_OF_TEXT]
        yield from (
            (doc_id, offset, ids[offset : offset + seq_length])
            for offset in range(0, len(ids), seq_length)
        )


def test_stores_each_token_once_for_edge_case_and_oversized_documents(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "kata"),
        (-1, generate_text(20_000, 0)),
        (-2, " a" * 63),
        (-3, " a" * 64),
    ]
    rows += [(100 + n % 90, generate_text(n % 90, n % 90)) for n in range(100)]
    docs = documents(spark, rows, "shard", "row")
    ranks = bpe.read_ranks()
    index = packing.write_packed(
        docs, str(tmp_path / "a"), ranks, length=64, shard_bytes=40_000
    )
    assert index.select("shard").distinct().count() > 1
    assert_rows(
        read_stored_segments(str(tmp_path / "a"), index, 64),
        reference_segments(rows, 64),
    )

    assert_rows(
        packing.write_packed(
            docs.repartition(3), str(tmp_path / "b"), ranks, 64, shard_bytes=40_000
        ),
        index,
    )
    with pytest.raises(InvalidRequest):
        packing.write_packed(docs, str(tmp_path / "a"), ranks)


def test_packed_sequences_cover_corpus_with_little_padding(spark, data_dir, tmp_path):
    index = queries.packed_sequences(spark, data_dir, str(tmp_path))
    rows = [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]
    assert_rows(
        read_stored_segments(str(tmp_path), index, 2048), reference_segments(rows, 2048)
    )
    assert index.groupBy().avg("n_tokens").first()[0] > 0.99 * 2048


def test_empty_input_returns_empty_index(spark, tmp_path):
    assert_rows(
        packing.write_packed(documents(spark, []), str(tmp_path), bpe.read_ranks()), []
    )


def test_heavily_duplicated_row_does_not_skew_shards(spark, tmp_path):
    rows = (
        [(None, generate_text(30, "crowd"))] * 1001
        + [(n, generate_text(30, n)) for n in range(200)]
        + [(7, None)] * 2
    )
    index = packing.write_packed(
        documents(spark, rows), str(tmp_path), bpe.read_ranks(), 256, shard_bytes=40_000
    )
    segments = index.selectExpr("shard", "explode(doc_ids) AS doc_id")
    assert_rows(segments.select("doc_id"), [(doc_id,) for doc_id, _ in rows])
    assert (
        segments.groupBy("shard").count().filter(f"count > {len(rows) / 3}").isEmpty()
    )
