"""Tests for byte-pair encoding, checked against tiktoken and a naive merge implementation."""

import hashlib
import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from roadtally.errors import InvalidRequest
from roadtally.llm import bpe, queries
from roadtally.llm.bpe_merges import PairRanks, merge_piece, merge_pieces
from tests.builders import read_rows
from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    write_edge_case_corpus,
)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary(bpe.read_ranks())


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding(
        "test",
        pat_str=bpe.SPLIT_PATTERN,
        mergeable_ranks=bpe.read_ranks(),
        special_tokens={},
    )


def reference_merge(piece, ranks):
    parts = [bytes([value]) for value in piece]
    while pairs := [
        (ranks[a + b], pos)
        for pos, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        _, pos = min(pairs)
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return [ranks[part] for part in parts]


@pytest.mark.parametrize("seed", range(5))
def test_single_and_batch_merge_pick_leftmost_lowest_rank_pair_first(seed):
    rng = random.Random(seed)

    def generate_word(max_length):
        return bytes(rng.choices(b"ab", k=rng.randint(1, max_length)))

    tokens = dict.fromkeys(
        [
            *(bytes([value]) for value in range(256)),
            *(generate_word(6) for _ in range(40)),
        ]
    )
    ranks = {token: rank for rank, token in enumerate(tokens)}
    pieces = [generate_word(21 + seed) for _ in range(300)]
    expected = [reference_merge(piece, ranks) for piece in pieces]
    assert [merge_piece(piece, PairRanks(ranks)) for piece in pieces] == expected
    merged, counts = merge_pieces(pieces, PairRanks(ranks))
    assert (merged.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


edge_case_fragments = st.sampled_from(
    [
        *" \t\n\r\x0b\x1c\x1f\x85\xa0\u2028\u3000\u200b\ufeff'sStdé²Ⅷ٣9\u0301!😀",
        "'ll",
        "'re",
    ]
)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(edge_case_fragments | st.characters(max_codepoint=0x52F)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, library, texts):
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == [library.encode_ordinary(text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_token_round_trip_query_matches_tiktoken(spark, library, tiny_dir, tmp_path):
    data_dir = write_edge_case_corpus(
        tiny_dir,
        tmp_path,
        "a" * 20_001,
        generate_text(3000, 1, "ру").replace(" ", ""),
        " " * 999,
    )
    expected = []
    for row in read_rows(data_dir, "documents"):
        ids = library.encode_ordinary(row["text"] or "")
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), row["text"] or "")
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert_rows(queries.token_round_trip(spark, data_dir), expected)


def test_spark_round_trip_preserves_all_rows(spark, vocabulary):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(700_000, "book")),
        (1, ""),
    ]
    decoded = bpe.decode(
        bpe.encode(documents(spark, rows, "ids", "decoded"), vocabulary), vocabulary
    )
    assert_rows(
        decoded.select("doc_id", "decoded"),
        [(doc_id, (text or "").encode()) for doc_id, text in rows],
    )
    assert_rows(
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary), []
    )


def test_unknown_ids_decode_to_null(vocabulary):
    ids = pa.array(
        [[64], None, [], [64, None], [64, -5], [10**9]], pa.list_(pa.int32())
    )
    assert vocabulary.decode(ids).to_pylist() == [b"a", None, b"", None, None, None]


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(InvalidRequest):
        bpe.Vocabulary({b"a": 0})
