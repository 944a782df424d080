"""Byte-level byte-pair encoding (BPE) and decoding using the ranks in a ``.tiktoken`` file.

Texts are pre-tokenised with a regex, and each distinct piece in a batch is merged once (see ``bpe_merges``), with
no shuffle. The vocabulary is serialised with each task; its size depends only on the ranks file.
"""

from __future__ import annotations

import os
from base64 import b64decode
from collections import defaultdict
from itertools import count, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from roadtally.errors import InvalidRequest, MissingInput
from roadtally.llm.bpe_merges import PairRanks, merge_piece, merge_pieces
from roadtally.llm.corpus import (
    with_arrow_columns,
    sizes_to_offsets,
    repartition_small_input,
    to_strings,
)

# Pre-tokenisation pattern of the public 50k byte-level vocabularies. Merges never cross piece boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

_BATCH_BYTES = 4 << 20
_VECTORISED_MERGE_BYTES = 1 << 16
_MIN_VECTORISED_PIECES = 24


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read the token-to-id mapping from a ranks file, by default ``DEFAULT_RANKS_FILE`` in ``TOKENIZER_DIR``."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise MissingInput("give the path of a ranks file or set TOKENIZER_DIR")
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
    with open(path, "rb") as ranks_file:
        return {
            b64decode(token): int(rank)
            for token, rank in map(bytes.split, filter(bytes.strip, ranks_file))
        }


class Vocabulary:
    """BPE ranks, a split pattern and the lookup tables for encoding and decoding. There are no special tokens."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise InvalidRequest(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = ranks
        self._pattern = regex.compile(pattern)
        self._pairs = PairRanks(ranks)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 2)], pa.binary()
        )

    def _encode_pieces(self, pieces: list[bytes]) -> pa.ListArray:
        """Encode each piece. Pieces in the vocabulary map directly to an id; the rest are grouped by length and merged."""
        piece_ids = np.array([self._ranks.get(piece, -1) for piece in pieces], np.int64)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        order = np.argsort(np.where(piece_ids < 0, sizes, 0), kind="stable")
        tokens = [piece_ids[piece_ids >= 0]]
        token_counts = [np.ones_like(tokens[0])]
        for size, bucket in groupby(
            map(pieces.__getitem__, order[len(tokens[0]) :].tolist()), len
        ):
            bucket, batch_size = list(bucket), max(1, _VECTORISED_MERGE_BYTES // size)
            for batch in (
                bucket[start : start + batch_size]
                for start in range(0, len(bucket), batch_size)
            ):
                if len(batch) >= _MIN_VECTORISED_PIECES:
                    batch_tokens, batch_counts = merge_pieces(batch, self._pairs)
                else:
                    piece_tokens = [merge_piece(piece, self._pairs) for piece in batch]
                    batch_tokens = np.concatenate(piece_tokens)
                    batch_counts = list(map(len, piece_tokens))
                tokens.append(batch_tokens)
                token_counts.append(batch_counts)
        offsets = sizes_to_offsets(np.concatenate(token_counts))
        return pa.ListArray.from_arrays(
            offsets, np.concatenate(tokens).astype(np.int32)
        ).take(np.argsort(order))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. A null text gives an empty list."""
        piece_to_index = defaultdict(count().__next__)
        indices_by_text = [
            np.fromiter(
                map(
                    piece_to_index.__getitem__,
                    self._pattern.findall(text, concurrent=False),
                ),
                np.int32,
            )
            for text in to_strings(texts)
        ]
        distinct_encodings = self._encode_pieces(
            [piece.encode() for piece in piece_to_index]
        )
        encodings = distinct_encodings.take(
            np.concatenate([np.empty(0, np.int32), *indices_by_text])
        )
        return pa.ListArray.from_arrays(
            encodings.offsets.take(sizes_to_offsets(list(map(len, indices_by_text)))),
            encodings.values,
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if the list is null or contains a null or unknown id."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        offsets = sizes_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, with_decoded: bool = False
) -> DataFrame:
    """Tokenise the full ``text`` into ``ids``. With ``with_decoded``, also add the round-tripped bytes as ``decoded``.

    Null and empty texts give an empty list, and special tokens are treated as ordinary text. Pairs of equal rank
    merge leftmost first. Rows are not deduplicated, and existing columns with the output names are replaced.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = vocabulary.encode(texts)
        return [ids, vocabulary.decode(ids)] if with_decoded else [ids]

    output_ddl = "ids array<int>, decoded binary" if with_decoded else "ids array<int>"
    return with_arrow_columns(
        repartition_small_input(docs), ["text"], output_ddl, encode_batch, _BATCH_BYTES
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``decoded``, the bytes decoded from ``ids``; null for a null list or any null or unknown id."""
    return with_arrow_columns(
        df, ["ids"], "decoded binary", lambda ids: [vocabulary.decode(ids)]
    )
