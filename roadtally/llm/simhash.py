"""Near-duplicate detection using SimHash fingerprints and exact, tiled Hamming distance comparison.

Fingerprints are deduplicated first, then split into tiles by population count. Two tiles are compared, using
XOR and bit counts, only if their population counts differ by no more than the radius. Each task returns a spanning
forest of the edges it finds, so a large cluster of near duplicates is never materialised as all its pairs.

Comparing all tiles is quadratic. A large corpus is therefore first bucketed into overlapping panels of bounded
size, such that any two fingerprints within the radius share a panel; tiles are compared within each panel.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    lit,
    lower,
    lpad,
    sequence,
)
from xxhash import xxh64_intdigest

from roadtally.errors import InvalidRequest
from roadtally.llm.corpus import (
    with_arrow_columns,
    deduplicate_by_doc_id,
    repartition_small_input,
    to_utf8_bytes,
)
from roadtally.operators.graph import label_components
from roadtally.runtime import broadcast_if_small, join_skewed_with_summary, snapshot

HASH_SEED = 42
_BITS = 64
_CELLS_PER_BATCH = 1 << 16


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), 1 << 15):
        bits = np.unpackbits(hashes[start : start + (1 << 15)].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each row's ``doc_id`` and its 64-bit SimHash fingerprint as ``bits``.

    A bit is set if it is set in over half the XXH64 hashes of the text's word shingles. A-Z are lower-cased and
    repeated shingles count each time. A text with fewer than ``shingle_words`` words is one shingle; a null, empty
    or blank text has no bits set.
    """

    def hash_texts(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [_fingerprint(text, shingle_words) for text in to_utf8_bytes(texts)],
                pa.int64(),
            )
        ]

    return with_arrow_columns(
        repartition_small_input(docs.select("doc_id", "text")),
        ["text"],
        "bits long",
        hash_texts,
    ).drop("text")


def blocking_masks(n_fingerprints: int, radius: int, panel_size: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``radius`` match under at least one.

    Of ``radius + m`` disjoint blocks of bits, at least ``m`` must match. The blocks are just wide enough for
    panels of about ``panel_size``. If blocking would save no comparisons, a single zero mask is returned.
    """
    target_bits = math.ceil(math.log2(max(1.0, n_fingerprints / panel_size)))
    for n_matching in range(1, 4):
        width = min(
            math.ceil(target_bits / n_matching), (_BITS - 1) // (radius + n_matching)
        )
        if width * n_matching >= target_bits:
            break
    if math.comb(radius + n_matching, n_matching) >= 2 ** (width * n_matching):
        return [0]
    blocks = [
        ((1 << width) - 1) << (block * width) for block in range(radius + n_matching)
    ]
    return [sum(subset) for subset in combinations(blocks, n_matching)]


def candidate_tile_pairs(
    distinct_df: DataFrame, radius: int, tile_size: int, panel_size: int
) -> DataFrame:
    """Return the tile pairs (``left`` and ``right``, arrays of ``bits``) that may contain a match within ``radius``."""
    masks = array(
        *(
            lit(mask).cast("long")
            for mask in blocking_masks(distinct_df.count(), radius, panel_size)
        )
    )
    bucketed = distinct_df.select("bits", explode(masks).alias("mask")).selectExpr(
        "bits", "xxhash64(mask, bits & mask) AS panel", "bit_count(bits) AS ones"
    )
    # Near duplicates skew a few panels, so split their tiles into enough parts to stay near tile_size.
    skewed_panels = (
        bucketed.groupBy("panel", "ones")
        .count()
        .filter(col("count") > tile_size)
        .groupBy("panel")
        .agg(ceil(F.max("count") / tile_size).alias("parts"))
    )
    tiles = snapshot(
        bucketed.join(broadcast_if_small(snapshot(skewed_panels)), "panel", "left")
        .fillna({"parts": 1})
        .groupBy(
            "panel", "ones", "parts", expr("pmod(xxhash64(bits), parts)").alias("part")
        )
        .agg(collect_list("bits").alias("tile"))
    )
    left_tiles = (
        tiles.withColumn("more_ones", explode(sequence(lit(0), lit(radius))))
        .withColumn(
            "host_part",
            expr("explode(sequence(if(more_ones = 0, part, 0), parts - 1))"),
        )
        .selectExpr(
            "panel", "ones + more_ones AS ones", "host_part AS part", "tile AS left"
        )
    )
    right_tiles = tiles.selectExpr("panel", "ones", "part", "tile AS right")
    return left_tiles.join(right_tiles.hint("merge"), ["panel", "ones", "part"]).select(
        "left", "right"
    )


def _spanning_edges(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Return a spanning forest of the matches between two tiles, with at most one edge per fingerprint."""
    nodes = np.concatenate([left, right])
    root = np.arange(len(nodes))
    batch_rows = max(1, _CELLS_PER_BATCH // len(right))
    for start in range(0, len(left), batch_rows):
        is_match = (
            np.bitwise_count(left[start : start + batch_rows, None] ^ right) <= radius
        )
        if not is_match.any():
            continue
        a, b = np.divmod(np.flatnonzero(is_match), len(right))
        a, b = a + start, b + len(left)
        while (needs_union := (root[a] != root[b]) & (nodes[a] != nodes[b])).any():
            a, b = a[needs_union], b[needs_union]
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while ((grandparent := root[root]) != root).any():
                root = grandparent
    return np.column_stack([nodes, nodes[root]])[nodes != nodes[root]]


def _hex(column: str) -> Column:
    return lower(lpad(F.hex(column), 16, "0"))


def group_fingerprints(
    fingerprints_df: DataFrame,
    radius: int = 4,
    tile_size: int = 8192,
    panel_size: int = 32768,
) -> DataFrame:
    """Return ``doc_id``, the hex ``fingerprint`` and ``component_id`` for each row of ``doc_id`` and ``bits``.

    ``component_id`` is the smallest ``doc_id`` reachable through fingerprints that differ in at most ``radius`` bits.
    ``tile_size`` and ``panel_size`` bound the work per task and do not change the result.
    """
    if not 0 <= radius <= _BITS:
        raise InvalidRequest(f"the radius must lie between 0 and {_BITS}")

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forests = [
                _spanning_edges(
                    *(tile.values.to_numpy().view(np.uint64) for tile in pair), radius
                )
                for pair in zip(*batch.columns)
            ]
            batch_edges = np.unique(np.concatenate(forests), axis=0).view(np.int64)
            yield pa.record_batch({"a": batch_edges[:, 0], "b": batch_edges[:, 1]})

    fingerprints_df = snapshot(fingerprints_df.select("doc_id", "bits"))
    distinct_df = snapshot(
        fingerprints_df.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    )
    edges = candidate_tile_pairs(distinct_df, radius, tile_size, panel_size).mapInArrow(
        compare_tiles, "a long, b long"
    )
    hex_edges = edges.select(_hex("a").alias("a"), _hex("b").alias("b"))
    labelled = snapshot(
        label_components(
            distinct_df.withColumn("fingerprint", _hex("bits")),
            "fingerprint",
            hex_edges,
        )
    )
    component_ids = labelled.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    components = join_skewed_with_summary(labelled, component_ids, "component")
    return fingerprints_df.join(components, "bits").select(
        "doc_id", "fingerprint", "component_id"
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicate rows.

    Texts without words share the fingerprint zero and are matched like any other. A row with a null ``doc_id`` is
    also matched, but never supplies the ``component_id``. Other columns are ignored.
    """
    return group_fingerprints(fingerprints(docs, shingle_words), radius)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep one row, with all its columns, for the smallest id in each group. Rows with a null id are dropped."""
    docs = deduplicate_by_doc_id(docs)
    duplicate_ids = (
        near_duplicate_groups(docs, shingle_words, radius)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return docs.join(broadcast_if_small(snapshot(duplicate_ids)), "doc_id", "left_anti")
