"""Tests for SimHash near-duplicate grouping, checked against brute-force comparison of all pairs."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from roadtally.llm import queries, simhash
from tests.builders import frame, read_rows
from tests.compare import assert_rows
from tests.llm.corpora import documents, generate_text, write_edge_case_corpus


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(fingerprints, radius=4):
    component_ids = {}
    for root_id in sorted(fingerprints):
        stack = [] if root_id in component_ids else [root_id]
        while stack:
            bits = fingerprints[stack.pop()]
            neighbours = [
                other_id
                for other_id in fingerprints.keys() - component_ids
                if (bits ^ fingerprints[other_id]).bit_count() <= radius
            ]
            component_ids |= dict.fromkeys(neighbours, root_id)
            stack += neighbours
    return [
        (doc_id, f"{bits:016x}", component_ids[doc_id])
        for doc_id, bits in fingerprints.items()
    ]


def signed_fingerprint_frame(spark, fingerprints):
    rows = (
        (doc_id, bits - (bits >> 63 << 64)) for doc_id, bits in fingerprints.items()
    )
    return frame(spark, rows, doc_id="bigint", bits="bigint")


@pytest.mark.parametrize("tile_size, panel_size", [(8192, 32768), (7, 32768), (20, 40)])
def test_groups_chains_and_dense_clusters_for_any_tile_and_panel_size(
    spark, tile_size, panel_size
):
    rng = random.Random(5)

    def flip_random_bits(bits, n):
        return bits ^ sum(1 << bit for bit in rng.sample(range(64), n))

    values = [0, 0, 0b1111, 0b1111_1111, 0b11111 << 20, 2**64 - 1, 2**63 - 1]
    for _ in range(400):
        values.append(flip_random_bits(values[-1], rng.choice([0, 3, 4, 4, 4, 5, 30])))
    centre = rng.getrandbits(64)
    values += [flip_random_bits(centre, rng.randint(1, 5)) for _ in range(300)]
    fingerprints = dict(zip(rng.sample(range(-1000, 1000), len(values)), values))
    assert_rows(
        simhash.group_fingerprints(
            signed_fingerprint_frame(spark, fingerprints), 4, tile_size, panel_size
        ),
        reference_groups(fingerprints),
    )


def test_prunes_tile_pairs_when_popcount_difference_exceeds_radius(spark):
    fingerprints = {popcount: 2**popcount - 1 for popcount in (3, 7, 12)}
    pairs = simhash.candidate_tile_pairs(
        signed_fingerprint_frame(spark, fingerprints), 4, 100, 100
    ).selectExpr("left[0]", "right[0]")
    assert_rows(pairs, [(7, 7), (7, 127), (127, 127), (4095, 4095)])


@pytest.mark.parametrize("n_fingerprints", [10, 10**6, 10**9, 10**11, 10**15])
def test_blocking_masks_cover_all_pairs_within_hamming_distance_four(n_fingerprints):
    masks = simhash.blocking_masks(n_fingerprints, 4, 32768)
    mask_sets_per_bit = {
        frozenset(mask for mask in masks if mask >> bit & 1) for bit in range(64)
    }
    assert all(
        len(frozenset().union(*affected_mask_sets)) < len(masks)
        for affected_mask_sets in combinations(mask_sets_per_bit, 4)
    )


def test_near_duplicates_query_matches_reference(spark, tiny_dir, tmp_path):
    data_dir = write_edge_case_corpus(
        tiny_dir, tmp_path, "One TWO three", "ÉA b c d e", generate_text(40_000, "long")
    )
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in read_rows(data_dir, "documents")
    }
    assert_rows(
        queries.near_duplicates(spark, data_dir), reference_groups(fingerprints)
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(3000, 1)
    other_text = generate_text(3000, 2)
    rows = [
        (5, text),
        (3, text.upper() + " more"),
        (4, other_text),
        (4, other_text),
        (None, other_text),
        (8, None),
        (7, ""),
    ]
    deduplicated = simhash.drop_near_duplicates(
        documents(spark, rows, "bits", "component_id")
    )
    assert_rows(
        deduplicated.select("doc_id", "bits", "component_id"),
        [(doc_id, "extra", "extra") for doc_id in (3, 4, 7)],
    )


def test_grouping_preserves_duplicate_rows_and_null_ids(spark):
    rows = [(2, "a b"), (2, "a b"), (None, "a b"), (None, "c")]
    groups = simhash.near_duplicate_groups(documents(spark, rows)).drop("fingerprint")
    assert_rows(groups, [(2, 2), (2, 2), (None, 2), (None, None)])


def test_empty_input_returns_no_groups(spark):
    assert_rows(simhash.near_duplicate_groups(documents(spark, [])), [])
