"""Tests for source mixing, checked against a reference that iteratively redistributes excess shares."""

import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate, cycle

import pytest

from roadtally.llm import mixing, queries
from tests.builders import frame, read_rows
from tests.compare import assert_rows
from tests.llm.corpora import documents, generate_text, write_edge_case_corpus


def reference_targets(sizes, weights):
    targets, remaining = {}, sum(sizes.values())
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
        shares = {
            source: Fraction(remaining * weight, sum(uncapped_weights.values()))
            for source, weight in uncapped_weights.items()
        }
        capped_targets = {
            source: 3 * sizes[source]
            for source, share in shares.items()
            if share > 3 * sizes[source]
        }
        if not capped_targets:
            return targets | shares
        targets, remaining = targets | capped_targets, remaining - sum(
            capped_targets.values()
        )


def test_prefix_sums_accumulate_across_partitions(spark, many_partitions):
    groups = {"hot": range(600), None: range(40), "": range(1)}
    rows = [
        (group, n, n % 7)
        for group, numbers in groups.items()
        for n in reversed(numbers)
    ]
    actual = mixing.prefix_sums(
        frame(spark, rows, group="string", n="int", size="int"),
        ["group"],
        ["n"],
        ["size"],
    )
    expected_sums = list(accumulate((n % 7 for n in range(600)), initial=0))
    assert_rows(actual, [(*row, expected_sums[row[1]]) for row in rows])


def test_each_source_meets_its_target_regardless_of_partitioning(
    spark, data_dir, tmp_path, request
):
    corpus_dir = write_edge_case_corpus(data_dir, tmp_path, generate_text(30, 0))
    docs = {row["doc_id"]: row for row in read_rows(corpus_dir, "documents")}
    word_counts = {
        doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", row["text"] or ""))
        for doc_id, row in docs.items()
    }
    sizes = Counter()
    for doc_id, row in docs.items():
        sizes[row["source"]] += word_counts[doc_id]
    targets = reference_targets(
        sizes, dict(zip([*sorted(sizes.keys() - {None}), None], cycle((1, 2, 3))))
    )
    assert targets[None] == 3 * sizes[None]

    plan = queries.source_mix(spark, corpus_dir).collect()
    assert len(plan) == len(docs)
    for source, target in targets.items():
        rows = [row for row in plan if docs[row.doc_id]["source"] == source]
        assert all(
            (row.size, row.source_size) == (word_counts[row.doc_id], sizes[source])
            for row in rows
        )
        assert all(row.target == pytest.approx(float(target)) for row in rows)
        assert abs(sum(row.taken for row in rows) - target) <= 0.5
        epochs = target // sizes[source]
        assert all(
            epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size
            for row in rows
        )
        assert sum(row.taken % max(row.size, 1) > 0 for row in rows) <= 1

    request.getfixturevalue("many_partitions")
    assert_rows(queries.source_mix(spark, corpus_dir), plan)


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a", "\uffee", "😀", None]
    weights = mixing.cyclic_weights(
        frame(spark, zip(reversed(sources * 2)), source="string"), (1, 2, 3)
    )
    assert_rows(weights, zip(sources, cycle((1.0, 2.0, 3.0))))


def test_apply_mix_repeats_epochs_and_truncates_at_word_boundary(spark):
    long_text = generate_text(100_000, "book")
    rows = [
        (1, " a\tb  c\nd ", "ka", "x"),
        (2, None, "ka", "x"),
        (3, long_text, None, "y"),
        (4, "e f", None, "unweighted"),
    ]
    docs = documents(spark, rows, "size", "taken", "plan", "doc", "words_left")
    weights = frame(
        spark, [("x", 11), ("y", 99_995), ("absent", 5)], source="string", weight="int"
    )
    mixed = mixing.apply_mix(
        docs, mixing.plan_mix(mixing.document_word_counts(docs), weights)
    )
    assert mixed.columns == docs.columns
    expected = [
        (1, rows[0][1]),
        (1, rows[0][1]),
        (1, " a\tb  c"),
        (3, long_text.rsplit(maxsplit=5)[0]),
    ]
    assert_rows(
        mixed.select("doc_id", "text", "size"), [(*row, "extra") for row in expected]
    )


def test_plan_mix_counts_duplicate_rows_and_null_ids(spark):
    rows = [(1, "x", 4), (1, "x", 4), (None, "y", 2), (2, "y", None)]
    sizes = frame(spark, rows, doc_id="bigint", source="string", size="int")
    plan = mixing.plan_mix(
        sizes, frame(spark, [("x", 1), ("y", 1)], source="string", weight="int")
    )
    assert_rows(plan.select("doc_id", "taken"), [(1, 4), (1, 1), (None, 5), (2, 0)])


def test_empty_input_returns_empty_plan(spark):
    sizes = mixing.document_word_counts(documents(spark, []))
    assert_rows(mixing.plan_mix(sizes, mixing.cyclic_weights(sizes, (1, 2, 3))), [])
