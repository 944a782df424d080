"""Tests for exact substring deduplication, checked against a brute-force sliding-window reference."""

import os.path
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadtally.llm import queries, repeats, sorted_runs
from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    run_sql_spec,
    write_edge_case_corpus,
)


def reference_spans(rows, length):
    seen, spans = set(), []
    for doc_id, text in sorted(set(rows)):
        content = (text or "").encode()
        for start in range(len(content) - length + 1):
            if content[start : start + length] in seen:
                extends_last_span = (
                    spans and spans[-1][0] == doc_id and spans[-1][2] >= start
                )
                spans.append(
                    (
                        doc_id,
                        spans.pop()[1] if extends_last_span else start,
                        start + length,
                    )
                )
            seen.add(content[start : start + length])
    return spans


short_keys = st.lists(st.sampled_from([0, 1, 255]), max_size=6).map(bytes)


@settings(deadline=None, database=None)
@given(st.lists(st.lists(short_keys, min_size=1, max_size=12), min_size=1, max_size=9))
def test_merging_front_coded_runs_sorts_keys_and_computes_common_prefix_lengths(
    key_groups,
):
    runs = [
        sorted_runs.sort(pa.array(keys), pa.table({"own": keys})) for keys in key_groups
    ]
    merged = sorted_runs.merge(
        [sorted_runs.front_code(run, 0, len(run.keys)) for run in runs]
    )
    expected = sorted(key for keys in key_groups for key in keys)
    assert merged.keys.to_pylist() == merged.payload["own"].to_pylist() == expected
    assert merged.shared.tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *expected], expected)
    ]


def test_front_coding_omits_prefix_shared_with_previous_key():
    run = sorted_runs.sort(
        pa.array([b"tram", b"train", b"trains", b"bus"]), pa.table({"n": range(4)})
    )
    block = sorted_runs.deserialise_block(sorted_runs.front_code(run, 1, 4))
    assert block.to_pydict() == {
        "n": [1, 2, 0],
        "shared": [0, 5, 3],
        "tail": [b"train", b"s", b"m"],
    }


@pytest.mark.parametrize(
    "length, run_size, fan_out", [(1, 1000, 256), (12, 150, 3), (45, 10_000, 256)]
)
def test_spans_match_reference_for_any_window_length_run_size_and_fan_out(
    spark, length, run_size, fan_out
):
    rng = random.Random(length)
    parts = [
        "".join(rng.choices("ab\0é", k=rng.randint(1, 2 * length))) for _ in range(12)
    ]
    rows = [
        (doc_id, "".join(rng.choices(parts, k=rng.randint(0, 12))))
        for doc_id in rng.sample(range(-99, 99), 60)
    ]
    assert_rows(
        repeats.find_repeats(documents(spark, rows), length, run_size, fan_out),
        reference_spans(rows, length),
    )


def test_boilerplate_triggers_skew_handling_and_spans_match_reference(spark):
    boilerplate = generate_text(14, "line")[:80]
    rows = [
        (
            n,
            f"{generate_text(15, n % 170)} {boilerplate} {generate_text(15, -n % 190 + 1000)}",
        )
        for n in range(200)
    ]
    docs = documents(spark, rows)
    _, hot_keys = repeats._plan_shuffle(
        docs.selectExpr("doc_id", "binary(text) AS text"), 100, 250, 256
    )
    assert len(hot_keys) > 0
    assert_rows(repeats.find_repeats(docs, run_size=250), reference_spans(rows, 100))


def test_finds_repeats_within_and_across_long_documents(spark):
    long_text = generate_text(60_000, "book")
    rows = [
        (1, long_text + long_text[65_400:65_700]),
        (2, "a" * 300_000),
        (3, long_text[131_000:131_100] + "!" + long_text[:99]),
    ]
    assert_rows(
        repeats.find_repeats(documents(spark, rows)), reference_spans(rows, 100)
    )


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_remove_repeats_preserves_utf8_boundaries_duplicate_rows_and_extra_columns(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr("roadtally.runtime.BROADCAST_MAX_ROWS", broadcast_limit)
    passage = generate_text(40, "passage")
    first = f"ä{passage}é"
    second = f"<Ĥ{passage}è>"
    rows = [
        (1, first),
        (1, first),
        (2, second),
        (None, second),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    deduplicated = repeats.remove_repeats(
        documents(spark, rows, "removed", "n_bytes", "start", "slot")
    )
    expected = [
        (1, first),
        (1, first),
        (2, "<>"),
        (None, second),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    assert_rows(
        deduplicated.select("doc_id", "text", "start"),
        [(*row, "extra") for row in expected],
    )


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_repeats_are_removed_per_text_when_ids_collide(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr("roadtally.runtime.BROADCAST_MAX_ROWS", broadcast_limit)
    old, new, other = (generate_text(40, seed) for seed in ("old", "new", "other"))
    rows = [
        (1, old),
        (2, f"<{old}>{new}"),
        (2, other),
        (2, other),
        (2, None),
        (3, f"({new})"),
        (4, f"[{other}]"),
    ]
    deduplicated = repeats.remove_repeats(
        documents(spark, [*rows, (None, old)], "Number")
    )
    expected = [
        (1, old),
        (2, f"<>{new}"),
        (2, other),
        (2, other),
        (2, None),
        (3, "()"),
        (4, "[]"),
        (None, old),
    ]
    assert_rows(
        deduplicated.select("doc_id", "text", "Number"),
        [(*row, "extra") for row in expected],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(repeats.remove_repeats(documents(spark, [])), [])


def test_repeated_passages_query_matches_sql_spec(spark, tiny_dir, tmp_path):
    data_dir = write_edge_case_corpus(
        tiny_dir, tmp_path, "ä" + "é" * 80, "Ĥ" + "é" * 49 + "è"
    )
    assert_rows(
        queries.repeated_passages(spark, data_dir),
        run_sql_spec(data_dir, "repeated_passages"),
    )
