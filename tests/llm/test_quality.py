"""Tests for text quality statistics and adaptive thresholds."""

from roadtally.llm import quality, queries
from tests.builders import frame, read_rows
from tests.compare import assert_rows
from tests.llm.corpora import (
    documents,
    generate_text,
    run_sql_spec,
    write_edge_case_corpus,
)


def test_base_rules_match_sql_spec(spark, tiny_dir, tmp_path):
    eight_gram = "a b c d e f g h"
    repeated_nine_gram = f"{eight_gram} i {generate_text(42, 0)} {eight_gram} i"
    texts = [
        "a " * 8,
        "a " * 9,
        f"{eight_gram}\n{eight_gram}\n\n \n \n{eight_gram}\r",
        repeated_nine_gram,
        repeated_nine_gram[:-1] + "j",
        "#*$%&|<>!",
    ]
    data_dir = write_edge_case_corpus(
        tiny_dir,
        tmp_path,
        *texts,
        generate_text(19, 1),
        generate_text(20, 1),
        generate_text(50_000, 2) + "a " * 999,
    )
    evaluated = queries.quality_verdicts(spark, data_dir)
    assert_rows(
        evaluated.drop("kept", "outliers"), run_sql_spec(data_dir, "base_quality_rules")
    )
    assert evaluated.filter("base_failed AND kept").isEmpty()


def test_rejects_low_quality_and_keeps_clean_documents(spark, data_dir):
    quality_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(data_dir, "labels")
    }
    evaluated = (
        queries.quality_verdicts(spark, data_dir).filter("NOT base_failed").collect()
    )
    clean_passed, low_quality_passed = (
        [row.kept for row in evaluated if quality_labels.get(row.doc_id) == label]
        for label in (1, 0)
    )
    assert sum(clean_passed) >= 0.99 * len(clean_passed) and sum(
        low_quality_passed
    ) <= 0.05 * len(low_quality_passed)


def test_outliers_are_detected_per_source(spark):
    def generate_markup_text(seed):
        return generate_text(200, seed).replace(" ", " #", 100)

    rows = [(n, generate_text(200, n), "ka", None) for n in range(60)]
    rows += [(100 + n, generate_markup_text(n), "ka", "wiki") for n in range(60)]
    edge_cases = [
        (-1, "ka", None),
        (-2, "ka", "wiki"),
        (-3, None, None),
        (-3, None, None),
        (None, "ka", None),
    ]
    rows += [
        (doc_id, generate_markup_text("same"), lang, source)
        for doc_id, lang, source in edge_cases
    ]
    rows += [(-4, generate_text(200, "loud").upper(), "ka", "rare source")]
    docs = documents(spark, rows, "words", "lines", "kept", "symbols")
    evaluated = quality.evaluate_quality(docs)
    assert evaluated.count() == len(rows)
    expected_rejected = [(-1, ["symbols"]), (None, ["symbols"]), (-4, ["capitals"])]
    assert_rows(
        evaluated.filter("NOT kept").select("doc_id", "outliers"), expected_rejected
    )
    filtered = (
        quality.filter_quality(docs).filter("doc_id < 0").select("doc_id", "kept")
    )
    assert_rows(filtered, [(-2, "extra"), (-3, "extra"), (-3, "extra")])


def test_rows_with_duplicate_or_null_ids_are_filtered_independently(spark):
    clean_text = generate_text(100, "clean")
    rows = [
        (1, clean_text),
        (1, clean_text),
        (1, "too short"),
        (1, None),
        (None, clean_text),
        (None, ""),
    ]
    filtered = quality.filter_quality(documents(spark, rows, "rejected"))
    assert_rows(
        filtered.select("doc_id", "text"),
        [(1, clean_text), (1, clean_text), (None, clean_text)],
    )


def test_threshold_bounds_are_inclusive(spark):
    signals = [quality.Signal("height", "value", 1.0, two_sided=True)]
    values = [10.0] * 60 + [6.9, 7.0, 13.0, 13.1]
    statistics = frame(spark, zip(values), value="double").selectExpr(
        "value", "'ka' AS lang", "false AS base_failed"
    )
    thresholds = quality.adaptive_thresholds(statistics, ["lang"], signals)
    assert_rows(thresholds, [("ka", (7.0, 13.0))])
    evaluated = quality.apply_thresholds(statistics, thresholds, ["lang"], signals)
    assert_rows(evaluated.filter("NOT kept").select("value"), [(6.9,), (13.1,)])


def test_empty_input_returns_no_rows(spark):
    assert_rows(quality.evaluate_quality(documents(spark, [])), [])
