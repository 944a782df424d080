"""Edge-case tests for each corpus pipeline stage, and an end-to-end test from documents to token ids."""

import hashlib

import pytest
import tiktoken

import corpus_pipeline
from roadtally.llm import bpe
from tests.builders import read_rows
from tests.compare import assert_rows
from tests.llm.corpora import DOCUMENTS_SCHEMA, documents, generate_text

CONFLICTING_COLUMNS = (
    "score",
    "lang_pred",
    "bits",
    "removed",
    "size",
    "taken",
    "ids",
    "decoded",
)
LONG_TEXT = generate_text(30_000, "book")


def apply_stage(spark, stage, rows):
    result = stage(spark, documents(spark, rows, *CONFLICTING_COLUMNS), "")
    assert result.dtypes == documents(spark, []).dtypes
    return result


def test_drops_texts_with_undetermined_language_and_fills_missing_labels(spark):
    rows = [
        (n, generate_text(50, n, lang), lang)
        for n, lang in enumerate(["ka", "ру"] * 10)
    ]
    edge_case_rows = [
        (20, None, "ka"),
        (21, "", "ka"),
        (22, "1 + 1", "ka"),
        (None, LONG_TEXT, None),
        rows[0],
    ]
    filtered = apply_stage(
        spark, corpus_pipeline.keep_known_languages, rows + edge_case_rows
    )
    assert_rows(
        filtered.select("doc_id", "text", "lang"),
        [*rows, rows[0], (None, LONG_TEXT, "ka")],
    )


def test_unlabelled_corpus_drops_only_texts_without_letters(spark):
    rows = [
        (1, generate_text(50, 1)),
        (2, generate_text(50, 2, "ру")),
        (3, None),
        (4, "1 + 1"),
    ]
    filtered = apply_stage(spark, corpus_pipeline.keep_known_languages, rows)
    assert_rows(filtered.select("doc_id", "lang"), [(1, None), (2, None)])


def test_keeps_one_document_per_near_duplicate_group(spark):
    rows = [
        (3, LONG_TEXT),
        (2, LONG_TEXT + " end"),
        (2, LONG_TEXT + " end"),
        (5, None),
        (4, ""),
        (6, "kata"),
        (None, "nami"),
    ]
    assert_rows(
        apply_stage(spark, corpus_pipeline.drop_near_copies, rows).select("doc_id"),
        zip([2, 4, 6]),
    )


def test_removes_repeated_passages_and_drops_emptied_documents(spark):
    rows = [
        (1, LONG_TEXT),
        (1, LONG_TEXT),
        (2, f"<{LONG_TEXT[500:900]}>"),
        (3, LONG_TEXT[:100]),
        (4, None),
        (5, ""),
        (None, LONG_TEXT[:100]),
    ]
    deduplicated = apply_stage(
        spark, corpus_pipeline.cut_repeated_passages, rows
    ).select("doc_id", "text", "n_chars")
    expected = [(1, LONG_TEXT, len(LONG_TEXT))] * 2 + [
        (2, "<>", 2),
        (4, None, None),
        (5, "", 0),
        (None, LONG_TEXT[:100], 100),
    ]
    assert_rows(deduplicated, expected)


def test_sources_are_resampled_to_their_weights(spark):
    rows = [
        (1, LONG_TEXT, "ka", "big"),
        (2, "a b"),
        (2, "a b"),
        (3, None),
        (4, ""),
        (None, "c"),
    ]
    mixed = apply_stage(spark, corpus_pipeline.mix_sources, rows).select(
        "doc_id", "text", "n_chars"
    )
    truncated = LONG_TEXT.rsplit(maxsplit=4)[0]
    assert_rows(mixed, [(1, truncated, len(truncated)), *[(2, "a b", 3)] * 3])


def test_every_row_is_encoded(spark):
    rows = [(1, LONG_TEXT), (2, "a b"), (2, "a b"), (3, None), (None, "")]
    encoded = corpus_pipeline.encode_tokens(
        spark, documents(spark, rows, *CONFLICTING_COLUMNS), ""
    )
    expected = [
        (doc_id, hashlib.sha256((text or "").encode()).hexdigest(), True)
        for doc_id, text in rows
    ]
    assert_rows(
        encoded.selectExpr("doc_id", "decoded_sha256", "n_tokens = size(ids)"), expected
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input_returns_no_rows(spark, stage):
    assert_rows(
        stage(spark, spark.createDataFrame(DOCUMENTS_SCHEMA.empty_table()), ""), []
    )


def test_output_tokens_decode_to_deduplicated_corpus(spark, tiny_dir):
    tokenizer = tiktoken.Encoding(
        "test",
        pat_str=bpe.SPLIT_PATTERN,
        mergeable_ranks=bpe.read_ranks(),
        special_tokens={},
    )
    input_texts = {
        row["doc_id"]: row["text"] for row in read_rows(tiny_dir, "documents")
    }
    rows = corpus_pipeline.run(spark, tiny_dir).collect()
    output_doc_ids = {row.doc_id for row in rows}
    assert (
        len(input_texts) / 2
        < len(output_doc_ids)
        == len({input_texts[doc_id] for doc_id in output_doc_ids})
        < len(rows)
    )
    for row in rows:
        original_chars = iter(input_texts[row.doc_id])
        assert all(
            character in original_chars
            for character in tokenizer.decode(row.ids, errors="strict")
        )
