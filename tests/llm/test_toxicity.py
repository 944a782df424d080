"""Test the CRF against brute-force enumeration and the toxicity tagger on unseen text. Toxic words are synthetic."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from roadtally.llm import crf, queries, toxicity
from tests.builders import frame, read_rows
from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    write_corpus_tables,
    generate_text,
)

TOXIC_WORDS = ("grobfax", "zwerbly", "drozzle")


def enumerate_tag_sequences(emissions, transitions):
    """Map every possible tag sequence for one input to its unnormalised probability."""
    return {
        tags: np.exp(emissions @ tags + transitions[(2, *tags[:-1]), tags].sum())
        for tags in product((0, 1), repeat=len(emissions))
    }


@pytest.mark.parametrize("sizes", [(1,), (2,), (7,), (3, 1, 1, 6, 2)])
def test_marginals_match_brute_force_enumeration(sizes):
    rng = np.random.default_rng(1)
    transitions = rng.normal(0, 2, (3, 2))
    sequences = [rng.normal(0, 3, size) for size in sizes]
    expected = []
    for emissions in sequences:
        weights_by_tags = enumerate_tag_sequences(emissions, transitions)
        expected.extend(
            np.average(
                list(weights_by_tags), axis=0, weights=list(weights_by_tags.values())
            )
        )
    start_mask = np.concatenate([np.arange(size) == 0 for size in sizes])
    assert crf.marginals(
        np.concatenate(sequences), start_mask, transitions
    ) == pytest.approx(expected)


def test_gradients_match_finite_differences_of_negative_log_likelihood():
    rng = np.random.default_rng(2)
    sequences = crf.LabelledSequences(
        rng.integers(0, 4, (2, 7)),
        np.isin(range(7), (0, 4)),
        np.array([0, 1, 1, 0, 1, 0, 0], bool),
    )

    def loss(params):
        emissions = params[:4][sequences.features].sum(axis=0)
        total = 0
        for sequence_slice in (slice(0, 4), slice(4, 7)):
            weights_by_tags = enumerate_tag_sequences(
                emissions[sequence_slice], params[4:].reshape(3, 2)
            )
            total -= np.log(
                weights_by_tags[tuple(sequences.tags[sequence_slice])]
                / sum(weights_by_tags.values())
            )
        return total

    params = rng.normal(size=10)
    numerical_gradients = [
        (loss(params + delta) - loss(params - delta)) / 2e-6
        for delta in 1e-6 * np.eye(10)
    ]
    assert np.append(
        *crf.gradients(sequences, params[:4], params[4:].reshape(3, 2))
    ) == pytest.approx(numerical_gradients, abs=1e-6)


def generate_post(doc_id):
    words = generate_text(80, doc_id).split(" ")
    rng = random.Random(doc_id)
    for _ in range(3 if doc_id % 4 == 0 else 0):
        words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (200, None),
        (None, 1),
        (999, 1),
        (4, 1),
    ]
    docs_df = documents(
        spark, [(n, generate_post(n)) for n in range(201)], "toxic", "draw"
    )
    return toxicity.train_toxicity_model(
        docs_df, frame(spark, labels, doc_id="bigint", toxic="int")
    )


def test_model_trained_on_document_labels_detects_toxic_spans(spark, model):
    rows = [(n, generate_post(n)) for n in range(300, 340)] + [
        (-4, "𠮷 kata, GROBFAX zwerbly! nami drozzle")
    ] * 2
    for row in toxicity.score_toxicity(
        documents(spark, rows, "score", "spans"), model
    ).collect():
        tagged_words = (
            " ".join(row.text[span.start : span.end] for span in row.spans)
            .lower()
            .split()
        )
        assert (row.score >= 0.5) == (row.doc_id % 4 == 0)
        assert len(tagged_words) == (3 if row.doc_id % 4 == 0 else 0) and set(
            tagged_words
        ) <= set(TOXIC_WORDS)


def test_edge_case_texts_are_non_toxic_and_long_text_is_not_truncated(spark, model):
    long_text = generate_text(200_000, "book") + " drozzle"
    scored_df = toxicity.score_toxicity(
        documents(spark, [(None, long_text), *enumerate(EDGE_CASE_TEXTS)]), model
    )
    by_id = {row.doc_id: row for row in scored_df.drop("text").collect()}
    assert [(span.start, span.end) for span in by_id.pop(None).spans] == [
        (len(long_text) - 7, len(long_text))
    ]
    assert all(0 <= row.score < 0.5 and row.spans == [] for row in by_id.values())
    assert by_id[0].score == by_id[1].score == 0


def test_model_trained_on_span_annotations_detects_context_dependent_toxicity(spark):
    rows = [
        (
            n,
            f"{generate_text(9, n)} {'wub snek' if n % 2 else 'snek'} {generate_text(9, -n)} snek",
        )
        for n in range(120)
    ]
    labels = [
        (n, n % 2, [(text.find("wub"), text.find("wub") + 8)] * (n % 2))
        for n, text in rows
    ]
    labels_df = spark.createDataFrame(
        labels, "doc_id long, toxic int, spans array<struct<start: int, end: int>>"
    )
    tagger = toxicity.train_toxicity_model(documents(spark, rows), labels_df)
    text = f"{generate_text(5, 'a')} snek {generate_text(9, 'b')} wub snek {generate_text(5, 'c')}"
    (row,) = toxicity.score_toxicity(documents(spark, [(1, text)]), tagger).collect()
    assert [text[span.start : span.end] for span in row.spans] == ["wub snek"]


def test_model_trained_without_labels_predicts_non_toxic(spark):
    untrained_model = toxicity.train_toxicity_model(
        documents(spark, []), frame(spark, [], doc_id="bigint", toxic="int")
    )
    assert (
        toxicity.score_toxicity(documents(spark, [(1, "drozzle")]), untrained_model)
        .first()
        .score
        < 0.5
    )
    assert_rows(toxicity.score_toxicity(documents(spark, []), untrained_model), [])


def test_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, data_dir, tmp_path
):
    scores = queries.toxicity_scores(spark, data_dir).toArrow()
    predicted = {
        row["doc_id"]: row["predicted"] for row in scores.to_pylist() if row["held_out"]
    }
    labels = read_rows(data_dir, "labels")
    outcomes = [
        (row["toxic"], predicted[row["doc_id"]])
        for row in labels
        if row["doc_id"] in predicted
    ]
    assert outcomes.count((1, 1)) >= 2 * outcomes.count((1, 0)) and outcomes.count(
        (0, 1)
    ) <= 0.03 * len(outcomes)

    flipped_labels = [
        {**row, "toxic": row["toxic"] ^ (row["doc_id"] in predicted)} for row in labels
    ]
    tables = {
        "documents": pq.read_table(f"{data_dir}/documents.parquet"),
        "labels": pa.Table.from_pylist(flipped_labels),
    }
    assert_rows(
        queries.toxicity_scores(spark, write_corpus_tables(tmp_path, **tables)), scores
    )
