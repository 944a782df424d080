"""Tests for GRU gradients against finite differences, and for language identification on unseen texts."""

import zlib

import numpy as np
import pytest

from roadtally.llm import gru, language, queries
from tests.builders import read_rows
from tests.compare import assert_rows
from tests.llm.corpora import SYLLABLES, documents, generate_text


def test_cross_entropy_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.GruWeights(
        *(param.astype(float) for param in gru.init_weights(3, 4, rng))
    )
    windows = rng.integers(0, 5, (6, 4))
    labels = np.array([0, 1, 2, 1])
    windows[4:, 1] = gru.PAD

    def compute_loss(weights):
        return -np.log(
            gru.predict_proba(weights, windows)[:, labels, range(4)][windows != gru.PAD]
        ).mean()

    for name, gradient in gru.gradients(network, windows, labels)._asdict().items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(network._replace(**{name: getattr(network, name) + step}))
            for step in (delta, -delta)
        )
        assert (gradient * delta).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-4
        )


def test_predictions_use_bidirectional_context_and_ignore_padding():
    network = gru.init_weights(2, 4, np.random.default_rng(0))
    windows = np.array([[1, 2, 3], [9, 2, 3], [1, 2, 9]]).T
    probs = gru.predict_proba(network, windows)
    assert len(set(probs[1, 0].tolist())) == 3
    padded_probs = gru.predict_proba(
        network, np.pad(windows, ((0, 5), (0, 0)), constant_values=gru.PAD)
    )
    assert padded_probs[:3] == pytest.approx(probs) and not padded_probs[3:].any()


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(60, n, lang), lang)
        for n, lang in enumerate(["ka"] * 90 + list(SYLLABLES) * 20)
    ]
    rows += [
        (-1, generate_text(60, 0, "vö"), None),
        (-2, None, "xx"),
        (None, "123", "yy"),
    ]
    return language.train_language_model(
        documents(spark, rows, "draw"), max_documents=90, window=32, steps=60
    )


def test_classifies_unseen_and_edge_case_texts(spark, model):
    assert model.languages == tuple(sorted(SYLLABLES))
    rows = [(1, generate_text(30, "unseen", lang), lang) for lang in SYLLABLES] * 2
    rows += [(None, text, "und") for text in (None, "", " \n", "12 + 3 = 😀")]
    rows += [(2, generate_text(2000, 1, "ka") + generate_text(60_000, 1, "ру"), "ру")]
    predictions = language.identify_language(
        documents(spark, rows, "score", "LANG_PRED"), model
    )
    actual = predictions.selectExpr(
        "lang_pred", "score > 0.8 AND score <= 1", "score = 0", "lang"
    )
    assert_rows(
        actual, [(lang, lang != "und", lang == "und", lang) for *_, lang in rows]
    )


def test_segments_mark_language_boundaries(spark, model):
    first = generate_text(40, 1, "ka")
    second = generate_text(40, 2, "ру")
    row = language.identify_language(
        documents(spark, [(1, first + second)]), model, with_segments=True
    ).first()
    labels = [
        segment.lang
        for segment in row.segments
        for _ in range(segment.start, segment.end)
    ]
    true_labels = ["ka"] * len(first.encode()) + ["ру"] * len(second.encode())
    assert (
        len(labels) == len(true_labels)
        and np.mean(np.array(labels) == true_labels) > 0.95
    )


def test_training_and_prediction_handle_empty_input(spark):
    untrained_model = language.train_language_model(documents(spark, []))
    assert_rows(language.identify_language(documents(spark, []), untrained_model), [])
    assert (
        language.identify_language(documents(spark, [(1, "kata")]), untrained_model)
        .first()
        .lang_pred
        == "und"
    )


def test_language_predictions_are_accurate_on_held_out_split(spark, data_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_rows(data_dir, "documents")
    }
    rows = queries.language_predictions(spark, data_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in true_labels
    }
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.98
    )
