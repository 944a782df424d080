"""Toxic span detection and document scoring with a token-level linear-chain conditional random field (CRF).

The CRF is trained on token labels, taken from annotated ``spans`` when available. For examples with only a
document-level ``toxic`` label, all tokens in a non-toxic document are labelled non-toxic, and a token in a toxic
document is labelled toxic if the word or its stem is significantly over-represented in toxic documents.

Forward-backward computes each token's marginal probability of being toxic. Consecutive high-probability tokens
form the toxic spans, and the document score is derived from the sum of the marginals, adjusted for text length.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, replace
from itertools import compress, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length

from roadtally.llm import crf
from roadtally.llm.corpus import (
    with_arrow_columns,
    balanced_sample,
    sizes_to_offsets,
    slices_by_size,
    repartition_small_input,
    to_strings,
)

_TOKEN_PATTERN = re.compile(r"\w+")
# Features are slices of the lowercased word: the whole word, its prefixes (used as stems) and its suffix.
_STEM_SLICES = ((0, 64), (0, 3), (0, 4), (0, 5), (0, 6), (0, 7))
_FEATURE_TEMPLATES = (*_STEM_SLICES, (-4, None))
_TOKENS_PER_STEP = 30_000
_CUE_MIN_LIFT = 8.0
_CUE_MIN_LLR = 12.0
_MAX_CUE_COUNT_PER_DOCUMENT = 3
_NEGLIGIBLE_WEIGHT = 0.01
# Under this prior, a single high-probability token makes a text toxic regardless of its length.
_CALIBRATION_PRIOR = np.array([3.0, 0.0, 1.0])
_LABEL_NOISE_RATE = 0.01
_SPAN_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "probability": pa.float64()}
)


@dataclass(frozen=True)
class ToxicityModel:
    """Vocabulary (``values``) and ``weights`` per feature template, plus transition and calibration parameters."""

    values: list[pa.Array]
    weights: list[np.ndarray]
    transitions: np.ndarray
    calibration: np.ndarray


class _Tokens(NamedTuple):
    """The concatenated tokens of a batch of texts, encoded as indices into the ``words`` vocabulary."""

    words: pa.Array
    numbers: np.ndarray
    sizes: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    @property
    def opens(self) -> np.ndarray:
        return np.diff(self.owners, prepend=-1) > 0


def _tokenize(texts: list[str]) -> _Tokens:
    word_to_id = defaultdict(count().__next__)
    ids_by_text = [
        np.fromiter(map(word_to_id.__getitem__, _TOKEN_PATTERN.findall(text)), np.int32)
        for text in texts
    ]
    words = pc.utf8_lower(pa.array(list(word_to_id), pa.string()))
    return _Tokens(
        words,
        np.concatenate([np.empty(0, np.int32), *ids_by_text]),
        np.array(list(map(len, ids_by_text)), int),
    )


def _marginals(model: ToxicityModel, tokens: _Tokens) -> np.ndarray:
    emissions = np.zeros(len(tokens.words))
    for template, values, weights in zip(
        _FEATURE_TEMPLATES, model.values, model.weights
    ):
        feature_ids = pc.index_in(
            pc.utf8_slice_codeunits(tokens.words, *template), values
        )
        emissions += np.append(weights, 0.0)[feature_ids.fill_null(-1).to_numpy()]
    return crf.marginals(emissions[tokens.numbers], tokens.opens, model.transitions)


def _document_features(tokens: _Tokens, marginals: np.ndarray) -> np.ndarray:
    """Build calibration features per document: log-scaled expected toxic token count and length, and an intercept."""
    expected_counts = np.bincount(tokens.owners, marginals, len(tokens.sizes))
    return np.column_stack(
        [
            np.log(expected_counts + 0.1),
            np.log1p(tokens.sizes / 500),
            np.ones(len(expected_counts)),
        ]
    )


def _select_cue_words(
    tokens: _Tokens, toxic: np.ndarray, stems: list[np.ndarray]
) -> np.ndarray:
    """Flag vocabulary words with a stem over-represented in toxic documents, using a likelihood-ratio test.

    Stem counts are capped per document, so repetition within one document does not make a word a cue.
    """
    token_doc_ids = tokens.owners
    is_cue = np.zeros(len(tokens.words), bool)
    for word_to_stem in stems:
        n_stems = int(word_to_stem.max()) + 1
        pairs, occurrences = np.unique(
            token_doc_ids * n_stems + word_to_stem[tokens.numbers], return_counts=True
        )
        doc_ids, stem_ids = np.divmod(pairs, n_stems)
        capped_counts = np.minimum(occurrences, _MAX_CUE_COUNT_PER_DOCUMENT)
        n_toxic, n_clean = (
            np.bincount(stem_ids, capped_counts * mask, n_stems) + 1e-9
            for mask in (toxic[doc_ids], ~toxic[doc_ids])
        )
        base_rate = n_toxic.sum() / (n_toxic.sum() + n_clean.sum())
        total = n_toxic + n_clean
        llr = n_toxic * np.log(n_toxic / (total * base_rate)) + n_clean * np.log(
            n_clean / (total * (1 - base_rate))
        )
        has_min_lift = n_toxic * (1 - base_rate) >= _CUE_MIN_LIFT * n_clean * base_rate
        is_cue |= (has_min_lift & (llr >= _CUE_MIN_LLR))[word_to_stem]
    return is_cue


def _spans_to_tags(text: str, spans: list[dict]) -> list[bool]:
    in_span = np.zeros(len(text), bool)
    for span in spans:
        in_span[span["start"] : span["end"]] = True
    return [
        in_span[token.start() : token.end()].any()
        for token in _TOKEN_PATTERN.finditer(text)
    ]


def _near_dedup_mask(tokens: _Tokens, toxic: np.ndarray) -> np.ndarray:
    """Return a mask keeping one text per label and word-trigram MinHash, which near-duplicates usually share."""
    word_hashes = np.random.default_rng(0).integers(0, 1 << 60, (3, len(tokens.words)))
    first_by_signature = {}
    for index, token_ids in enumerate(
        np.split(tokens.numbers, sizes_to_offsets(tokens.sizes)[1:-1])
    ):
        trigram_hashes = sum(
            hashes[np.roll(token_ids, shift)]
            for shift, hashes in enumerate(word_hashes)
        )
        first_by_signature.setdefault(
            (toxic[index], *np.unique(trigram_hashes)[:2]), index
        )
    return np.isin(np.arange(len(toxic)), list(first_by_signature.values()))


def _calibrate(
    features: np.ndarray, toxic: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a weighted logistic regression with damped Newton steps, regularised towards ``_CALIBRATION_PRIOR``.

    Some texts are labelled toxic without any token-level evidence. Positive labels are discounted by how likely
    they are to be noise; otherwise they would inflate the score of every non-toxic text.
    """
    coefficients = _CALIBRATION_PRIOR.copy()
    for _ in range(100):
        scores = 0.5 + 0.5 * np.tanh(features @ coefficients / 2)
        soft_labels = toxic * scores / (scores + _LABEL_NOISE_RATE * (1 - scores))
        gradient = (
            features.T @ (weights * (scores - soft_labels))
            + coefficients
            - _CALIBRATION_PRIOR
        )
        hessian = (features.T * weights * scores * (1 - scores)) @ features + np.eye(
            len(coefficients)
        )
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1.0, 2 * np.abs(step).max())
    return coefficients


def _fit(examples: pa.Table) -> ToxicityModel:
    """Fit a model to a ``balanced_sample`` with ``text``, ``toxic`` and optionally ``spans``."""
    texts, toxic = to_strings(examples["text"]), np.array(
        examples["toxic"].to_pylist(), bool
    )
    spans = (
        examples["spans"].to_pylist()
        if "spans" in examples.column_names
        else [None] * len(texts)
    )
    tokens = _tokenize(texts)
    if not len(tokens.numbers):
        return ToxicityModel([], [], np.tile([0.0, -30.0], (3, 1)), _CALIBRATION_PRIOR)
    dedup_mask = _near_dedup_mask(tokens, toxic)
    texts, spans, toxic = (
        list(compress(texts, dedup_mask)),
        list(compress(spans, dedup_mask)),
        toxic[dedup_mask],
    )
    tokens = _tokenize(texts)

    encoded = [
        pc.utf8_slice_codeunits(tokens.words, *template).dictionary_encode()
        for template in _FEATURE_TEMPLATES
    ]
    feature_ids = [column.indices.to_numpy() for column in encoded]
    tags = (
        _select_cue_words(tokens, toxic, feature_ids[: len(_STEM_SLICES)])[
            tokens.numbers
        ]
        & toxic[tokens.owners]
    )
    doc_offsets = sizes_to_offsets(tokens.sizes)
    is_start = tokens.opens
    for text, doc_spans, start, end in zip(texts, spans, doc_offsets, doc_offsets[1:]):
        if doc_spans is not None:
            tags[start:end] = _spans_to_tags(text, doc_spans)

    feature_offsets = sizes_to_offsets([len(column.dictionary) for column in encoded])
    features = (np.stack(feature_ids) + feature_offsets[:-1, None]).astype(np.int32)
    doc_slices = slices_by_size(tokens.sizes, _TOKENS_PER_STEP)
    token_slices = [
        slice(doc_offsets[doc_slice.start], doc_offsets[doc_slice.stop])
        for doc_slice in doc_slices
    ]
    batches = [
        crf.LabelledSequences(features[:, tokens.numbers[s]], is_start[s], tags[s])
        for s in token_slices
        if s.start < s.stop
    ]
    weights, transitions = crf.fit(batches, feature_offsets[-1])

    template_weights = np.split(weights, feature_offsets[1:-1])
    keep_masks = [np.abs(w) > _NEGLIGIBLE_WEIGHT for w in template_weights]
    values = [
        column.dictionary.filter(mask) for column, mask in zip(encoded, keep_masks)
    ]
    model = ToxicityModel(
        values,
        [w[mask] for w, mask in zip(template_weights, keep_masks)],
        transitions,
        np.empty(0),
    )
    doc_features = [
        _document_features(batch, _marginals(model, batch))
        for batch in (_tokenize(texts[doc_slice]) for doc_slice in doc_slices)
    ]
    sample_weights = examples["stands_for"].to_numpy()[dedup_mask]
    return replace(
        model,
        calibration=_calibrate(
            np.vstack(doc_features), toxic, sample_weights / sample_weights.min()
        ),
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 2400,
    max_bytes: int = 8 << 20,
) -> ToxicityModel:
    """Train on the full texts of a sample of ``labels`` (``doc_id``, ``toxic`` 0 or 1, optionally ``spans``).

    The sample is class-balanced and stops at ``max_documents``, or after the text that reaches ``max_bytes``.
    Null labels are ignored and texts are deduplicated. With no toxic examples, the model classifies every text
    as non-toxic.
    """
    labels = labels.select(
        "doc_id", col("toxic").cast("boolean"), *({"spans"} & set(labels.columns))
    )
    sample = balanced_sample(labels, "toxic", "doc_id", max_documents)
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .orderBy("draw")
        .limit(max_documents)
    )
    preceding_window = Window.orderBy("draw").rowsBetween(Window.unboundedPreceding, -1)
    preceding_bytes = coalesce(
        F.sum(octet_length("text")).over(preceding_window), lit(0)
    )
    return _fit(
        examples.withColumn("fetched", preceding_bytes)
        .filter(col("fetched") < max_bytes)
        .toArrow()
    )


def _extract_toxic_spans(text: str, marginals: np.ndarray) -> list[dict]:
    boundaries = np.flatnonzero(
        np.diff(marginals >= 0.5, prepend=False, append=False)
    ).tolist()
    token_spans = [token.span() for token in _TOKEN_PATTERN.finditer(text)]
    return [
        {
            "start": token_spans[start][0],
            "end": token_spans[stop - 1][1],
            "probability": marginals[start:stop].max(),
        }
        for start, stop in zip(boundaries[::2], boundaries[1::2])
    ]


def _score_batch(model: ToxicityModel, texts: list[str]) -> list[pa.Array]:
    tokens = _tokenize(texts)
    marginals = _marginals(model, tokens)
    doc_offsets = sizes_to_offsets(tokens.sizes)
    scores = 0.5 + 0.5 * np.tanh(
        _document_features(tokens, marginals) @ model.calibration / 2
    )
    spans = [[] for _ in texts]
    for index in np.unique(tokens.owners[marginals >= 0.5]):
        spans[index] = _extract_toxic_spans(
            texts[index],
            marginals[doc_offsets[index] : doc_offsets[index + 1]].round(9),
        )
    return [
        pa.array(np.where(tokens.sizes > 0, scores.round(9), 0.0)),
        pa.array(spans, pa.list_(_SPAN_TYPE)),
    ]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and the toxic ``spans``, each with code point offsets and a probability.

    Each text is scored as a single sequence regardless of length. Null texts and texts without tokens score 0 and
    have no spans. Rows are scored independently, including duplicates, and existing output columns are overwritten.
    """
    output_schema = (
        "score double, spans array<struct<start: int, end: int, probability: double>>"
    )
    return with_arrow_columns(
        repartition_small_input(docs),
        ["text"],
        output_schema,
        lambda texts: _score_batch(model, to_strings(texts)),
    )
