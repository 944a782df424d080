"""Language identification: a GRU classifies every byte, and the probabilities are mean-pooled per document.

The full text is processed in consecutive windows, each starting from a fresh hidden state. Texts of any length
can therefore be batched together, and a prediction does not depend on the other texts in its batch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, substring

from roadtally.llm import gru
from roadtally.llm.corpus import (
    with_arrow_columns,
    balanced_sample,
    sizes_to_offsets,
    repartition_small_input,
    to_utf8_bytes,
)

UNDETERMINED = "und"
_WINDOWS_PER_BATCH = 512
_WINDOWS_PER_EXAMPLE = 4


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with its language labels and window size in bytes."""

    languages: tuple[str, ...]
    network: gru.GruWeights
    window: int


def _has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode(errors="replace")))


def _build_byte_windows(
    texts: list[bytes], window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded (time, batch) byte windows and return them with each window's text index."""
    window_counts = [-(-len(text) // window) for text in texts]
    input_ids = np.full(sum(window_counts) * window, gru.PAD, np.int16)
    for text, start in zip(texts, sizes_to_offsets(window_counts) * window):
        input_ids[start : start + len(text)] = np.frombuffer(text, np.uint8)
    return input_ids.reshape(-1, window).T, np.repeat(
        np.arange(len(texts)), window_counts
    )


def train_language_model(
    docs: DataFrame,
    max_documents: int = 4000,
    hidden_size: int = 16,
    window: int = 128,
    steps: int = 160,
) -> LanguageModel:
    """Train the network on ``text`` and ``lang`` from at most ``max_documents`` rows, balanced across languages.

    Each row contributes one excerpt of a few windows from a random offset, which bounds the data collected to the
    driver. Rows with a null ``lang`` or no letters are skipped; a model with no training examples predicts ``und``.
    """
    excerpt_length = _WINDOWS_PER_EXAMPLE * window
    start_pos = expr(
        f"1 + pmod(xxhash64(text), greatest(1, length(text) - {excerpt_length} + 1))"
    ).cast("int")
    excerpts = docs.select(
        "doc_id",
        col("lang").cast("string"),
        substring("text", start_pos, excerpt_length).alias("text"),
    )
    sample = balanced_sample(excerpts, "lang", "doc_id", max_documents).toArrow()
    examples = sorted(
        pair
        for pair in zip(sample["lang"].to_pylist(), to_utf8_bytes(sample["text"]))
        if _has_letter(pair[1])
    )
    if not examples:
        return LanguageModel(
            (), gru.init_weights(1, 1, np.random.default_rng(0)), window
        )
    languages = tuple(dict.fromkeys(lang for lang, _ in examples))
    labels = np.array([languages.index(lang) for lang, _ in examples])
    windows, text_indices = _build_byte_windows([text for _, text in examples], window)
    return LanguageModel(
        languages, gru.fit(windows, labels[text_indices], hidden_size, steps), window
    )


def _labels_to_segments(labels: np.ndarray, languages: tuple[str, ...]) -> list[dict]:
    starts = np.flatnonzero(np.diff(labels, prepend=-1)).tolist()
    ends = [*starts[1:], len(labels)]
    return [
        {"start": start, "end": end, "lang": languages[labels[start]]}
        for start, end in zip(starts, ends)
    ]


def _identify_batch(
    model: LanguageModel, texts: list[bytes], with_segments: bool
) -> list[pa.Array]:
    windows, text_indices = _build_byte_windows(texts, model.window)
    prob_sums = np.zeros((len(texts), len(model.network.bias)))
    labels = np.zeros(windows.T.shape, np.int16)
    for batch_start in range(0, len(text_indices), _WINDOWS_PER_BATCH):
        batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
        byte_probs = gru.predict_proba(
            model.network, np.ascontiguousarray(windows[:, batch])
        )
        np.add.at(prob_sums, text_indices[batch], byte_probs.sum(axis=0).T)
        if with_segments:
            labels[batch] = byte_probs.argmax(axis=1).T

    valid_mask = [bool(model.languages) and _has_letter(text) for text in texts]
    predictions = [
        model.languages[index] if is_valid else UNDETERMINED
        for index, is_valid in zip(prob_sums.argmax(axis=1), valid_mask)
    ]
    scores = np.where(
        valid_mask, prob_sums.max(axis=1) / np.maximum(prob_sums.sum(axis=1), 1e-9), 0.0
    )
    columns = [pa.array(predictions, pa.string()), pa.array(scores)]
    if with_segments:
        starts = np.searchsorted(text_indices, np.arange(len(texts))) * model.window
        segments = [
            (
                _labels_to_segments(
                    labels.ravel()[start : start + len(text)], model.languages
                )
                if is_valid
                else []
            )
            for text, start, is_valid in zip(texts, starts, valid_mask)
        ]
        segment_type = pa.struct(
            {"start": pa.int32(), "end": pa.int32(), "lang": pa.string()}
        )
        columns.append(pa.array(segments, pa.list_(segment_type)))
    return columns


def identify_language(
    docs: DataFrame, model: LanguageModel, with_segments: bool = False
) -> DataFrame:
    """Add ``lang_pred``, the language with the highest mean probability over all bytes, and that mean as ``score``.

    Texts that are null or have no letters get ``und`` with score 0. Ties are broken alphabetically by language.
    ``with_segments`` also adds ``segments``: the contiguous byte ranges with the same predicted language.
    Rows are scored independently and not deduplicated, and existing columns with the output names are replaced.
    """
    output_ddl = "lang_pred string, score double"
    if with_segments:
        output_ddl += ", segments array<struct<start: int, end: int, lang: string>>"
    return with_arrow_columns(
        repartition_small_input(docs),
        ["text"],
        output_ddl,
        lambda texts: _identify_batch(model, to_utf8_bytes(texts), with_segments),
    )
