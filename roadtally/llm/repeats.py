"""Exact substring deduplication using a distributed merge sort of suffixes.

A window is any ``length`` consecutive bytes of one text. It is repeated if the same bytes also occur earlier:
in a document with a smaller id, or at a smaller offset in the same document.

Sorting a suffix for every byte would shuffle the corpus ``length`` times. Instead, each window selects an anchor
based only on its content (a minimizer), so equal windows have their anchors at the same offset, and adjacent
windows usually share one. Only the suffixes at anchors are sorted, each with the few preceding bytes (``before``)
that its windows cover. This sparse suffix array finds every repeat, and equality never relies on a hash.

1. Tasks sort bounded runs of suffixes, partition them by bucket and emit them front-coded. A suffix's bucket is
   derived from its first bytes (the seed, which lies inside all its windows) and is prepended to its sort key.
2. Reducers merge their runs with a loser tree. With more buckets than ``fan_out`` this takes several
   shuffles, which keeps runs long and trees small at any corpus size.
3. In each merged bucket, the longest common prefix (LCP) lengths identify equal windows.

Identical suffixes are deduplicated after every sort and merge, so duplicates never accumulate in one task. To
handle skew from a seed that is very frequent in different contexts, each of its windows is sorted as a separate
suffix and partitioned by a hash of all its bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
)

from roadtally.errors import InvalidRequest
from roadtally.llm import sorted_runs
from roadtally.llm.corpus import (
    with_arrow_columns,
    add_document_key,
    sizes_to_offsets,
    deduplicate_by_doc_id,
    slices_by_size,
    repartition_small_input,
    to_utf8_bytes,
)
from roadtally.llm.sorted_runs import SortedRun, substrings, unpack_strings
from roadtally.runtime import is_broadcastable, snapshot

_BUCKET_BYTES = 4
_WINDOWS_PER_BATCH = 1 << 16
_SAMPLES_PER_RUN = 256
_SEED_SLOTS = 1 << 22
_MESSAGE_SCHEMA = "slot int, is_run boolean, block binary"


@dataclass(frozen=True)
class _ShuffleLayout:
    """Settings for extracting suffixes and routing them to ``ways ** levels`` buckets in ``levels`` shuffles."""

    length: int
    run_size: int
    ways: int = 1
    levels: int = 1

    @property
    def seed(self) -> int:
        return max(1, self.length // 5)

    @property
    def buckets(self) -> int:
        return self.ways**self.levels


def _find_anchors(text: bytes, layout: _ShuffleLayout) -> np.ndarray:
    """Return one (start, anchor, end) column for each group of consecutive windows that share an anchor."""
    n_seeds = len(text) - layout.seed + 1
    seeds_per_window = layout.length - layout.seed + 1
    prefixes = np.ndarray(n_seeds, "<u8", text + bytes(7), strides=1) << np.uint64(
        8 * max(0, 8 - layout.seed)
    )
    hashes = prefixes * np.uint64(0x9E3779B97F4A7C15) & np.uint64(0xFFFFFFFF << 32)
    hashes |= np.arange(n_seeds, dtype=np.uint64)
    width = 1
    while width < seeds_per_window:
        step = min(width, seeds_per_window - width)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width += step
    anchors = hashes.astype(np.uint32)
    bounds = np.concatenate(
        [[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, [len(anchors)]]
    )
    return np.array(
        [bounds[:-1], anchors[bounds[:-1]], bounds[1:] + (layout.length - 1)]
    )


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[tuple[int, int, bytes]]:
    """Split texts into bounded chunks that overlap so that each window lies in exactly one chunk."""
    for batch in batches:
        for doc_id, value in zip(batch["doc_id"].to_pylist(), batch["text"]):
            text = value.as_py() or b""
            for offset in range(0, len(text) - length + 1, _WINDOWS_PER_BATCH):
                yield doc_id, offset, text[
                    offset : offset + _WINDOWS_PER_BATCH + length - 1
                ]


def _extract_suffixes(
    chunks: list[tuple[int, int, bytes, np.ndarray]],
) -> pa.RecordBatch:
    doc_ids, offsets, texts, anchor_spans = zip(*chunks)
    counts = [spans.shape[1] for spans in anchor_spans]
    local_spans = np.concatenate(anchor_spans, axis=1)
    starts, anchors, ends = local_spans + np.repeat(
        sizes_to_offsets(list(map(len, texts)))[:-1], counts
    )
    data = np.frombuffer(b"".join(texts), np.uint8)
    position_columns = {
        "doc_id": np.repeat(doc_ids, counts),
        "start": np.repeat(offsets, counts) + local_spans[0],
    }
    content_columns = {
        "suffix": substrings(data, anchors, ends),
        "before": substrings(data, starts, anchors),
    }
    return pa.record_batch(content_columns | position_columns)


def _iter_suffix_batches(
    batches: Iterator[pa.RecordBatch], layout: _ShuffleLayout
) -> Iterator[pa.RecordBatch]:
    """Yield batches of about ``run_size`` rows: each anchor's ``suffix``, ``before`` bytes and their ``start``."""
    chunks, n_suffixes = [], 0
    for doc_id, offset, text in _split_into_chunks(batches, layout.length):
        anchor_spans = _find_anchors(text, layout)
        chunks.append((doc_id, offset, text, anchor_spans))
        n_suffixes += anchor_spans.shape[1]
        if n_suffixes >= layout.run_size:
            yield _extract_suffixes(chunks)
            chunks, n_suffixes = [], 0
    if chunks:
        yield _extract_suffixes(chunks)


def _hash_partition(
    strings: pa.BinaryArray, n_bytes: int, n_partitions: int
) -> np.ndarray:
    """Assign each string to one of ``n_partitions`` by hashing its first ``n_bytes``."""
    data, starts, _ = unpack_strings(strings)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(n_bytes):
        hashes = (hashes + data[offset:][starts]) * np.uint64(0xD1342543DE82EF95)
    return (hashes >> np.uint64(32)).astype(np.int64) % n_partitions


def _plan_shuffle(
    texts: DataFrame, length: int, run_size: int, fan_out: int
) -> tuple[_ShuffleLayout, np.ndarray]:
    """Return the shuffle layout and the hash slots of hot seeds, which would fill a large share of a bucket.

    Counts are estimated by sampling one in every ``stride`` suffixes. They affect partitioning, never the result.
    """
    base_layout = _ShuffleLayout(length, run_size)
    stride = max(1, run_size // _SAMPLES_PER_RUN)

    def sample_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds, n_seen = [], 0
        for _, _, text in _split_into_chunks(batches, length):
            anchors = _find_anchors(text, base_layout)[1]
            seeds += [
                text[anchor : anchor + base_layout.seed]
                for anchor in anchors[-n_seen % stride :: stride]
            ]
            n_seen += len(anchors)
        yield pa.record_batch(
            {
                "slot": _hash_partition(
                    pa.array(seeds, pa.binary()), base_layout.seed, _SEED_SLOTS
                )
            }
        )

    counts = snapshot(
        texts.mapInArrow(sample_seeds, "slot long")
        .groupBy("slot")
        .agg((count("*") * stride).alias("n"))
    )
    total = counts.agg(F.sum("n")).first()[0] or 0
    hot_slots = (
        counts.where(col("n") > run_size / 4 + 2 * total / _SEED_SLOTS)
        .select("slot")
        .toArrow()
    )
    n_buckets = max(
        texts.sparkSession.sparkContext.defaultParallelism, math.ceil(total / run_size)
    )
    levels = max(1, math.ceil(math.log(n_buckets, fan_out)))
    return (
        _ShuffleLayout(length, run_size, math.ceil(n_buckets ** (1 / levels)), levels),
        hot_slots["slot"].to_numpy(),
    )


def _merge_spans(doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Table:
    """Merge adjacent or overlapping spans within each document."""
    order = np.lexsort((starts, doc_ids))
    doc_ids = doc_ids[order]
    starts = starts[order]
    ends = ends[order]
    doc_offsets = np.unique(doc_ids, return_inverse=True)[1] << 32
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (doc_offsets + starts)[1:] > np.maximum.accumulate(
        doc_offsets + ends
    )[:-1]
    max_ends = np.maximum.reduceat(ends, np.flatnonzero(is_new_span))
    return pa.table(
        {"doc_id": doc_ids[is_new_span], "start": starts[is_new_span], "end": max_ends}
    )


def _deduplicate_suffixes(run: SortedRun) -> tuple[SortedRun, pa.Table]:
    """Keep the earliest suffix for each key and ``before`` value, and return the duplicates as repeated spans."""
    # Arrow's and NumPy's allocators would otherwise each retain the memory just freed by the sort or merge.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    sizes = pc.binary_length(run.keys).to_numpy()
    is_duplicate = run.shared == sizes
    rows = np.flatnonzero(is_duplicate | np.roll(is_duplicate, -1))
    candidates = run.payload.take(rows).append_column(
        "key", pa.array(np.cumsum(~is_duplicate[rows]))
    )
    tie_order = pc.sort_indices(
        candidates,
        [(name, "ascending") for name in ("key", "before", "doc_id", "start")],
    )
    candidates = candidates.take(tie_order)
    is_duplicate[rows[1:]] &= pc.equal(
        candidates["before"][1:], candidates["before"][:-1]
    ).to_numpy()
    duplicates = candidates.filter(is_duplicate[rows])
    starts = duplicates["start"].to_numpy()
    ends = (
        starts
        + pc.binary_length(duplicates["before"]).to_numpy()
        + sizes[is_duplicate]
        - _BUCKET_BYTES
    )
    order = np.arange(len(sizes))
    order[rows] = rows[tie_order]
    deduped = SortedRun(
        run.keys.filter(~is_duplicate),
        run.shared[~is_duplicate],
        run.payload.take(order[~is_duplicate]),
    )
    return deduped, _merge_spans(duplicates["doc_id"].to_numpy(), starts, ends)


def _build_message(slot: int, is_run: bool, block: bytes) -> pa.RecordBatch:
    return pa.record_batch(
        {"slot": pa.array([slot], pa.int32()), "is_run": [is_run], "block": [block]}
    )


def _partition_run(
    run: SortedRun, layout: _ShuffleLayout, level: int, source_slot: int
) -> Iterator[pa.RecordBatch]:
    """Split a run into up to ``ways`` bucket ranges and route each to a slot within its range."""
    width = layout.ways ** (layout.levels - level)
    buckets = unpack_strings(pc.binary_slice(run.keys, 0, _BUCKET_BYTES))[0].view(">u4")
    slots, starts = np.unique(
        buckets // width * width + source_slot % width, return_index=True
    )
    for slot, (start, stop) in zip(
        slots.tolist(), pairwise([*starts.tolist(), len(buckets)])
    ):
        yield _build_message(slot, True, sorted_runs.front_code(run, start, stop))


def _explode_windows(
    keys: pa.BinaryArray, payload: pa.Table, layout: _ShuffleLayout
) -> Iterator[pa.RecordBatch]:
    """Expand the given suffixes into one suffix row per window."""
    suffixes = pc.binary_replace_slice(keys, 0, _BUCKET_BYTES, b"")
    data, starts, ends = unpack_strings(
        pc.binary_join_element_wise(payload["before"].combine_chunks(), suffixes, b"")
    )
    counts = ends - starts - layout.length + 1
    for batch in slices_by_size(counts, layout.run_size):
        rows = np.repeat(np.arange(batch.start, batch.stop), counts[batch])
        offsets = np.arange(len(rows)) - np.searchsorted(rows, rows)
        pos = starts[rows] + offsets
        position_columns = {
            "doc_id": payload["doc_id"].to_numpy()[rows],
            "start": payload["start"].to_numpy()[rows] + offsets,
        }
        content_columns = {
            "suffix": substrings(data, pos, pos + layout.length),
            "before": substrings(data, pos, pos),
        }
        yield pa.record_batch(content_columns | position_columns)


def _sort_and_partition(
    suffixes: pa.RecordBatch,
    layout: _ShuffleLayout,
    partition_key_bytes: int,
    hot_slots: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Bucket suffixes by their first ``partition_key_bytes``, sort by bucket and content, and emit shuffle messages."""
    buckets = _hash_partition(
        suffixes["suffix"], partition_key_bytes, layout.buckets
    ).astype(">u4")
    bucket_prefixes = pa.array(
        buckets.view(f"S{_BUCKET_BYTES}"), pa.binary(_BUCKET_BYTES)
    ).cast(pa.binary())
    keys = pc.binary_join_element_wise(bucket_prefixes, suffixes["suffix"], b"")
    run, spans = _deduplicate_suffixes(
        sorted_runs.sort(keys, pa.table(suffixes.drop_columns("suffix")))
    )
    source_slot = crc32(buckets) % layout.buckets
    yield _build_message(source_slot, False, sorted_runs.serialise_block(spans))
    if len(hot_slots):
        seeds = pc.binary_slice(run.keys, _BUCKET_BYTES, _BUCKET_BYTES + layout.seed)
        is_hot = np.isin(_hash_partition(seeds, layout.seed, _SEED_SLOTS), hot_slots)
        for windows in _explode_windows(
            run.keys.filter(is_hot), run.payload.filter(is_hot), layout
        ):
            yield from _sort_and_partition(
                windows, layout, layout.length, hot_slots[:0]
            )
        if is_hot.all():
            return
        run = sorted_runs.sort(run.keys.filter(~is_hot), run.payload.filter(~is_hot))
    yield from _partition_run(run, layout, 1, source_slot)


def _merge_messages(messages: pa.Table) -> tuple[SortedRun | None, pa.Table]:
    """Merge and deduplicate the runs sent to one slot, and collect the repeated spans found so far."""
    blocks = messages["block"]
    spans = [
        sorted_runs.deserialise_block(block)
        for block in blocks.filter(pc.invert(messages["is_run"])).to_pylist()
    ]
    run = None
    if runs := blocks.filter(messages["is_run"]).to_pylist():
        run, duplicate_spans = _deduplicate_suffixes(sorted_runs.merge(runs))
        spans.append(duplicate_spans)
    return run, pa.concat_tables(spans)


def _find_repeated_windows(run: SortedRun, layout: _ShuffleLayout) -> pa.Table:
    """Return the spans of the windows in a merged bucket that duplicate an earlier window.

    Two windows are equal if they have the same bytes before their anchors and their suffixes lie in the same
    LCP interval: a range of the sorted order whose common prefixes all extend to the end of the windows.
    """
    length = layout.length
    lcp = run.shared - _BUCKET_BYTES
    shares_seed = lcp >= layout.seed
    rows = np.flatnonzero(shares_seed | np.roll(shares_seed, -1))
    payload = run.payload.take(rows)
    corpus_order = np.lexsort((payload["start"], payload["doc_id"]))
    payload = payload.take(corpus_order)
    suffix_lengths = (
        pc.binary_length(run.keys).to_numpy()[rows[corpus_order]] - _BUCKET_BYTES
    )
    before_data, before_starts, before_ends = unpack_strings(
        payload["before"].combine_chunks()
    )
    before_lengths = before_ends - before_starts

    # Equal windows have the same anchor offset, so compare windows one offset at a time.
    context_ids = np.zeros(len(rows), np.int64)
    max_offsets = np.full(len(rows), -1)
    min_offsets = np.full(len(rows), length)
    for offset in range(before_lengths.max(initial=-1) + 1):
        active = np.flatnonzero(before_lengths >= offset)
        if offset:
            context_ids[active] = pd.factorize(
                context_ids[active] << 8 | before_data[before_ends[active] - offset]
            )[0]
        active = active[suffix_lengths[active] >= length - offset]
        interval_ids = np.cumsum(lcp[rows] < length - offset)[corpus_order[active]]
        repeated = active[
            pd.Index(interval_ids << 32 | context_ids[active]).duplicated()
        ]
        max_offsets[repeated], min_offsets[repeated] = offset, np.minimum(
            min_offsets[repeated], offset
        )

    found = max_offsets >= 0
    anchors = (payload["start"].to_numpy() + before_lengths)[found]
    return _merge_spans(
        payload["doc_id"].to_numpy()[found],
        anchors - max_offsets[found],
        anchors - min_offsets[found] + length,
    )


def _merge_and_repartition(
    messages: DataFrame, layout: _ShuffleLayout, level: int
) -> DataFrame:
    """Merge each slot's messages and repartition the result into narrower bucket ranges."""

    def merge_slot(key: tuple[pa.Scalar], slot_messages: pa.Table) -> pa.Table:
        slot = key[0].as_py()
        run, spans = _merge_messages(slot_messages)
        run_messages = _partition_run(run, layout, level, slot) if run else ()
        return pa.Table.from_batches(
            [
                _build_message(slot, False, sorted_runs.serialise_block(spans)),
                *run_messages,
            ]
        )

    return (
        messages.repartitionById(layout.buckets, "slot")
        .groupBy("slot")
        .applyInArrow(merge_slot, _MESSAGE_SCHEMA)
    )


def find_repeats(
    docs: DataFrame, length: int = 100, run_size: int = 200_000, fan_out: int = 256
) -> DataFrame:
    """Return the maximal spans (``doc_id``, ``start``, ``end``, in UTF-8 bytes) covered by repeated windows.

    Windows never cross documents, may overlap their earlier occurrence, and are matched against the original input.
    Null, empty and short texts have no windows. For a duplicated ``doc_id``, the last text in byte order is used;
    rows with a null ``doc_id`` are ignored. A task holds about ``run_size`` suffixes from about ``fan_out`` runs;
    neither setting changes the result.
    """
    if length < 1 or run_size < 1 or fan_out < 2:
        raise InvalidRequest(
            "length and run_size must be positive, and fan_out at least 2"
        )
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("binary"))
    texts = repartition_small_input(deduplicate_by_doc_id(texts))
    layout, hot_slots = _plan_shuffle(texts, length, run_size, fan_out)
    hot_slots_broadcast = docs.sparkSession.sparkContext.broadcast(hot_slots)

    def sort_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes in _iter_suffix_batches(batches, layout):
            yield from _sort_and_partition(
                suffixes, layout, layout.seed, hot_slots_broadcast.value
            )

    def find_bucket_spans(slot_messages: pa.Table) -> pa.Table:
        run, spans = _merge_messages(slot_messages)
        return (
            pa.concat_tables([spans, _find_repeated_windows(run, layout)])
            if run
            else spans
        )

    # A retried task must produce the same runs, since some reducers may have read its first attempt's output.
    messages = texts.sortWithinPartitions("doc_id").mapInArrow(
        sort_locally, _MESSAGE_SCHEMA
    )
    for level in range(2, layout.levels + 1):
        messages = _merge_and_repartition(messages, layout, level)
    buckets = messages.repartitionById(layout.buckets, "slot").groupBy("slot")
    spans = buckets.applyInArrow(find_bucket_spans, "doc_id long, start long, end long")

    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", when(col("start") <= prev_max_end, 0).otherwise(1))
        .withColumn("span", F.sum("opens").over(doc_window))
        .groupBy("doc_id", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("span")
    )


def remove_repeats(
    docs: DataFrame, length: int = 100, as_bytes: bool = False
) -> DataFrame:
    """Remove the ``find_repeats`` spans from ``text``, adding them as ``removed`` and the original size as ``n_bytes``.

    Every row is returned, and duplicate rows get the same result. Different texts with the same id are separate
    documents, ordered by ``add_document_key``. Other columns pass through unless they share an added column's name.

    A span may begin or end inside a multi-byte character. With ``as_bytes``, ``text`` becomes the exact remaining
    bytes (empty for null); otherwise the whole character is dropped, and null stays null.
    """

    def remove_spans(texts: pa.Array, removed: pa.Array) -> list[pa.Array]:
        cleaned = []
        for text, spans in zip(to_utf8_bytes(texts), removed.to_pylist()):
            bounds = [
                0,
                *(bound for span in spans for bound in span.values()),
                len(text),
            ]
            parts = [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
            cleaned.append(
                b"".join(parts)
                if as_bytes
                else "".join(part.decode(errors="ignore") for part in parts)
            )
        null_mask = None if as_bytes else texts.is_null().to_numpy(zero_copy_only=False)
        return [
            pa.array(cleaned, pa.binary() if as_bytes else pa.string(), mask=null_mask)
        ]

    docs, doc_key = add_document_key(docs.drop("removed"))
    spans = snapshot(
        find_repeats(docs.select(col(doc_key).alias("doc_id"), "text"), length)
    )
    sorted_spans = sort_array(collect_list(struct("start", "end")))
    removed = spans.groupBy(col("doc_id").alias(doc_key)).agg(
        sorted_spans.alias("removed")
    )
    annotated = (
        repartition_small_input(docs)
        .join(
            broadcast(removed) if is_broadcastable(spans) else removed, doc_key, "left"
        )
        .drop(doc_key)
    )
    annotated = annotated.withColumns(
        {
            "removed": coalesce("removed", array()),
            "n_bytes": coalesce(octet_length("text"), lit(0)).cast("long"),
        }
    )
    return with_arrow_columns(
        annotated,
        ["text", "removed"],
        f"text {'binary' if as_bytes else 'string'}",
        remove_spans,
    )
