"""Sorted runs of byte strings: front coding for the shuffle, and a merge that reuses longest common prefixes (LCPs).

The merge is the LCP-aware loser tree of Bingmann, Eberle and Sanders, "Engineering Parallel String Sorting".
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from numpy.lib.stride_tricks import sliding_window_view

from roadtally.llm.corpus import sizes_to_offsets, slices_by_size

_EXHAUSTED = -1
_NO_ROW = -1
_BATCH_BYTES = 1 << 18


class SortedRun(NamedTuple):
    """Ascending ``keys``, each with its LCP length with the previous key (``shared``) and a ``payload`` row."""

    keys: pa.BinaryArray
    shared: np.ndarray
    payload: pa.Table


def unpack_strings(
    strings: pa.BinaryArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``strings`` and the start and end offset of each string."""
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
        offsets[:-1] - offsets[0],
        offsets[1:] - offsets[0],
    )


def _sliding_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Return a view whose row ``n`` is the ``width`` bytes starting at offset ``n``, zero-padded past the end."""
    return sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)


def substrings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.BinaryArray:
    """Extract short, possibly overlapping substrings of ``data``."""
    sizes = (ends - starts).astype(np.int32)
    offsets = sizes_to_offsets(sizes).astype(np.int32)
    columns = np.arange(sizes.max(initial=1), dtype=np.int32)
    windows = _sliding_windows(data, len(columns))
    buffer = pa.allocate_buffer(offsets[-1])
    for batch in slices_by_size(sizes, _BATCH_BYTES):
        batch_data = windows[starts[batch]][columns < sizes[batch, None]]
        np.frombuffer(buffer, np.uint8)[
            offsets[batch.start] : offsets[batch.stop]
        ] = batch_data
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, pa.py_buffer(offsets), buffer]
    )


def serialise_block(table: pa.Table) -> bytes:
    """Serialise a table of integers and byte strings to compressed Parquet bytes."""
    encodings = {
        field.name: (
            "DELTA_LENGTH_BYTE_ARRAY"
            if field.type == pa.binary()
            else "BYTE_STREAM_SPLIT"
        )
        for field in table.schema
    }
    sink = pa.BufferOutputStream()
    pq.write_table(
        table,
        sink,
        compression="zstd",
        compression_level=3,
        column_encoding=encodings,
        use_dictionary=False,
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def deserialise_block(block: bytes) -> pa.Table:
    """Read a table written by ``serialise_block``."""
    return pq.ParquetFile(pa.BufferReader(block)).read(use_threads=False)


def sort(keys: pa.BinaryArray, payload: pa.Table) -> SortedRun:
    """Sort one or more short keys with their payload rows."""
    order = pc.sort_indices(keys)
    keys = keys.take(order)
    data, starts, ends = unpack_strings(keys)
    sizes = ends - starts
    windows = _sliding_windows(data, int(sizes.max()) + 1)
    lcps = np.minimum(sizes[1:], sizes[:-1])
    for batch in slices_by_size(lcps, _BATCH_BYTES):
        is_mismatch = windows[starts[1:][batch]] != windows[starts[batch]]
        is_mismatch[:, -1] = True
        lcps[batch] = np.minimum(lcps[batch], is_mismatch.argmax(axis=1))
    return SortedRun(keys, np.concatenate([[0], lcps]), payload.take(order))


def front_code(run: SortedRun, start: int, stop: int) -> bytes:
    """Serialise rows ``start`` to ``stop`` as a block, omitting the prefix each key shares with the previous key."""
    lcps = np.concatenate([[0], run.shared[start + 1 : stop]]).astype(np.int32)
    data, starts, ends = unpack_strings(run.keys[start:stop])
    rows = run.payload[start:stop].append_column("shared", pa.array(lcps))
    return serialise_block(
        rows.append_column("tail", substrings(data, starts + lcps, ends))
    )


def _loser_tree_merge(
    tables: Sequence[pa.Table],
) -> tuple[pa.BinaryArray, np.ndarray, np.ndarray]:
    """Merge front-coded keys with a loser tree; return the decoded keys, their LCP lengths and source row indices.

    Each node stores the run that lost its last comparison there, and that run's LCP with the winning key. The
    LCPs of all nodes on the path of the key just emitted are relative to that key, as is the front coding of its
    successor. So the longer LCP wins without comparing bytes, and a tie is compared from the end of the LCP.
    """
    n_runs = len(tables)
    offsets = sizes_to_offsets([len(table) for table in tables]).tolist()
    readers = [
        zip(
            table["shared"].to_numpy().tolist(),
            table["tail"].to_numpy(),
            range(offset, offset + len(table)),
        )
        for table, offset in zip(tables, offsets)
    ]

    # Every run starts with an empty sentinel key, so any outcome of the initial tournament is valid.
    heads = [b""] * n_runs
    head_rows = [_NO_ROW] * n_runs
    winners = [0] * n_runs + list(range(n_runs))
    losers = [0] * n_runs
    node_lcps = [0] * n_runs
    for node in range(n_runs - 1, 0, -1):
        winners[node], losers[node] = winners[2 * node], winners[2 * node + 1]
    paths = [
        [leaf >> level for level in range(1, leaf.bit_length())]
        for leaf in range(n_runs, 2 * n_runs)
    ]

    keys, lcps, order = [], [], []
    winner = winners[1]
    lcp = 0
    end_of_run = (_EXHAUSTED, b"", _NO_ROW)
    while lcp != _EXHAUSTED:
        key, row = heads[winner], head_rows[winner]
        if row != _NO_ROW:
            keys.append(key)
            lcps.append(lcp)
            order.append(row)
        lcp, tail, head_rows[winner] = next(readers[winner], end_of_run)
        heads[winner] = key[:lcp] + tail
        for node in paths[winner]:
            node_lcp = node_lcps[node]
            if node_lcp < lcp:
                continue
            if node_lcp > lcp:
                losers[node], winner = winner, losers[node]
                node_lcps[node], lcp = lcp, node_lcp
            elif lcp != _EXHAUSTED:
                winner_key = heads[winner]
                node_key = heads[losers[node]]
                pos = lcp
                try:
                    while winner_key[pos] == node_key[pos]:
                        pos += 1
                    should_swap = node_key[pos] < winner_key[pos]
                except IndexError:
                    should_swap = len(node_key) < len(winner_key)
                node_lcps[node] = pos
                if should_swap:
                    losers[node], winner = winner, losers[node]
    return pa.array(keys, pa.binary()), np.array(lcps), np.array(order)


def merge(blocks: Sequence[bytes]) -> SortedRun:
    """Merge one or more front-coded blocks."""
    tables = [deserialise_block(block) for block in blocks]
    keys, lcps, order = _loser_tree_merge(tables)
    return SortedRun(
        keys,
        lcps,
        pa.concat_tables(tables).drop_columns(["shared", "tail"]).take(order),
    )
