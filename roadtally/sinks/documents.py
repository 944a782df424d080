"""Write any number of rows to single JSON files, for consumers that cannot read a directory of part files.

Spark range-partitions and sorts the rows if needed, and each task serialises and compresses its own partition. The
only sequential step is copying those bytes into each file, one bounded segment at a time and one task per file.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from typing import NamedTuple

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    lit,
    regexp_extract,
    to_json,
)

from roadtally import storage
from roadtally.runtime import get_shared_folder

_SEGMENT_SCHEMA = """
    path string, member string, task int, place int, spool string, start bigint, length bigint,
    plain_size bigint, checksum bigint, shift bigint
"""
_CLOSING_BRACKETS = {"[": "]", "{": "}"}

# A gzip header with no file name or timestamp, and the empty final block of a deflate stream.
_GZIP_HEADER = b"\x1f\x8b\x08\x00\x00\x00\x00\x00\x00\xff"
_DEFLATE_END = b"\x03\x00"

# The CRC-32 modulus and the polynomials 1 and x^8, in reflected form (constant term in the most significant bit).
_CRC_MODULUS = 0xEDB88320
_CRC_ONE = 1 << 31
_CRC_BYTE = 1 << 23


class _Chunk(NamedTuple):
    """A chunk of file bytes. Compressed chunks include gzip trailer metadata to avoid decompressing them later."""

    data: bytes
    plain_size: int = 0
    checksum: int = 0
    shift: int = _CRC_ONE


def json_value(value: Column | str) -> Column:
    """Serialise any value, including null, to a JSON string."""
    return regexp_extract(
        to_json(array(value), {"ignoreNullFields": "false"}), r"(?s)^\[(.*)\]\z", 1
    )


def json_entry(key: Column | str, value: Column | str) -> Column:
    """Serialise a key and value to a JSON ``"key":value`` pair."""
    return concat(json_value(key), lit(":"), json_value(value))


def _crc_multiply(left: int, right: int) -> int:
    product = 0
    for bit in reversed(range(32)):
        product ^= right * (left >> bit & 1)
        right = right >> 1 ^ _CRC_MODULUS * (right & 1)
    return product


def _crc_shift(n_bytes: int) -> int:
    """Return the factor to multiply a CRC by before XORing it with the CRC of the next ``n_bytes`` bytes."""
    shift = _CRC_ONE
    for bit in f"{n_bytes:b}":
        shift = _crc_multiply(
            _crc_multiply(shift, shift), _CRC_BYTE if bit == "1" else _CRC_ONE
        )
    return shift


def _encode_chunk(path: str, text: str) -> _Chunk:
    """Encode ``text``, compressing it for ``.gz`` paths. Chunks of the same file can be concatenated in any order."""
    uncompressed = text.encode()
    if not uncompressed or not path.endswith(".gz"):
        return _Chunk(uncompressed)
    compressor = zlib.compressobj(wbits=-zlib.MAX_WBITS)
    compressed = compressor.compress(uncompressed) + compressor.flush(zlib.Z_SYNC_FLUSH)
    return _Chunk(
        compressed,
        len(uncompressed),
        zlib.crc32(uncompressed),
        _crc_shift(len(uncompressed)),
    )


def _spool_segments(
    folder: str, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    spool_path = f"{folder}/{uuid.uuid4().hex}"
    partition_id = TaskContext.get().partitionId()
    segments = []
    with storage.create_file(spool_path) as stream:
        for batch in batches:
            for (path, member), items in batch.groupby(["path", "member"], sort=False)[
                "item"
            ]:
                data, *metadata = _encode_chunk(
                    path, ",".join(filter(None, items.tolist()))
                )
                segments.append(
                    (
                        path,
                        member,
                        partition_id,
                        len(segments),
                        spool_path,
                        stream.tell(),
                        len(data),
                        *metadata,
                    )
                )
                stream.write(data)
    if segments:
        yield pd.DataFrame(segments)


def _iter_chunks(path: str, segments: pd.DataFrame) -> Iterator[_Chunk]:
    sorted_segments = segments.sort_values(
        ["member_order", "task", "place"]
    ).itertuples()
    pending_text = "{"
    for member, member_segments in groupby(
        sorted_segments, lambda segment: segment.member
    ):
        pending_text += member
        for index, segment in enumerate(
            segment for segment in member_segments if segment.length
        ):
            yield _encode_chunk(path, "," if index else pending_text)
            with storage.open_file(segment.spool) as stream:
                yield _Chunk(
                    stream.read_at(segment.length, segment.start),
                    segment.plain_size,
                    segment.checksum,
                    segment.shift,
                )
            pending_text = ""
        pending_text += _CLOSING_BRACKETS.get(member[-1], "") + ","
    yield _encode_chunk(path, pending_text[:-1] + "}")


def _as_gzip(chunks: Iterator[_Chunk]) -> Iterator[bytes]:
    """Wrap deflated chunks in a single gzip member, because browsers reject multi-member files."""
    checksum = size = 0
    yield _GZIP_HEADER
    for chunk in chunks:
        checksum = _crc_multiply(checksum, chunk.shift) ^ chunk.checksum
        size = size + chunk.plain_size
        yield chunk.data
    yield _DEFLATE_END + struct.pack("<II", checksum, size % 2**32)


def _assemble_file(segments: pd.DataFrame) -> pd.DataFrame:
    path = segments["path"].iat[0]
    chunks = _iter_chunks(path, segments)
    with storage.create_file(path) as stream:
        for data in (
            _as_gzip(chunks)
            if path.endswith(".gz")
            else (chunk.data for chunk in chunks)
        ):
            stream.write(data)
    return pd.DataFrame({"path": [path]})


def write_json_objects(
    df: DataFrame,
    order_by: Sequence[Column | str] | None,
    path: Column,
    member: Column,
    item: Column,
) -> list[str]:
    """Write one UTF-8 JSON object per ``path``, gzipped if the path ends in ``.gz``, and return the paths.

    ``member`` is the opening text of an object member, such as ``"features":[``, and ``item`` is the JSON
    text of one of its elements. Null items are skipped, but their member and file are still created.
    ``order_by`` must define a total order that keeps each member's rows contiguous. Without it, rows are not
    shuffled: members are sorted by their text, and the order of their elements is unspecified.
    """
    ordered = df.orderBy(*order_by) if order_by else df
    fragments = ordered.select(
        path.alias("path"), member.alias("member"), item.alias("item")
    )
    with storage.working_folder(get_shared_folder(df.sparkSession)) as folder:
        segments = fragments.mapInPandas(
            partial(_spool_segments, folder), _SEGMENT_SCHEMA
        )
        segments = segments.withColumn(
            "member_order", lit("") if order_by else col("member")
        )
        # Segment metadata is tiny, so without an explicit partition count Spark would coalesce all files into one task.
        by_file = segments.repartition(
            df.sparkSession.sparkContext.defaultParallelism, "path"
        ).groupBy("path")
        return sorted(
            row.path
            for row in by_file.applyInPandas(_assemble_file, "path string").collect()
        )


def write_feature_collections(
    stations: DataFrame, months: Sequence[str], path: Column, feature: Column
) -> list[str]:
    """Write each station's ``feature`` to the GeoJSON file for its ``year_month``, ordered by ``station_uid``.

    A file is written for every month in ``months``, even if it has no stations.
    """
    member = lit('"type":"FeatureCollection","features":[')
    month_placeholders = stations.sparkSession.range(1).select(
        explode(lit(list(months))).alias("year_month")
    )
    features = stations.select("year_month", "station_uid", feature.alias("feature"))
    df = features.unionByName(month_placeholders, allowMissingColumns=True)
    return write_json_objects(
        df, ["year_month", "station_uid"], path, member, col("feature")
    )
