"""Read police archives: ZIP files that each contain one Shift_JIS CSV.

ZIP files are not splittable, so a single task decompresses and decodes each one, in one pass and in blocks of whole
lines. The blocks are then repartitioned, so parsing and casting run in parallel even for a single archive.
"""

from __future__ import annotations

import csv
import hashlib
import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, posexplode_outer, split, substring_index
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from roadtally.functions.columns import named, evaluate_once
from roadtally.functions.text import LINE_END, csv_cells
from roadtally.operators import validation
from roadtally.operators.counts import cast_police_columns
from roadtally.runtime import broadcast_if_small, join_skewed_with_summary
from roadtally.schemas import text
from roadtally.sources.files import scan_files, try_decode_shift_jis

# Maps our column names to the header names in a police CSV.
COLUMN_HEADERS = {
    "obs_time": "時刻",
    "joho_gen_code": "情報源コード",
    "station_no": "計測地点番号",
    "station_name": "計測地点名称",
    "drm_mesh": "2次メッシュコード",
    "drm_link_kind": "リンク区分",
    "drm_link_no": "リンク番号",
    "volume": "断面交通量",
    "drm_dist_from_end": "リンク終端からの距離（×10m）",
    "drm_version": "リンクバージョン",
}

PARTITION_COLUMNS = ("region_key", "year_month")
# Archive IDs are unique within a folder, so these columns identify a file just as its path does.
ARCHIVE_KEY_COLUMNS = ("archive_id", *PARTITION_COLUMNS)

BLOCK_BYTES = 64 * 1024
_BLOCKS_PER_BATCH = 64

# Co-locate adjacent lines, and small archives of the same region and month, in one task up to these limits. This
# produces fewer files and keeps an hour's time slots together so that they are pre-aggregated before any shuffle.
_LINES_PER_GROUP = 100_000
_ARCHIVES_PER_GROUP = 100

# Reasons for rejecting an archive, in priority order; only the first that applies is reported.
ARCHIVE_ERROR_CODES = ("empty", "bad_zip", "csv_count", "bad_encoding", "bad_header")

_LINEAGE_COLUMNS = (*ARCHIVE_KEY_COLUMNS, "file_name", "fetched_at")
_BLOCK_SCHEMA = pa.schema(
    {
        "digest": pa.string(),
        "problem": pa.string(),
        "width": pa.int32(),
        "positions": pa.list_(pa.int32()),
        "first_line_no": pa.int64(),
        "text": pa.string(),
    }
)

# Exceptions that the zipfile module raises for corrupt, truncated, encrypted or unsupported archives.
_ARCHIVE_READ_EXCEPTIONS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def landed_file_name() -> Column:
    """Return the file name under which a row of the ``police_archives`` table is landed."""
    return expr("concat('archive_id=', archive_id, '.zip')")


def scan_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archives at ``region_key=*/year_month=*/*.zip`` with the schema of the ``police_archives`` table.

    ``archive_id`` is parsed from the file name if it follows ``landed_file_name``; otherwise it is a hash of the
    partition values and file name.
    """
    files = scan_files(spark, folder, "*.zip", text(*PARTITION_COLUMNS))
    parsed_id = r"try_cast(regexp_extract(file_name, r'^archive_id=(0|-?[1-9][0-9]*)\.zip\z') AS BIGINT)"
    archive_id = (
        f"coalesce({parsed_id}, xxhash64({', '.join(PARTITION_COLUMNS)}, file_name))"
    )
    return files.withColumn("file_name", substring_index("path", "/", -1)).select(
        *named(archive_id=archive_id),
        *PARTITION_COLUMNS,
        "file_name",
        *named(
            fetched_at="CAST(modificationTime AS TIMESTAMP_NTZ)", zip_bytes="content"
        ),
    )


def _parse_header(first_line: bytes) -> dict:
    """Return the header's column count (``width``) and our columns' ``positions``, or an error code (``problem``)."""
    line = try_decode_shift_jis(first_line)
    if line is None:
        return {"problem": "bad_encoding"}
    try:
        header = next(csv.reader([line]))
        return {
            "width": len(header),
            "positions": [header.index(name) for name in COLUMN_HEADERS.values()],
        }
    except (csv.Error, ValueError):
        return {"problem": "bad_header"}


def _iter_blocks(zip_bytes: bytes | None, block_bytes: int) -> Iterator[dict]:
    """Yield an archive's ``digest``, followed by its header layout, its blocks and any error code (``problem``)."""
    yield {"digest": hashlib.sha256(zip_bytes).hexdigest() if zip_bytes else None}
    try:
        with zipfile.ZipFile(io.BytesIO(zip_bytes or b"")) as archive:
            members = [
                member
                for member in archive.infolist()
                if member.filename.lower().endswith(".csv")
            ]
            if len(members) != 1:
                yield {"problem": "csv_count"}
                return
            with archive.open(members[0]) as member:
                layout, line_no = _parse_header(member.readline()), 2
                yield layout
                # A line feed is never the second byte of a Shift_JIS character, so blocks decode independently.
                while block := member.read(block_bytes) + member.readline():
                    decoded = try_decode_shift_jis(block)
                    result = (
                        {"problem": "bad_encoding"}
                        if decoded is None
                        else {"text": decoded}
                    )
                    yield {**layout, "first_line_no": line_no, **result}
                    line_no += block.count(b"\n")
    except _ARCHIVE_READ_EXCEPTIONS:
        yield {"problem": "bad_zip" if zip_bytes else "empty"}


def unpack_archives(archives: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Decompress each archive into one row per ``text`` block, plus rows with null text for its digest and errors."""

    def decompress_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lineage_batch = batch.select(_LINEAGE_COLUMNS)
            schema = pa.schema([*lineage_batch.schema, *_BLOCK_SCHEMA])
            rows = (
                {**lineage, **block}
                for lineage, zip_bytes in zip(
                    lineage_batch.to_pylist(), batch["zip_bytes"]
                )
                for block in _iter_blocks(zip_bytes.as_py(), block_bytes)
            )
            while batch_rows := list(islice(rows, _BLOCKS_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(batch_rows, schema)

    partition_exprs = (
        f"archive_id DIV {_ARCHIVES_PER_GROUP}",
        f"first_line_no DIV {_LINES_PER_GROUP}",
    )
    output_schema = StructType(
        [*archives.select(*_LINEAGE_COLUMNS).schema, *from_arrow_schema(_BLOCK_SCHEMA)]
    )
    return (
        archives.select(*_LINEAGE_COLUMNS, "zip_bytes")
        .mapInArrow(decompress_batches, output_schema)
        .repartition(*PARTITION_COLUMNS, *map(expr, partition_exprs))
    )


def parse_lines(blocks: DataFrame) -> DataFrame:
    """Parse, validate and cast the non-empty data lines of unpacked archives. Materialise the result if reused.

    Valid lines have the columns of a typed police row. Only invalid lines have a ``verdict`` and keep their raw
    text in ``line``. Rows without text pass through with a null ``line_no``.
    """
    parsed = (
        blocks.select(
            "*", posexplode_outer(split("text", LINE_END)).alias("offset", "line")
        )
        .where("line IS DISTINCT FROM ''")
        .withColumn("cells", evaluate_once(csv_cells(col("line"))))
        .select(
            *_LINEAGE_COLUMNS,
            "digest",
            "problem",
            "line",
            *named(line_no="first_line_no + offset", fits_header="size(cells) = width"),
            *named(
                **{
                    name: f"get(cells, positions[{i}])"
                    for i, name in enumerate(COLUMN_HEADERS)
                }
            ),
        )
    )
    validated = cast_police_columns(
        validation.with_verdict(parsed, validation.POLICE_RULES)
    )
    return validated.withColumn("line", expr("if(verdict IS NULL, NULL, line)")).drop(
        "obs_time", "fits_header"
    )


def get_archive_statuses(lines: DataFrame) -> DataFrame:
    """Return each archive's ``digest`` and ``status`` (top-priority error, or ``ok``) from ``parse_lines`` output."""
    first_error = (
        f"get(array_intersect(array{ARCHIVE_ERROR_CODES}, collect_set(problem)), 0)"
    )
    by_archive = lines.where("line_no IS NULL").groupBy(
        *ARCHIVE_KEY_COLUMNS, "file_name"
    )
    return by_archive.agg(
        *named(status=f"coalesce({first_error}, 'ok')", digest="max(digest)")
    )


def filter_accepted_lines(lines: DataFrame) -> DataFrame:
    """Filter ``parse_lines`` output to the data lines of archives with status ``ok``."""
    rejected = broadcast_if_small(
        lines.where("line_no IS NULL AND problem IS NOT NULL").select(
            *ARCHIVE_KEY_COLUMNS
        )
    )
    return lines.where("line_no IS NOT NULL").join(
        rejected, list(ARCHIVE_KEY_COLUMNS), "left_anti"
    )


def copies(archive_statuses: DataFrame) -> DataFrame:
    """Return the archives that are exact duplicates of one with a lower ID, with the lowest such ID as ``same_as``."""
    digests = archive_statuses.where("digest IS NOT NULL")
    originals = digests.groupBy("digest").agg(F.min("archive_id").alias("same_as"))
    return (
        join_skewed_with_summary(digests, originals, "digest")
        .where("same_as != archive_id")
        .select(*ARCHIVE_KEY_COLUMNS, "same_as")
    )


def check_archives(lines: DataFrame) -> DataFrame:
    """Summarise ``parse_lines`` output per archive: ``status``, total and valid lines, and which one it duplicates."""
    line_counts = lines.groupBy(*ARCHIVE_KEY_COLUMNS).agg(
        *named(n="count(line_no)", n_usable="count_if(verdict IS NULL)")
    )
    return (
        get_archive_statuses(lines)
        .join(line_counts, list(ARCHIVE_KEY_COLUMNS))
        .join(copies(get_archive_statuses(lines)), list(ARCHIVE_KEY_COLUMNS), "left")
        .select(
            "archive_id",
            "status",
            *named(
                n_lines="if(status = 'ok', n, NULL)",
                n_converted="if(status = 'ok', n_usable, NULL)",
            ),
            "same_as",
        )
    )
