"""Read purchased coordinate files: Shift_JIS CSVs with a few lines of notes before the header."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_position,
    expr,
    lit,
    posexplode,
    regexp_replace,
    size,
    split,
    transform,
)

from roadtally import storage
from roadtally.functions.columns import named, evaluate_once
from roadtally.functions.text import LINE_END, csv_cells
from roadtally.operators.coordinates import parse_coordinate_rows
from roadtally.sources.files import from_shift_jis, scan_files

# Required columns: maps our column names to the header names in the file.
COLUMN_HEADERS = {
    "joho_gen_code": "情報源コード",
    "station_no": "計測地点番号",
    "lon": "経度",
    "lat": "緯度",
}


def escape_path(file_path: str) -> Column:
    """Percent-encode characters in ``file_path`` that file systems reject or that make Spark's listing skip a file."""
    escaped = expr(
        f"replace(replace(replace(url_encode({file_path}), '+', '%20'), '*', '%2A'), '%2F', '/')"
    )
    for leading_char in "/._":
        escaped = regexp_replace(
            escaped, f"(?<![^/])[{leading_char}]", f"%{ord(leading_char):02X}"
        )
    return escaped


def scan_coordinate_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the CSV files under ``folder`` with the schema of the ``coord_files`` table."""
    folder = storage.qualify_path(spark, folder)
    relative_path = f"substr(path, {len(folder) + 2})"
    file_path = f"coalesce(try_url_decode(replace({relative_path}, '+', '%2B')), {relative_path})"
    return scan_files(spark, folder, "*{.,%2E}csv").select(
        *named(file_path=file_path, file_bytes="content")
    )


def find_headers(files: DataFrame) -> DataFrame:
    """Return each CSV file's ``records`` (null if decoding fails) and 1-based ``header_no`` (0 if it has no header)."""
    required_headers = lit(list(COLUMN_HEADERS.values()))
    is_header = transform(
        "records", lambda cells: size(array_except(required_headers, cells)) == 0
    )
    return (
        files.filter("endswith(file_path, '.csv')")
        .select("file_path", from_shift_jis("file_bytes").alias("text"))
        .select(
            "file_path",
            evaluate_once(transform(split("text", LINE_END), csv_cells)).alias(
                "records"
            ),
        )
        .withColumn(
            "header_no", evaluate_once(array_position(is_header, True).cast("int"))
        )
    )


def find_unreadable_files(files: DataFrame) -> DataFrame:
    """Return the path and ``error`` of each unreadable file in ``find_headers`` output, never its content."""
    errors = named(error="if(records IS NULL, 'bad_encoding', 'no_header')")
    return files.filter("records IS NULL OR header_no = 0").select("file_path", *errors)


def delivered_rows(files: DataFrame) -> DataFrame:
    """Parse ``find_headers`` output into typed coordinate rows.

    Only records that follow the header and match its column count are kept.
    """
    column_exprs = {
        name: f"get(cells, CAST(array_position(header, '{header}') AS INT) - 1)"
        for name, header in COLUMN_HEADERS.items()
    }
    return parse_coordinate_rows(
        files.filter("header_no > 0")
        .withColumn("header", expr("get(records, header_no - 1)"))
        .select(
            "file_path",
            "header",
            "header_no",
            posexplode("records").alias("index", "cells"),
        )
        .filter("index >= header_no AND size(cells) = size(header)")
        .select("file_path", *named(line_no="index + 1L", **column_exprs))
    )
