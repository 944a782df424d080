"""Test police archive ingestion. The corrupt archives and malformed lines are synthetic."""

from datetime import datetime

import pytest

from roadtally.jobs import load
from roadtally.lake import Lake
from roadtally.plans.acquisition import parse_police_archives, validate_archives
from roadtally.sources import archives
from tests import plain
from tests.builders import (
    input_frame,
    local_path,
    police_archive,
    police_row,
    read_json,
    read_rows,
    region,
    write_tables,
    build_zip,
)
from tests.compare import assert_rows

HEADER = ",".join(archives.COLUMN_HEADERS.values())
VALID_LINE = "2025/11/01 00:00,9001,1,試験①東西,533945,2,7,12,5,100"
LINES = [
    HEADER,
    VALID_LINE,
    "",
    VALID_LINE,
    "short,line",
    f"{VALID_LINE},extra",
    '2025/11/1 0:05,9001,2,"試,""験",533945,2,7,,5,100',
]
CSV_BYTES = "\r\n".join(
    [*LINES, VALID_LINE.replace("9001", ""), VALID_LINE.replace("11/01", "11/31")]
).encode("cp932")
VALID_ARCHIVE = build_zip({"a.csv": CSV_BYTES})

EDGE_CASE_ARCHIVES = [
    VALID_ARCHIVE,
    VALID_ARCHIVE,
    None,
    b"",
    VALID_ARCHIVE[:-30],
    VALID_ARCHIVE[:60] + bytes(8) + VALID_ARCHIVE[68:],
    build_zip(
        {"readme.txt": b"", "folder/A.CSV": CSV_BYTES.replace(b"\r", b"") + b"\n"}
    ),
    build_zip({"readme.txt": CSV_BYTES}),
    build_zip({"a.csv": CSV_BYTES, "b.csv": CSV_BYTES}),
    build_zip({"a.csv": CSV_BYTES + b"\n\x81 "}),
    build_zip({"a.csv": b"\r\n" + CSV_BYTES}),
    build_zip({"a.csv": b""}),
    build_zip({"a.csv": HEADER.encode("cp932")}),
]


def download(archive_id, content, region_key="north"):
    return {
        "archive_id": archive_id,
        "region_key": region_key,
        "year_month": "202511",
        "file_name": "../odd name.ZIP",
        "fetched_at": datetime(2026, 1, 1),
        "zip_bytes": content,
    }


@pytest.fixture(scope="module")
def downloads(data_dir):
    edge_cases = [
        download(-1 - index, content, "a/b=c%")
        for index, content in enumerate(EDGE_CASE_ARCHIVES)
    ]
    return read_rows(data_dir, "police_archives") + edge_cases


def test_counts_match_reference_parser(spark, downloads, tmp_path):
    expected = [
        (row["archive_id"], *count)
        for row in downloads
        for count in plain.read_archive(row["zip_bytes"])[2]
    ]
    assert_rows(
        parse_police_archives(spark, write_tables(tmp_path, police_archives=downloads)),
        expected,
    )


def test_validation_results_match_reference_parser(spark, downloads, lake, tmp_path):
    expected = []
    for row in downloads:
        status, n_lines, counts = plain.read_archive(row["zip_bytes"])
        canonical_id = min(
            other["archive_id"]
            for other in downloads
            if other["zip_bytes"] == row["zip_bytes"]
        )
        duplicate_of = (
            canonical_id
            if status != "empty" and canonical_id != row["archive_id"]
            else None
        )
        expected.append(
            (
                row["archive_id"],
                status,
                n_lines,
                len(counts) if status == "ok" else None,
                duplicate_of,
            )
        )
    assert {row[1] for row in expected} == {
        "ok",
        "empty",
        "bad_zip",
        "csv_count",
        "bad_encoding",
        "bad_header",
    }

    assert_rows(
        validate_archives(
            spark, write_tables(tmp_path, police_archives=downloads), lake.root
        ),
        expected,
    )
    rejected_df = spark.read.parquet(f"{lake.root}/quarantine/refused_archives").select(
        "archive_id", "status"
    )
    assert_rows(rejected_df, [row[:2] for row in expected if row[1] != "ok"])


def test_line_numbers_do_not_depend_on_the_block_size(spark):
    archives_df = input_frame(spark, "police_archives", [download(1, VALID_ARCHIVE)])
    small_blocks_df = archives.unpack_archives(archives_df, block_bytes=20)
    assert small_blocks_df.count() > 4
    assert_rows(
        archives.parse_lines(small_blocks_df),
        archives.parse_lines(archives.unpack_archives(archives_df)),
    )


def test_load_quarantines_invalid_lines_and_skips_loaded_partitions(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        police_archives=[download(1, VALID_ARCHIVE)],
        region_config=[region("north")],
    )
    lake = Lake(spark, str(tmp_path / "lake"))
    parse_police_archives(spark, data_dir, lake.root)

    rejected_df = spark.read.parquet(f"{lake.root}/quarantine/archive_lines").select(
        "line_no", "verdict"
    )
    assert_rows(
        rejected_df,
        [(5, "bad_width"), (6, "bad_width"), (8, "no_station"), (9, "bad_time")],
    )
    stations_df = lake.archives.stations.read().select(
        "station_uid", "name", "pref_code", "n_records", "year_month"
    )
    assert_rows(
        stations_df,
        [
            ("police:9001:1", "試験①東西", "01", 2, "202511"),
            ("police:9001:2", '試,"験', "01", 1, "202511"),
        ],
    )

    tables = (lake.archives.counts, lake.archives.stations)
    files_before = [set(table.read().inputFiles()) for table in tables]
    manual_landing_dir = (
        local_path(lake.landed_archives) / "region_key=south" / "year_month=202511"
    )
    manual_landing_dir.mkdir(parents=True)
    (manual_landing_dir / "typeB_south_2025_11.zip").write_bytes(VALID_ARCHIVE)
    load.land_archives(
        lake, input_frame(spark, "police_archives", [download(1, VALID_ARCHIVE)])
    )
    assert load.load_archives(lake, None) == [("south", "202511")]
    assert all(
        files < set(table.read().inputFiles())
        for files, table in zip(files_before, tables)
    )
    expected_stats = {
        "region_key": "south",
        "year_month": "202511",
        "n_rows": 3,
        "n_stations": 2,
    }
    assert read_json(f"{lake.reports}/parsed_archives.json") == [expected_stats]


def test_corrupt_archive_does_not_affect_same_named_file_and_repair_clears_quarantine(
    spark, lake
):
    def write_archive(region_key, content):
        partition_dir = (
            local_path(lake.landed_archives)
            / f"region_key={region_key}"
            / "year_month=202511"
        )
        partition_dir.mkdir(parents=True, exist_ok=True)
        (partition_dir / "2025-11.zip").write_bytes(content)

    write_archive("north", VALID_ARCHIVE)
    write_archive("south", VALID_ARCHIVE[:-30])
    load.load_archives(lake, None)
    assert_rows(
        lake.archives.counts.read().groupBy("region_key").count(), [("north", 3)]
    )
    assert_rows(
        lake.refused_archives.read().drop("archive_id"),
        [("south", "202511", "2025-11.zip", "bad_zip")],
    )

    write_archive("north", police_archive(police_row()))
    write_archive("south", police_archive(police_row(no="2")))
    load.load_archives(lake, None)
    assert_rows(
        lake.archives.counts.read().groupBy("region_key").count(),
        [("north", 1), ("south", 1)],
    )
    assert (
        lake.refused_archives.read().isEmpty()
        and lake.archives.rejected.read().isEmpty()
    )


def test_rejected_downloads_keep_original_file_names(spark, lake, tmp_path):
    file_name = "断面交通量/" * 40 + ".zip"
    invalid_downloads = [
        download(1, b"junk") | {"file_name": file_name},
        download(2, None) | {"file_name": file_name},
    ]
    assert parse_police_archives(
        spark, write_tables(tmp_path, police_archives=invalid_downloads), lake.root
    ).isEmpty()
    assert_rows(
        lake.refused_archives.read().select("file_name", "status"),
        [(file_name, "bad_zip"), (file_name, "empty")],
    )
