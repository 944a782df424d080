"""Test merges and reloads of stored tables."""

from datetime import datetime

import pytest

from roadtally.jobs import load, maintain
from roadtally.operators.counts import (
    highway_rows,
    police_rows,
    union_highway_feeds,
    with_month,
)
from roadtally.plans.maintenance import upsert_mlit_archive
from tests import plain
from tests.builders import highway_row, input_frame, police_row, read_rows, stored_files
from tests.compare import assert_rows, to_sorted_rows, run_sql

MARCH_DATES = [datetime(2026, 3, day) for day in range(1, 5)]


def typed_police_frame(spark, rows):
    return police_rows(input_frame(spark, "police_raw", rows))


@pytest.mark.parametrize("order", [None, (3, 1, 2, 0, 1)])
def test_publication_merge_is_order_independent(spark, lake, order):
    records = [("1", "9", 0), ("1", "4", 1), ("1", "5", 1), ("1", "", 1)]
    records += [("2", "8", 0), ("2", None, 2), ("3", "6", 3)]
    rows = [
        police_row(volume=volume, no=station_no, published_at=MARCH_DATES[index])
        for station_no, volume, index in records
    ]
    if order is None:
        maintain.merge_publications(lake, typed_police_frame(spark, rows))
    for index in order or ():
        maintain.merge_publication(
            lake,
            typed_police_frame(
                spark,
                [row for row in rows if row["published_at"] == MARCH_DATES[index]],
            ),
        )
    assert_rows(
        maintain.slot_table(lake).read().drop("ts", "ymd"),
        [
            ("police:9001:1", 5, "ok", MARCH_DATES[1], MARCH_DATES[0]),
            ("police:9001:2", None, "missing", MARCH_DATES[2], MARCH_DATES[0]),
            ("police:9001:3", 6, "ok", MARCH_DATES[3], MARCH_DATES[3]),
        ],
    )


def test_each_publication_commits_once_and_rewrites_only_affected_partitions(
    spark, lake
):
    table = maintain.slot_table(lake)
    maintain.merge_publication(
        lake,
        typed_police_frame(
            spark, [police_row("2026/01/20 08:00"), police_row("2026/01/01 08:00")]
        ),
    )
    unaffected_files = table.read([("20260120",)]).inputFiles()
    late_rows = [
        police_row(f"2026/01/{day:02d} 08:00", "7", published_at=datetime(2026, 4, day))
        for day in range(1, 14)
    ]
    maintain.merge_publications(lake, typed_police_frame(spark, late_rows))
    assert len(stored_files(f"{table.path}/_versions")) == 1 + 13
    assert table.read([("20260120",)]).inputFiles() == unaffected_files
    assert_rows(table.read().groupBy("volume").count(), [(7, 13), (10, 1)])


def test_single_month_run_quarantines_invalid_rows_for_all_open_arrival_months(
    spark, lake
):
    arrival_times = [datetime(2025, 11, 2), datetime(2026, 3, 1)]
    rows = [
        police_row(),
        *(police_row("never", published_at=time) for time in arrival_times),
    ]
    load.load_police(
        lake, input_frame(spark, "police_raw", rows), None, load.Selection("202601")
    )
    closed_files = stored_files(
        f"{lake.root}/quarantine/police_raw/arrival_month=202511"
    )

    rows += [
        police_row("2026/02/01 00:00", "junk", no="", published_at=datetime(2026, 3, 9))
    ]
    load.load_police(
        lake, input_frame(spark, "police_raw", rows), None, load.Selection("202602")
    )
    assert (
        closed_files
        and stored_files(f"{lake.root}/quarantine/police_raw/arrival_month=202511")
        == closed_files
    )
    quarantined_df = spark.read.parquet(f"{lake.root}/quarantine/police_raw").select(
        "arrival_month", "volume", "verdict"
    )
    assert_rows(
        quarantined_df,
        [
            (202511, "10", "bad_time"),
            (202603, "10", "bad_time"),
            (202603, "junk", "no_station"),
        ],
    )


def test_only_reissued_region_months_are_rewritten(spark, lake):
    initial_rows = [
        police_row(),
        police_row("2025/12/31 08:00"),
        police_row(no="2", region_key="south"),
    ]
    highway_df = input_frame(spark, "tracan_raw", [highway_row()])
    maintain.store_highway_counts(
        lake, highway_rows(union_highway_feeds({"tracan": highway_df}))
    )
    assert (
        len(maintain.reload_reissued(lake, typed_police_frame(spark, initial_rows)))
        == 3
    )
    table = maintain.regional_counts(lake)
    reissued_partition = "year_month=202601/source=police/region_key=north"
    unaffected_files = {
        path: mtime
        for path, mtime in stored_files(table.path).items()
        if reissued_partition not in path
    }

    updated_df = typed_police_frame(
        spark, [*initial_rows, police_row(volume="3", published_at=MARCH_DATES[2])]
    )
    assert maintain.reload_reissued(lake, updated_df) == [("202601", "police", "north")]
    assert unaffected_files.items() < stored_files(table.path).items()
    assert_rows(
        table.read().groupBy("source").sum("volume"),
        [("police", 33), ("mlit_tracan", 60)],
    )
    assert maintain.reload_reissued(lake, updated_df) == []


def test_partially_written_partition_is_hidden_and_rebuilt(spark, lake):
    raw_df = input_frame(
        spark,
        "police_raw",
        [police_row(), police_row(), police_row("2025/12/31 08:00")],
    )
    assert load.load_police(lake, raw_df, None, load.Selection("202512")) == [
        ("north", "202512")
    ]
    lake.police.store_counts(
        load.parsed_police_counts(with_month(typed_police_frame(spark, [police_row()])))
    )
    assert lake.police.read(lake.police.counts).count() == 1

    december_files = stored_files(lake.police.counts.folder(("north", "202512")))
    assert load.load_police(lake, raw_df, None) == [("north", "202601")]
    assert (
        stored_files(lake.police.counts.folder(("north", "202512"))) == december_files
    )
    assert_rows(
        lake.police.summary(),
        [("north", "202512", 1, 10, 1), ("north", "202601", 2, 20, 1)],
    )

    reissued_df = input_frame(
        spark,
        "police_raw",
        [police_row(volume="3"), police_row("2025/12/31 08:00", "3")],
    )
    assert (
        load.load_police(lake, reissued_df, None, load.Selection("202601", ["north"]))
        == []
    )
    load.load_police(
        lake, reissued_df, None, load.Selection("202601", ["north"], rebuild=True)
    )
    assert_rows(
        lake.police.summary(),
        [("north", "202512", 1, 10, 1), ("north", "202601", 1, 3, 1)],
    )


def test_highway_archive_upsert_matches_reference_and_is_idempotent(
    spark, data_dir, lake
):
    def get_latest_records(rows):
        def sort_key(row):
            return (-row[7].timestamp(), row[5] is None, -(row[5] or 0), row[6])

        return {row[:5]: row[5:] for row in sorted(rows, key=sort_key, reverse=True)}

    columns = (
        "source, station_uid, ts, direction, vehicle_class, volume, quality, fetched_at"
    )
    existing = get_latest_records(
        to_sorted_rows(
            run_sql(data_dir, f"SELECT {columns} FROM fetched_highway_counts")
        )
    )
    incoming = get_latest_records(
        (source, uid, ts, direction, vehicle, volume, quality, response["fetched_at"])
        for response in read_rows(data_dir, "api_payloads")
        for _, _, direction, vehicle, uid, ts, volume, quality, source in plain.parse_response_counts(
            response
        )
    )
    expected = {key: (*value, "kept") for key, value in existing.items()}
    for key, value in incoming.items():
        if key not in existing:
            expected[key] = (*value, "inserted")
        elif value[2] > existing[key][2]:
            expected[key] = (
                *value,
                "confirmed" if value[:2] == existing[key][:2] else "updated",
            )
    assert {value[-1] for value in expected.values()} == {
        "kept",
        "inserted",
        "confirmed",
        "updated",
    }
    assert_rows(
        upsert_mlit_archive(spark, data_dir, lake.root),
        [(*key, *value) for key, value in expected.items()],
    )

    files = set(maintain.highway_archive(lake).read().inputFiles())
    rerun_df = upsert_mlit_archive(spark, data_dir, lake.root)
    assert_rows(
        rerun_df, [(*key, *value[:-1], "kept") for key, value in expected.items()]
    )
    assert set(maintain.highway_archive(lake).read().inputFiles()) == files
