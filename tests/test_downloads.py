"""Test the pipeline end to end, from download to monthly publication. Archives, responses and URLs are synthetic."""

import hashlib
from collections import defaultdict
from datetime import date, datetime

import pytest

from roadtally.errors import MissingInput
from roadtally.jobs import fetch, load
from roadtally.plans.integration import monthly_run, publish_from_downloads
from roadtally.settings import Settings
from tests import plain
from tests.builders import (
    frame,
    highway_row,
    input_frame,
    local_path,
    police_archive,
    police_hour,
    police_row,
    read_json,
    read_rows,
    stored_files,
    write_tables,
)
from tests.compare import assert_rows

LAST_HOUR = datetime(2026, 1, 31, 22)


def archive(archive_id, region_key, month, *rows):
    metadata = {
        "archive_id": archive_id,
        "region_key": region_key,
        "year_month": month,
        "file_name": "counts.zip",
    }
    return {
        **metadata,
        "fetched_at": datetime(2026, 4, 1),
        "zip_bytes": police_archive(*rows),
    }


def response(response_id, region_key, fetched_day, **volumes):
    lines = [
        "常時観測点コード,時間コード,上り・小型交通量",
        *(f"{code},202601312200,{volume}" for code, volume in volumes.items()),
    ]
    request = {
        "response_id": response_id,
        "kind": "tracan",
        "region_key": region_key,
        "obs_date": date(2026, 1, 31),
    }
    return {
        **request,
        "fetched_at": datetime(2026, 2, fetched_day),
        "payload": "\n".join(lines),
    }


def test_published_hourly_counts_match_reference_parsers(spark, tiny_dir):
    hourly_counts = defaultdict(list)
    for content in {row["zip_bytes"] for row in read_rows(tiny_dir, "police_archives")}:
        for _, uid, ts, volume, _ in plain.read_archive(content)[2]:
            hourly_counts[uid, ts.replace(minute=0)].append(("police", volume))
    versions_by_key = defaultdict(lambda: defaultdict(list))
    for row in read_rows(tiny_dir, "api_payloads"):
        for (
            response_id,
            line_no,
            _,
            _,
            uid,
            ts,
            volume,
            _,
            source,
        ) in plain.parse_response_counts(row):
            versions_by_key[source, uid, ts][
                row["fetched_at"], response_id, line_no
            ].append((source, volume))
    for (_, uid, ts), versions in versions_by_key.items():
        hourly_counts[uid, ts] += versions[max(versions)]
    files = read_rows(tiny_dir, "coord_files")
    located_uids = {
        uid
        for file in files
        for _, _, uid, *coordinates in plain.parse_coordinate_rows(file)
        if None not in coordinates
    }

    expected = []
    for (uid, ts), counts in hourly_counts.items():
        source, non_null_volumes = min(source for source, _ in counts), [
            volume for _, volume in counts if volume is not None
        ]
        is_complete = len(non_null_volumes) == (
            12 if source == "police" else len(counts)
        )
        quality = "ok" if is_complete else "partial" if non_null_volumes else "missing"
        location_source = (
            "mlit_api"
            if source != "police"
            else "tmt_csv" if uid in located_uids else "none"
        )
        expected.append(
            (
                uid,
                ts,
                f"{ts:%Y%m}",
                sum(non_null_volumes) if non_null_volumes else None,
                len(non_null_volumes),
                quality,
                source,
                location_source,
            )
        )
    assert_rows(publish_from_downloads(spark, tiny_dir), expected)


def test_second_region_adds_stations_without_duplicates(spark, lake, tmp_path):
    data_dir = write_tables(tmp_path, region_config=[])

    def ingest_downloads(archives, responses):
        load.land_archives(lake, input_frame(spark, "police_archives", archives))
        load.land_responses(lake, input_frame(spark, "api_payloads", responses))
        monthly_run(
            spark,
            data_dir,
            lake.root,
            "parse-police,ingest-mlit,stations,unify",
            month="2026-01",
        )
        return lake.hourly.read().select("station_uid", "volume_1h", "quality")

    shared_rows = police_hour(LAST_HOUR, 1)
    ingest_downloads(
        [archive(2, "north", "202601", *shared_rows)],
        [response(2, "north", 1, both=5, revised=1, north=2)],
    )
    south_archives = [
        archive(1, "south", "202601", *shared_rows),
        archive(3, "south", "202601", *police_hour(LAST_HOUR, 2, "2")),
    ]
    hourly_df = ingest_downloads(
        south_archives, [response(1, "south", 2, both=5, revised=9, south=3)]
    )
    volumes = {
        "police:9001:1": 12,
        "police:9001:2": 24,
        "mlit:both": 5,
        "mlit:revised": 9,
    }
    volumes |= {"mlit:north": 2, "mlit:south": 3}
    assert_rows(hourly_df, [(*entry, "ok") for entry in volumes.items()])
    assert_rows(lake.read_master("202601").select("station_uid"), zip(volumes))

    raw_highway = [highway_row("202601312200", 1, code) for code in ("both", "raw")]
    raw_police = police_hour(LAST_HOUR, 7) + police_hour(LAST_HOUR, 3, "3")
    write_tables(tmp_path, police_raw=raw_police, tracan_raw=raw_highway)
    assert_rows(
        ingest_downloads([], []),
        [
            (*entry, "ok")
            for entry in (volumes | {"police:9001:3": 36, "mlit:raw": 6}).items()
        ],
    )


def test_run_writes_only_target_month_and_raises_on_missing_input(
    spark, lake, tmp_path
):
    january = archive(1, "north", "202601", *police_hour(LAST_HOUR, 1))
    february = archive(
        2,
        "north",
        "202602",
        police_row("2026/01/31 23:55"),
        police_row("2026/02/01 00:00"),
    )
    data_dir = write_tables(tmp_path, police_archives=[january, february])
    publish_from_downloads(spark, data_dir, lake.root, ["north"], "2026-01")
    january_dirs = (f"{lake.viewer}/202601", f"{lake.months}/year_month=202601")
    files_before = list(map(stored_files, january_dirs))

    publish_from_downloads(spark, data_dir, lake.root, ["north"], "2026-02")
    assert list(map(stored_files, january_dirs)) == files_before
    assert list(stored_files(f"{lake.viewer}/202602/traffic_5m")) == [
        "20260201.json.gz"
    ]
    assert read_json(f"{lake.viewer}/202602/meta.json")["days_5m"] == ["20260201"]

    monthly_run(spark, data_dir, lake.root, "unify,export-viewer", month="2026-01")
    assert len(read_json(f"{lake.viewer}/202601/traffic_5m/20260131.json.gz")) == 13
    with pytest.raises(MissingInput, match="for south 202602;"):
        publish_from_downloads(
            spark, data_dir, lake.root, ["north", "south"], "2026-02"
        )


def test_downloads_are_atomic_and_idempotent(spark, lake, tmp_path):
    portal_dir = tmp_path / "portal"
    portal_dir.mkdir()
    content = bytes(range(256)) * 10_000
    (portal_dir / "whole.zip").write_bytes(content)
    (portal_dir / "empty.zip").touch()
    rows = [
        (name, "202601", (portal_dir / f"{name}.zip").as_uri())
        for name in ("whole", "empty", "absent")
    ]
    plan_df = frame(
        spark,
        [*rows, ("unlisted", "202601", None)],
        region_key="string",
        year_month="string",
        url="string",
    )

    def fail_mid_download(_url, _timeout_s):
        yield b"a beginning"
        raise OSError("connection lost")

    expected = [("whole", "saved", len(content), hashlib.sha256(content).hexdigest())]
    expected += [(name, "failed", None, None) for name in ("empty", "absent")]
    expected += [("unlisted", "not_listed", None, None)]
    for fetcher in (fetch.http_get, fail_mid_download):
        results_df = fetch.fetch_archives(
            lake, plan_df, Settings(retry_delay_s=0), fetcher
        )
        assert_rows(
            results_df.select("region_key", "status", "n_bytes", "sha256"), expected
        )
        (saved_path,) = stored_files(lake.landed_archives)
        assert saved_path == "region_key=whole/year_month=202601/whole.zip"
        assert (local_path(lake.landed_archives) / saved_path).read_bytes() == content
