"""End-to-end tests for the monthly pipeline, using a fake provider with synthetic URLs and data."""

import json
import re
from datetime import datetime, timedelta
from urllib.parse import parse_qs, urlsplit

import pytest
from roadtally.errors import InvalidRequest, MissingInput
from roadtally.feeds import Feeds
from roadtally.jobs import monthly, publish
from roadtally.lake import Lake
from roadtally.plans.integration import monthly_run
from roadtally.settings import Settings
from roadtally.sources.archives import COLUMN_HEADERS
from tests.builders import (
    coordinate_row,
    highway_row,
    local_path,
    police_hour,
    police_row,
    read_json,
    region,
    stored_files,
    write_tables,
    build_zip,
)
from tests.compare import assert_rows

START = datetime(2026, 1, 5)
EXPECTED_SUMMARY = [
    ("202512", "counts", "police", 2, 16),
    ("202512", "counts_unified_1h", "police", 1, 16),
    ("202512", "stations_all_restricted", "police", 1, None),
    ("202601", "counts", "mlit_tracan", 300, 14700),
    ("202601", "counts", "police", 612, 14700),
    ("202601", "counts_unified_1h", "mlit_tracan", 50, 14700),
    ("202601", "counts_unified_1h", "police", 51, 14700),
    ("202601", "stations_all_restricted", "mlit", 1, None),
    ("202601", "stations_all_restricted", "police", 2, None),
    ("202601", "stations_open", "mlit", 1, None),
]


@pytest.fixture(scope="module")
def feeds_dir(tmp_path_factory):
    """Write 50 hours for a matching station pair, an all-zero sensor in another region, and a December correction."""
    hours = [START + timedelta(hours=n) for n in range(50)]
    police_rows = [row for n, hour in enumerate(hours) for row in police_hour(hour, n)]
    police_rows += police_hour(START, 0, "2", region_key="south")
    police_rows += [police_row("never"), police_row("2025/12/31 23:55", "9", "3")]
    police_rows += [
        police_row("2025/12/31 23:55", "7", "3", published_at=datetime(2026, 3, 15))
    ]
    return write_tables(
        tmp_path_factory.mktemp("feeds"),
        police_raw=police_rows,
        tracan_raw=[
            highway_row(f"{hour:%Y%m%d%H%M}", 2 * n) for n, hour in enumerate(hours)
        ],
        coord_rows=[coordinate_row("1", "139.700456", "35.700123")],
        region_config=[region("north"), region("south", "02")],
    )


@pytest.fixture(scope="module")
def published(spark, feeds_dir, tmp_path_factory):
    lake = Lake(spark, str(tmp_path_factory.mktemp("published")))
    monthly_run(
        spark, feeds_dir, lake.root, settings=Settings(attribution=["出典: 試験"])
    )
    return lake


def test_output_is_partitioned_by_month(published):
    assert_rows(monthly.published_summary(published), EXPECTED_SUMMARY)
    summary_sql = "SELECT year_month, 'counts', source, count(*), sum(volume) FROM counts GROUP BY year_month, source"
    assert_rows(
        publish.run_sql(published, summary_sql),
        [row for row in EXPECTED_SUMMARY if row[1] == "counts"],
    )
    assert {
        path.name
        for path in (local_path(published.months) / "year_month=202601").iterdir()
    } == {
        "dataset=counts",
        "dataset=counts_unified_1h",
        "dataset=stations_all_restricted",
        "dataset=stations_all_restricted_geo",
        "dataset=stations_open",
        "stations_all_restricted.geojson",
        "stations_open.geojson",
    }


def test_parsing_reports_row_and_station_counts(published):
    police, highway = (
        read_json(f"{published.reports}/parsed_{feed}.json")
        for feed in ("police", "highway")
    )
    assert_rows(
        police,
        [
            ("north", "202512", 2, 1),
            ("north", "202601", 600, 1),
            ("south", "202601", 12, 1),
        ],
    )
    assert highway == [{"year_month": "202601", "n_rows": 300, "n_stations": 1}]


@pytest.mark.parametrize(
    "step, regions, month, lacking",
    [
        ("parse-police", "north,south", "2025-12", "south 202512"),
        ("parse-police", None, "2024-01", "202401"),
        ("ingest-mlit", "north", "2025-12", "north 202512"),
    ],
)
def test_requested_region_or_month_without_data_raises_missing_input(
    spark, feeds_dir, lake, step, regions, month, lacking
):
    with pytest.raises(MissingInput, match=f"counts for {lacking};"):
        monthly_run(spark, feeds_dir, lake.root, step, regions, month)


def test_viewer_files(published):
    frames = read_json(f"{published.viewer}/202601/traffic_1h.json.gz")
    assert list(frames) == sorted(frames) and len(frames) == 50
    assert frames["202601050000"] == {
        "mlit:500": 0,
        "police:9001:1": 0,
        "police:9001:2": 0,
    }
    assert frames["202601070100"] == {"mlit:500": 588, "police:9001:1": 588}
    assert read_json(f"{published.viewer}/202512/traffic_1h.json.gz") == {}
    corrected = read_json(f"{published.viewer}/202512/traffic_5m/20251231.json.gz")
    assert corrected == {"202512312355": {"police:9001:3": 7}}

    january, december = (
        read_json(f"{published.viewer}/{month}/meta.json")
        for month in ("202601", "202512")
    )
    assert january["hours"] == list(frames) and january["days_5m"] == [
        "20260105",
        "20260106",
        "20260107",
    ]
    assert january["zero_stations"] == ["police:9001:2"] and january["attribution"] == [
        "出典: 試験"
    ]
    assert january["stations_by_source"] == {
        "mlit": {"stations": 1},
        "police": {"stations": 2},
    }
    assert (december["hours"], december["scale_max_1h"], december["scale_max_5m"]) == (
        [],
        1000,
        8,
    )


def test_incremental_and_repeated_runs_match_full_run(spark, feeds_dir, lake):
    monthly_run(spark, feeds_dir, lake.root, "parse-police,unify", "south", "2026-01")
    assert lake.police.finished() == {("south", "202601")}
    for step in ("ingest-mlit", "parse-police", "unify", "stations"):
        monthly_run(spark, feeds_dir, lake.root, [step])
    table_paths = [
        table.path
        for feed in (lake.police, lake.highway)
        for table in (feed.counts, feed.stations)
    ]
    files_before = list(map(stored_files, table_paths))
    assert_rows(
        monthly_run(
            spark,
            feeds_dir,
            lake.root,
            "parse-police,ingest-mlit,stations,unify,export",
        ),
        EXPECTED_SUMMARY,
    )
    assert list(map(stored_files, table_paths)) == files_before
    assert spark.read.parquet(f"{lake.root}/quarantine/police_raw").count() == 1


@pytest.mark.parametrize(
    "request_",
    [
        {"steps": "parse-police,polish"},
        {"regions": "north,atlantis"},
        {"month": "January"},
    ],
)
def test_invalid_arguments_are_rejected_before_any_write(
    spark, feeds_dir, lake, request_
):
    with pytest.raises(InvalidRequest):
        monthly_run(spark, feeds_dir, lake.root, **request_)
    assert not local_path(lake.root).exists()


@pytest.mark.parametrize(
    "step", [step for step in monthly.STEPS if not step.startswith("fetch")]
)
def test_missing_input_error_names_prerequisite_step(spark, lake, tmp_path, step):
    with pytest.raises(MissingInput, match="step first"):
        monthly_run(spark, str(tmp_path), lake.root, step)


def test_sql_source_filter_prunes_partitions(published):
    files_df = publish.run_sql(
        published,
        "SELECT DISTINCT input_file_name() FROM counts WHERE source = 'police'",
    )
    assert all("/source=police/" in path for (path,) in files_df.collect())
    assert re.search(
        r"PartitionFilters: \[[^\]]*source",
        files_df._jdf.queryExecution().executedPlan().toString(),
    )
    stations_df = publish.run_sql(
        published, "SELECT station_uid, pref_code FROM stations WHERE source = 'police'"
    )
    assert_rows(
        stations_df,
        [("police:9001:1", "01"), ("police:9001:2", "02"), ("police:9001:3", "01")],
    )


def test_month_is_fetched_with_retries_and_published_from_files(spark, lake, tmp_path):
    catalogue = json.dumps(
        [{"type": "typeB", "targetList": [{"link": "/7/typeB_north_2026_02.zip"}]}]
    ).encode()
    lines = [
        ",".join(COLUMN_HEADERS.values()),
        "2026/02/01 00:00,9001,1,試験東西,533945,2,7,12,5,100",
    ]
    archive = build_zip({"north.csv": "\r\n".join(lines).encode("cp932")})
    call_log = tmp_path / "calls.log"
    outage_file = tmp_path / "outage"
    outage_file.write_text("202602280000")

    def fake_fetch(url, _timeout_s):
        with call_log.open("a") as log:
            log.write(url + "\n")
        if not urlsplit(url).query:
            return (
                [catalogue]
                if url.endswith(".json")
                else [archive[:40], archive[40:] * (not outage_file.read_text())]
            )
        query = {
            name: value for name, (value,) in parse_qs(urlsplit(url).query).items()
        }
        filter_pattern = r"道路種別=3 AND 時間コード>=(\d+) AND 時間コード<=\d+2300 AND BBOX\(ジオメトリ,139.0,35.0,141.0,37.0,.*"
        first_hour = re.fullmatch(filter_pattern, query["cql_filter"])[1]
        if first_hour == outage_file.read_text():
            raise OSError("busy")
        header = "常時観測点コード,時間コード,上り・小型交通量,ジオメトリ"
        return [
            f'"{header}\\r\\n{query["typeNames"]},{first_hour},5,MULTIPOINT ((139.7 35.7))"'.encode()
        ]

    settings = Settings(
        catalog_url="https://opendata.example.invalid/list.json",
        api_url="https://api.example.invalid/wfs",
        api_layers={"tracan": "500", "cctv": "600"},
        attempts=2,
        retry_delay_s=0,
    )
    feeds = Feeds(
        spark, write_tables(tmp_path, region_config=[region("north"), region("south")])
    )
    coordinate_file = local_path(lake.coordinate_files) / "order" / "north.csv"
    coordinate_file.parent.mkdir(parents=True)
    coordinate_file.write_bytes(
        "版\r\n情報源コード,計測地点番号,経度,緯度\r\n9001,1,139.5,35.5".encode("cp932")
    )

    steps = (
        "fetch-police,parse-police,fetch-mlit,ingest-mlit,stations,unify,export-viewer"
    )
    with pytest.raises(MissingInput, match="2 downloads failed"):
        monthly.run_steps(feeds, lake, steps, "north", "2026-02", settings, fake_fetch)
    assert len(call_log.read_text().splitlines()) == 2 + 2 * 27 + 2 * 2
    assert_rows(lake.refused_archives.read().select("status"), [("bad_zip",)])

    outage_file.write_text("")
    call_log.write_text("")
    monthly.run_steps(feeds, lake, steps, "north", "2026-02", settings, fake_fetch)
    assert len(call_log.read_text().splitlines()) == 2 + 2
    assert lake.refused_archives.read().isEmpty()
    with pytest.raises(
        MissingInput, match=r"cannot be had: south 202602 \(not_listed\)$"
    ):
        monthly.run_steps(
            feeds, lake, "fetch-police", None, "2026-02", settings, fake_fetch
        )
    counts_df = (
        monthly.published_summary(lake)
        .filter("dataset = 'counts'")
        .select("source", "n_rows", "total_volume")
    )
    assert_rows(
        counts_df, [("police", 1, 12), ("mlit_tracan", 28, 140), ("mlit_cctv", 28, 140)]
    )
    stations_df = lake.read_master("202602").select("station_uid", "lon")
    assert_rows(
        stations_df,
        [("police:9001:1", 139.5), ("mlit:500", 139.7), ("mlit:600", 139.7)],
    )
    assert read_json(f"{lake.viewer}/202602/traffic_5m/20260201.json.gz") == {
        "202602010000": {"police:9001:1": 12}
    }
