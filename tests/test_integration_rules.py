"""Test the business rules of the count, hourly and station tables on small handwritten inputs."""

from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from roadtally.errors import MissingInput, SchemaMismatch
from roadtally.feeds import Feeds
from roadtally.plans import integration, quality, traffic
from tests.builders import (
    arrow_table,
    coordinate_row,
    highway_row,
    police_hour,
    police_row,
    region,
    write_tables,
)
from tests.compare import assert_rows

EIGHT_AM = datetime(2026, 1, 5, 8)


def test_police_completeness_counts_values_not_slots(spark, tmp_path):
    rows = police_hour(EIGHT_AM, 1, "full") + police_hour(
        EIGHT_AM, 1, "short", slots=11
    )
    rows += police_hour(EIGHT_AM, 1, "patched", slots=11) + police_hour(
        EIGHT_AM, 5, "patched", slots=1
    )
    rows += police_hour(EIGHT_AM, 1, "over") + police_hour(EIGHT_AM, 1, "over", slots=1)
    rows += [police_row(volume="x", no="blank")]
    hourly_df = Feeds(spark, write_tables(tmp_path, police_raw=rows)).hourly
    assert_rows(
        hourly_df.selectExpr(
            "substr(station_uid, 13)", "volume_1h", "n_obs", "quality"
        ),
        [
            ("full", 12, 12, "ok"),
            ("short", 11, 11, "partial"),
            ("patched", 16, 12, "ok"),
            ("over", 13, 13, "partial"),
            ("blank", None, 0, "missing"),
        ],
    )


def test_flags_set_count_quality_by_precedence_without_affecting_hourly_quality(
    spark, tmp_path
):
    tracan = [
        highway_row(
            code="1", up_missing="1", up_power="1", down_power="1", down_loop="1"
        ),
        highway_row(code="2", up_ultrasonic="1", down_power=" 1", down_small=""),
    ]
    cctv = [
        highway_row(code="1", up_gap_flag="1", down_gap_flag="2", camera_preset="1")
    ]
    feeds = Feeds(spark, write_tables(tmp_path, tracan_raw=tracan, cctv_raw=cctv))
    assert_rows(
        feeds.counts.filter("vehicle_class = 'small'").select(
            "source", "station_uid", "direction", "quality"
        ),
        [
            ("mlit_tracan", "mlit:1", "up", "missing"),
            ("mlit_tracan", "mlit:1", "down", "power_outage"),
            ("mlit_tracan", "mlit:2", "up", "sensor_ng"),
            ("mlit_tracan", "mlit:2", "down", "missing"),
            ("mlit_cctv", "mlit:1", "up", "partial_5m"),
            ("mlit_cctv", "mlit:1", "down", "camera_ng"),
        ],
    )
    expected = [
        ("mlit:1", EIGHT_AM, 120, 12, "ok", "mlit_cctv"),
        ("mlit:2", EIGHT_AM, 50, 5, "partial", "mlit_tracan"),
    ]
    assert_rows(feeds.hourly, expected)


def test_station_master_prefers_latest_version_and_last_valid_coordinates(
    spark, tmp_path
):
    versions = [
        ("10", "多数"),
        ("10", "多数"),
        ("9", None),
        ("9", "乙"),
        ("9", "甲"),
        ("", "空"),
    ]
    versioned_rows = [
        police_row(drm_version=version, station_name=name) for version, name in versions
    ]
    data_dir = write_tables(
        tmp_path,
        police_raw=[*versioned_rows, police_row(no="01")],
        region_config=[region("north")],
        coord_rows=[
            coordinate_row("1", "139.1", "35.1", 9),
            coordinate_row("\u30001 ", " 139.2", "35.2", 3, "order_2/north.csv"),
            coordinate_row("1", "139.3", "不明", 4, "order_2/north.csv"),
        ],
    )
    master_df = Feeds(spark, data_dir).master.select(
        "station_uid", "name", "pref_code", "lon", "location_source"
    )
    expected = [
        ("police:9001:1", "乙", "01", 139.2, "tmt_csv"),
        ("police:9001:01", "試験町１丁目東西", "01", None, "none"),
    ]
    assert_rows(master_df, expected)


def test_every_raw_row_is_either_counted_or_quarantined(spark, lake, tmp_path):
    rows = [
        police_row(),
        police_row(),
        police_row(no=""),
        police_row("2026/02/30 08:00", " 7"),
        police_row(None),
    ]
    assert (
        integration.parse_police_counts(
            spark, write_tables(tmp_path, police_raw=rows), lake.root
        ).count()
        == 2
    )
    quarantined_df = spark.read.parquet(f"{lake.root}/quarantine/police_raw").select(
        "volume", "feed", "verdict"
    )
    expected = [
        ("10", "police_raw", "no_station"),
        (" 7", "police_raw", "bad_time"),
        ("10", "police_raw", "bad_time"),
    ]
    assert_rows(quarantined_df, expected)


def test_gaps_span_months_and_peak_windows_exclude_gaps(spark, tmp_path):
    evening = datetime(2025, 12, 31, 21)
    rows = police_hour(evening, 3, slots=13) + police_hour(
        evening + timedelta(minutes=70), 90, slots=11
    )
    data_dir = write_tables(
        tmp_path, police_raw=[*rows, police_row("2026/1/2 0:07", None)]
    )
    assert_rows(
        quality.police_slot_gaps(spark, data_dir).drop("station_uid"),
        [
            (datetime(2025, 12, 31, 22, 5), datetime(2025, 12, 31, 22, 10), 1),
            (datetime(2025, 12, 31, 23, 5), datetime(2026, 1, 2, 0, 5), 300),
        ],
    )
    peaks_df = traffic.daily_peak_hour(spark, data_dir).drop("station_uid")
    assert_rows(peaks_df, [(date(2025, 12, 31), evening, 36, 3, 1.0)])


def test_missing_or_mistyped_column_raises_schema_mismatch(spark, tmp_path):
    table = arrow_table("police_raw", [police_row()])
    invalid_table = table.drop_columns(["volume", "obs_time"]).append_column(
        "volume", table["volume"].cast("int32")
    )
    pq.write_table(invalid_table, tmp_path / "police_raw.parquet")
    with pytest.raises(
        SchemaMismatch, match="obs_time is absent; volume is int, not string"
    ):
        integration.parse_police_counts(spark, str(tmp_path))


@pytest.mark.parametrize(
    "query",
    [
        integration.ingest_mlit_counts,
        integration.unify_counts,
        integration.build_station_master,
    ],
)
def test_directory_without_feeds_raises_missing_input(spark, tmp_path, query):
    with pytest.raises(MissingInput):
        query(spark, str(tmp_path))
