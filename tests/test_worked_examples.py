"""Boundary-case tests that compare queries on a few synthetic stations with hand-calculated results."""

from datetime import datetime, timedelta

from roadtally.plans import integration, quality, stations, traffic, viewer
from roadtally.schemas import CLASS_COUNT_COLUMNS
from tests.builders import (
    coordinate_row,
    highway_row,
    police_hour,
    police_row,
    write_tables,
)
from tests.compare import assert_rows

MONDAY = datetime(2026, 1, 5)


def hour(offset):
    return MONDAY + timedelta(hours=offset)


def highway_series(volumes, code="500", **overrides):
    """Build complete hours of highway rows from a mapping of hour offsets to cross-section totals."""
    return [
        highway_row(f"{hour(n):%Y%m%d%H%M}", 0, code, up_small=str(total), **overrides)
        for n, total in volumes.items()
    ]


def police_series(volumes, station_no="1"):
    """Build complete hours of police rows from a mapping of hour offsets to per-slot volumes."""
    return [
        row
        for n, volume in volumes.items()
        for row in police_hour(hour(n), volume, station_no)
    ]


def test_sparkline_window_spans_step_96_boundary(spark, tmp_path):
    alternate_hour_rows = highway_series(
        dict.fromkeys(range(0, 220, 2), 1), "unlocated", lon=None
    )
    data_dir = write_tables(
        tmp_path,
        tracan_raw=alternate_hour_rows + highway_series({2 * 90: 7, 2 * 100: 0}),
    )
    # For steps 89 to 102, the window (12 preceding, 11 following) contains both steps 90 and 100. The last step is 109.
    volume_by_step = {90: 7, 100: 0}
    expected = [
        (
            "mlit:500",
            hour(2 * step),
            volume_by_step.get(step),
            [volume_by_step.get(n) for n in range(step - 12, min(step + 12, 110))],
            7,
        )
        for step in range(89, 103)
    ]
    assert_rows(viewer.station_sparklines(spark, data_dir), expected)


def test_volume_at_band_threshold_falls_in_higher_band(spark, tmp_path):
    scale_rows = highway_series(dict.fromkeys(range(7), 200), "unlocated", lon=None)
    boundary_rows = highway_series(dict(enumerate([11, 12, 123, 124, 199, 200])))
    data_dir = write_tables(tmp_path, tracan_raw=scale_rows + boundary_rows)
    expected = [
        (hour(n), "mlit_tracan", band, 1, 200)
        for n, band in enumerate([0, 1, 4, 5, 5, 6, -1])
    ]
    assert_rows(viewer.intensity_bands(spark, data_dir), expected)


def test_frame_deltas_clear_station_once_at_next_step_and_not_after_last_step(
    spark, tmp_path
):
    timeline_rows = highway_series({5: 1, 6: 1}, "unlocated", lon=None)
    data_dir = write_tables(
        tmp_path, tracan_raw=timeline_rows + highway_series({0: 4, 1: 4, 9: 0})
    )
    expected = [
        (hour(0), "set", 4),
        (hour(1), "set", 4),
        (hour(5), "clear", None),
        (hour(9), "set", 0),
    ]
    assert_rows(viewer.frame_deltas(spark, data_dir).drop("station_uid"), expected)


def test_area_volume_falls_back_to_lower_ranked_sensor_in_section(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        tracan_raw=highway_series({0: 100})
        + highway_series({0: 1000}, "on the edge", lon="140.0"),
        police_raw=police_series({0: 0, 1: 0}, "1") + police_series({0: 2, 1: 3}, "2"),
        coord_rows=[coordinate_row(no, "139.7002", "35.7001", int(no)) for no in "12"],
        study_areas=[
            {
                "area_id": 1,
                "min_lon": 139.0,
                "min_lat": 35.0,
                "max_lon": 140.0,
                "max_lat": 36.0,
            }
        ],
    )
    assert_rows(
        traffic.deduplicated_area_volume(spark, data_dir),
        [(1, hour(0), 2, 1, 1100), (1, hour(1), 1, 0, 36)],
    )


def test_anomaly_must_strictly_exceed_both_thresholds(spark, tmp_path):
    volumes_by_hour_of_day = {
        0: [100, 100, 100, 120, 79],
        1: [90, 100, 100, 150, 49],
        2: [100, 100, 500],
        3: [10, 12, 14, 100, None, 9000],
    }
    volumes = {
        24 * day + n: total
        for n, totals in volumes_by_hour_of_day.items()
        for day, total in enumerate(totals)
        if total
    }
    anomalies_df = quality.hourly_anomalies(
        spark, write_tables(tmp_path, tracan_raw=highway_series(volumes))
    )
    expected = [
        (hour(96), 79, 100, 0, "low"),
        (hour(97), 49, 100, 10, "low"),
        (hour(75), 100, 13, 2, "high"),
    ]
    assert_rows(anomalies_df.drop("station_uid"), expected)


def test_zero_run_ends_only_at_complete_nonzero_hour(spark, tmp_path):
    rows = police_series(
        {
            **dict.fromkeys([0, 1, 2, 4, 8, 9], 0),
            10: 1,
            **dict.fromkeys(range(11, 16), 0),
        }
    )
    rows += police_hour(hour(3), 50, slots=11) + police_series(
        dict.fromkeys(range(6), 0), "2"
    )
    expected = [("police:9001:1", hour(0), hour(9), 6, False, False)]
    expected += [("police:9001:2", hour(0), hour(5), 6, True, True)]
    assert_rows(
        quality.zero_runs(spark, write_tables(tmp_path, police_raw=rows)), expected
    )


def test_five_minute_deduplication_ranks_by_fetch_time_then_completeness_then_total_then_kind(
    spark, tmp_path
):
    def make_row(minute, volume, kind="tracan", **overrides):
        return highway_row(f"2026010500{minute:02d}", volume, kind=kind, **overrides)

    rows = [
        make_row(0, 9),
        make_row(
            0, 1, fetched_at=datetime(2026, 1, 7), **dict.fromkeys(CLASS_COUNT_COLUMNS)
        ),
    ]
    rows += [
        make_row(5, 9, up_small=None),
        make_row(5, 1),
        make_row(10, 1, "cctv"),
        make_row(10, 2),
        make_row(17, 3),
        make_row(17, 3, "cctv"),
    ]
    police_rows = [police_row("2026/01/05 00:20", volume) for volume in "49"]
    data_dir = write_tables(tmp_path, mlit_5m_raw=rows * 2, police_raw=police_rows)
    totals_df = integration.unified_5m(spark, data_dir).selectExpr(
        "minute(ts)", "volume_total_5m", "quality", "source"
    )
    expected = [
        (0, None, "missing", "mlit_tracan"),
        (5, 6, "ok", "mlit_tracan"),
        (10, 12, "ok", "mlit_tracan"),
    ]
    assert_rows(
        totals_df, [*expected, (17, 18, "ok", "mlit_cctv"), (20, 9, "ok", "police")]
    )


def test_stuck_reading_requires_two_consecutive_hours_of_same_nonzero_value(
    spark, tmp_path
):
    rows = police_series({0: 7, 1: 7, 2: 8, 4: 8, 5: 0, 6: 0, 7: 3, 8: 3}) + [
        police_row("2026/01/05 08:55", "4")
    ]
    stuck_df = quality.stuck_readings(spark, write_tables(tmp_path, police_raw=rows))
    assert_rows(stuck_df, [("police:9001:1", hour(0), hour(1), 2, 7)])


def test_feed_total_check_requires_all_four_counts(spark, tmp_path):
    rows = [highway_row(up_total=total) for total in ("30", "35", "28", "junk")]
    rows += [highway_row(up_total="99", up_large=None, down_total="30")]
    actual_df = quality.feed_total_check(spark, write_tables(tmp_path, tracan_raw=rows))
    assert_rows(
        actual_df.drop("station_uid", "source"), [("up", 3, 2, 3), ("down", 1, 0, 0)]
    )


def test_publication_delays_are_measured_from_month_end(spark, tmp_path):
    supplement_ts = datetime(2026, 3, 11, 18)
    rows = [police_row()] * 3 + [
        police_row(published_at=supplement_ts),
        police_row("never", published_at=supplement_ts),
    ]
    delays_df = quality.publication_delays(
        spark, write_tables(tmp_path, police_raw=rows)
    )
    assert_rows(
        delays_df.select("delay_days", "n_rows", "complete_pct"),
        [(29, 3, 75.0), (39, 1, 100.0)],
    )


def test_station_move_is_measured_from_most_frequent_position(spark, tmp_path):
    rows = highway_series({0: 1, 1: 1, 2: 1}) + highway_series(
        {3: 1, 7: 1}, lat="35.7101"
    )
    rows += highway_series({8: 1}, lon="")
    moves_df = stations.highway_station_moves(
        spark, write_tables(tmp_path, tracan_raw=rows)
    )
    actual_df = moves_df.selectExpr(
        "lat", "n_rows", "first_ts", "last_ts", "round(dist_m)"
    )
    assert_rows(actual_df, [(35.7101, 2, hour(3), hour(7), 1112.0)])


def test_bands_use_default_scale_when_all_volumes_are_zero(spark, tmp_path):
    data_dir = write_tables(tmp_path, tracan_raw=highway_series({0: 0}))
    assert_rows(
        viewer.intensity_bands(spark, data_dir), [(hour(0), "mlit_tracan", 0, 1, 1000)]
    )


def test_band_scale_truncates_interpolated_percentile(spark, tmp_path):
    data_dir = write_tables(tmp_path, tracan_raw=highway_series({0: 0, 1: 50}))
    expected = [(hour(0), "mlit_tracan", 0, 1, 49), (hour(1), "mlit_tracan", 6, 1, 49)]
    assert_rows(viewer.intensity_bands(spark, data_dir), expected)
