"""Tests for map matching stations to a small synthetic road network and the resulting cordon counts."""

import math
from datetime import datetime

import pyarrow.parquet as pq

from roadtally.operators.road_network import match_to_links, filter_invalid_links
from roadtally.plans.traffic import cordon_counts
from tests.builders import (
    arrow_table,
    coordinate_row,
    frame,
    input_frame,
    police_hour,
    write_tables,
)
from tests.compare import assert_rows


def at(east_m, north_m):
    """Convert metre offsets to coordinates near 60 N, where a degree of longitude is half as long as one of latitude."""
    return {"lon": 139.0 + east_m / 111_195 / 0.5, "lat": 60.0 + north_m / 111_195}


def link(link_id, name, *path):
    return {"link_id": link_id, "junction_name": name, "path": list(path)}


def test_link_matching_ranks_by_name_then_heading_then_distance_then_id(spark):
    links = [
        link(1, "本町 1丁目", at(-2000, 5), at(2000, 5)),
        link(2, "本町　1丁目", at(2000, -5), at(0, -5), at(0, -5), at(-2000, -5)),
        link(3, "港橋", at(600, 45), at(400, 45)),
        link(5, None, at(1000, -300), at(1000, 300)),
        link(4, "", at(999.996, -300), at(999.996, 300)),
        link(6, None, at(0, 1000), at(100, 1000), at(0, 1000)),
        link(7, None, at(0, 2000), at(100, 2000), at(100, 2101)),
        link(8, "本町1丁目", at(0, -4)),
        link(9, "本町1丁目", at(0, -4), at(9, -4), at(math.inf, 0)),
        link(10, "本町1丁目", at(0, -4), at(9, -4), None),
        {"link_id": 11},
    ]
    cases = {
        "heads east, nearer the other lane": (
            "本町１丁目西東",
            at(0, -4),
            1,
            9,
            True,
            True,
        ),
        "heads west": ("本町１丁目東西", at(0, -4), 2, 1, True, True),
        "named after a far road the other way": (
            "港橋西東",
            at(500, 6),
            3,
            39,
            True,
            False,
        ),
        "as near to the centimetre": ("南北", at(1003, 100), 4, 3, False, True),
        "no name": (None, at(-1500, -1), 2, 4, False, False),
        "on a closed path": ("環西東", at(50, 1002), 6, 2, False, False),
        "on a road that turns away": ("角西東", at(50, 2002), 7, 2, False, False),
        "just within reach of the end": ("端西東", at(2029, 45), 1, 49, False, True),
        "just beyond it": ("端西東", at(2031, 45), None, None, None, None),
        "unlocated": (
            "本町１丁目西東",
            {"lon": None, "lat": None},
            None,
            None,
            None,
            None,
        ),
    }
    rows = (
        (uid, name, name and name[-2:], *coords.values())
        for uid, (name, coords, *_) in cases.items()
    )
    links_df = input_frame(spark, "road_links", links)
    matched_df = match_to_links(
        frame(
            spark,
            rows,
            station_uid="string",
            name="string",
            direction_hint="string",
            lon="double",
            lat="double",
        ),
        links_df,
    )
    actual_df = matched_df.selectExpr(
        "station_uid", "link_id", "round(dist_m)", "name_match", "heading_match"
    )
    assert_rows(actual_df, [(uid, *case[2:]) for uid, case in cases.items()])
    expected_reasons = [
        (8, "too_few_points"),
        (9, "bad_coordinate"),
        (10, "bad_coordinate"),
        (11, "too_few_points"),
    ]
    assert_rows(
        filter_invalid_links(links_df).select("link_id", "reason"), expected_reasons
    )


def test_cordon_counts_use_one_working_station_per_crossing_link(spark, tmp_path):
    eight_am = datetime(2026, 1, 5, 8)
    nine_am = datetime(2026, 1, 5, 9)
    eastbound = {"station_name": "西門西東"}
    rows = police_hour(eight_am, 0, "1", **eastbound) + police_hour(
        eight_am, 1, "2", **eastbound
    )
    rows += police_hour(eight_am, 2, "3", **eastbound) + police_hour(
        nine_am, 3, "3", **eastbound
    )
    rows += police_hour(eight_am, 4, "4", **eastbound) + police_hour(
        eight_am, 5, "5", station_name="北門北南"
    )
    locations = {
        "1": at(0, 502),
        "2": at(0, 502),
        "3": at(0, 502),
        "4": at(1000, 502),
        "5": at(500, 1000),
    }
    links = [
        link(1, None, at(-100, 500), at(100, 500)),
        link(2, None, at(-100, 500), at(100, 500)),
        link(3, None, at(900, 500), at(1100, 500)),
        link(4, None, at(500, 900), at(500, 1100)),
        link(5, None, at(-100, 200), at(500, 200), at(1100, 200)),
        link(6, None, at(300, 300), at(400, 300)),
    ]
    data_dir = write_tables(
        tmp_path,
        police_raw=rows,
        coord_rows=[
            coordinate_row(no, *map(str, coords.values()), int(no))
            for no, coords in locations.items()
        ],
        study_areas=[
            {"area_id": 7, "ring": [at(0, 0), at(1000, 0), at(1000, 1000), at(0, 1000)]}
        ],
    )
    pq.write_table(arrow_table("road_links", links), tmp_path / "own_network.parquet")
    counts_df = cordon_counts(
        spark, data_dir, links=str(tmp_path / "own_network.parquet")
    )
    assert_rows(
        counts_df,
        [
            (7, "in", eight_am, 2, 1, 12),
            (7, "in", nine_am, 2, 1, 36),
            (7, "out", eight_am, 2, 1, 48),
        ],
    )
