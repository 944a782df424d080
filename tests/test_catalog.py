"""Test the open-data catalogue source. All snapshots, including the malformed ones, are synthetic."""

import json
from datetime import datetime

from roadtally.sources import catalog
from tests.builders import frame, input_frame, region
from tests.compare import assert_rows

NORTH = "typeB_north_2026_01.zip"
SOUTH = "typeB_south_2026_01.zip"


def build_catalog_json(*links):
    malformed_entries = [
        None,
        7,
        "typeB",
        {"type": "typeB"},
        {"type": "typeB", "targetList": {"link": "/x/y.zip"}},
    ]
    other_type = {"type": "typeC", "targetList": [{"link": f"/other/{NORTH}"}]}
    targets = [None, "text", {}, {"link": ""}, *({"link": link} for link in links)]
    return json.dumps(
        [*malformed_entries, other_type, {"type": "typeB", "targetList": targets}]
    )


def snapshots_frame(spark, *payloads):
    rows = (
        {"fetched_at": datetime(2026, 3, day), "catalog_json": payload}
        for day, payload in enumerate(payloads, 1)
    )
    return input_frame(spark, "catalog_snapshots", rows)


def test_only_well_formed_json_arrays_are_valid_snapshots(spark):
    valid_json = build_catalog_json(f"/1/{NORTH}")
    invalid_payloads = (
        None,
        "",
        "null",
        valid_json[:-1],
        valid_json + "x",
        valid_json + "}",
        valid_json + valid_json,
        valid_json.replace('"', "'"),
        "{}",
    )
    valid_df = catalog.parse_valid_snapshots(
        snapshots_frame(spark, f" {valid_json}\n", "[]", *invalid_payloads)
    )
    assert_rows(
        valid_df.select("fetched_at"),
        [(datetime(2026, 3, 1),), (datetime(2026, 3, 2),)],
    )


def test_download_plan_uses_first_exact_match_in_latest_valid_snapshot(spark):
    latest_json = build_catalog_json(
        f"/2/old_{NORTH}", f"/2/{NORTH}", f"/3/{NORTH}", f"/2/{SOUTH.upper()}"
    )
    regions_df = input_frame(
        spark, "region_config", map(region, ("north", "south", "west"))
    )
    downloaded_df = frame(
        spark, [("west", "202601")] * 2, region_key="string", year_month="string"
    )
    snapshots_df = snapshots_frame(
        spark, build_catalog_json(f"/1/{SOUTH}"), latest_json, "<html>"
    )
    plan_df = catalog.plan_downloads(
        snapshots_df, regions_df, downloaded_df, ["202601"], "x:"
    )
    expected = [
        ("north", f"x:/2/{NORTH}", "fetch"),
        ("south", None, "not_listed"),
        ("west", None, "held"),
    ]
    assert_rows(plan_df.drop("year_month"), expected)


def test_diff_skips_invalid_snapshots_but_includes_empty_ones(spark):
    snapshots_df = snapshots_frame(
        spark,
        build_catalog_json(f"/1/{NORTH}"),
        None,
        build_catalog_json(f"/3/{NORTH}", f"/1/{NORTH}"),
        "[]",
    )
    assert_rows(
        catalog.diff_snapshots(snapshots_df),
        [
            (datetime(2026, 3, 1), NORTH, "added", None, f"/1/{NORTH}"),
            (datetime(2026, 3, 3), NORTH, "reissued", f"/1/{NORTH}", f"/3/{NORTH}"),
            (datetime(2026, 3, 4), NORTH, "removed", f"/3/{NORTH}", None),
        ],
    )
