"""Tests that grid-based spatial searches match brute-force pairwise comparison."""

import itertools
import random

import pytest

from roadtally.operators import spatial
from tests import plain
from tests.builders import frame
from tests.compare import assert_rows

# An urban area, the antimeridian, a high latitude, and (0, 0), the usual default for missing coordinates.
CENTRES = ((139.7, 35.7), (179.999, -17.0), (20.0, 84.5), (0.0, 0.0))


def generate_points(prefix, n, seed, spread=0.006):
    """Generate ``n`` points around ``CENTRES``, a third of them with identical coordinates."""
    rng = random.Random(seed)
    points = [(f"{prefix}{index:04d}", 139.7, 35.7) for index in range(n // 3)]
    for index in range(n // 3, n):
        lon, lat = rng.choice(CENTRES)
        lon = (lon + rng.uniform(-spread, spread) + 180) % 360 - 180
        points.append((f"{prefix}{index:04d}", lon, lat + rng.uniform(-spread, spread)))
    return points


def stations(spark, points):
    rows = (
        (uid, uid.split(":")[0], "tracan" if uid[0] == "m" else None, lon, lat)
        for uid, lon, lat in points
    )
    return frame(
        spark,
        rows,
        station_uid="string",
        source="string",
        observer_type="string",
        lon="double",
        lat="double",
    )


def distance_m(a, b):
    return plain.distance_m(*a[1:], *b[1:])


def is_same_section(a, b):
    return (
        abs(a[2] - b[2]) < 0.002
        and abs(a[1] - b[1]) < 0.003
        and distance_m(a, b) <= 150
    )


POLICE_STATIONS = [
    *generate_points("police:", 300, 1),
    ("police:swapped", 35.7, 139.7),
    ("police:huge", 1e300, -1e300),
]
HIGHWAY_STATIONS = [*generate_points("mlit:", 90, 2), ("mlit:swapped", 35.7001, 139.7)]


@pytest.mark.parametrize(
    "radius_m, split_dense", [(150, False), (500, False), (500, True)]
)
def test_radius_join_returns_each_pair_once(spark, monkeypatch, radius_m, split_dense):
    monkeypatch.setattr(spatial, "POINTS_PER_SHARE", 16)
    right_df = spatial.prepare_right_side(
        stations(spark, HIGHWAY_STATIONS).withColumnRenamed("station_uid", "other_uid"),
        "other_uid",
    )
    actual_df = spatial.join_within_radius(
        stations(spark, POLICE_STATIONS[:-1]),
        right_df,
        radius_m,
        split_dense=split_dense,
    )
    expected = [
        (a[0], b[0])
        for a in POLICE_STATIONS[:-1]
        for b in HIGHWAY_STATIONS
        if distance_m(a, b) <= radius_m
    ]
    assert_rows(actual_df.select("station_uid", "other_uid"), expected)


@pytest.mark.parametrize("n_targets", [0, 2, 900])
def test_k_nearest_is_exact_near_and_far_from_dense_clusters(spark, n_targets):
    rng = random.Random(3)
    far_points = [
        (f"far:{index}", rng.uniform(-180, 180), rng.uniform(-85, 85))
        for index in range(40)
    ]
    points = generate_points("near:", 60, 4) + far_points
    targets = generate_points("mlit:", n_targets, 5)
    actual_df = spatial.find_k_nearest(
        stations(spark, points), stations(spark, targets), 3
    )
    expected = [
        (point[0], rank, uid, dist_m)
        for point in points
        for rank, (dist_m, uid) in enumerate(
            sorted((distance_m(point, target), target[0]) for target in targets)[:3], 1
        )
    ]
    assert_rows(
        actual_df.select("station_uid", "near_rank", "nearest_uid", "dist_m"), expected
    )


def test_bounding_box_join_matches_contained_points_for_all_box_sizes(spark):
    rng = random.Random(6)
    boxes = [
        (139.7, 35.7, 139.7, 35.7),
        (140.0, 35.0, 139.0, 36.0),
        (-1e301, -1e301, 1e301, 1e301),
    ]
    for size in (1e-4, 1e-3, 0.004, 0.0625, 1.0, 50.0):
        for _, lon, lat in rng.sample(POLICE_STATIONS[:-1], 8):
            boxes.append(
                (lon - size * rng.random(), lat, lon + size, lat + size * rng.random())
            )
    bounds_schema = dict.fromkeys(
        ("min_lon", "min_lat", "max_lon", "max_lat"), "double"
    )
    boxes_df = frame(
        spark,
        ((index, *box) for index, box in enumerate(boxes)),
        box="int",
        **bounds_schema,
    )
    actual_df = spatial.join_bounding_boxes(
        stations(spark, [*POLICE_STATIONS, ("police:unlocated", None, None)]), boxes_df
    )
    expected = [
        (uid, index)
        for uid, lon, lat in POLICE_STATIONS
        for index, (west, south, east, north) in enumerate(boxes)
        if west <= lon <= east and south <= lat <= north
    ]
    assert_rows(actual_df.select("station_uid", "box"), expected)
