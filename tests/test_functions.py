"""Test column expressions against Python reference implementations. Malformed values are synthetic."""

import itertools
import random
from datetime import datetime

import pytest
from pyspark.sql.functions import col, size

from roadtally.errors import InvalidRequest
from roadtally.functions import geo, numbers, stations, text, times
from tests import plain
from tests.builders import frame
from tests.compare import assert_rows

NUMBER_CELLS = [
    *(
        "0",
        "12",
        " 12 ",
        "007",
        "+7",
        "-1",
        "1.5",
        "2.5",
        "-2.5",
        "0.5",
        "-0.5",
        ".5",
        "5.",
        "1e2",
        "15E-1",
        "0e99",
    ),
    *(
        "2.4999999999999999999",
        "2147483647",
        "2147483647.4",
        "2147483647.5",
        "-2147483648",
        "-2147483649",
    ),
    *(
        "99999999999",
        "1e400",
        "1e-400",
        "1e-999999999",
        None,
        "",
        " ",
        "-",
        ".",
        "x",
        "NaN",
        "Infinity",
        "１２",
    ),
    *("1,024", "1_000", "12\n", "\t12", "12d", "0x10", "1 2"),
]


def evaluate(spark, values, expression, data_type="string"):
    return frame(spark, ((value,) for value in values), cell=data_type).select(
        "cell", expression
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_counts_and_numbers_are_parsed_leniently(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    counts_df = evaluate(session, NUMBER_CELLS, numbers.parse_vehicle_count("cell"))
    assert_rows(counts_df, [(cell, plain.count(cell)) for cell in NUMBER_CELLS])
    doubles_df = evaluate(session, NUMBER_CELLS, numbers.parse_finite_double("cell"))
    assert_rows(
        doubles_df,
        [(cell, plain.number((cell or "").strip(" "))) for cell in NUMBER_CELLS],
    )


def test_only_valid_timestamps_are_parsed(spark):
    fields = (
        ("2026", "2024", "2000", "1900", "0000"),
        ("0", "2", "02", "03", "4", "12", "13"),
    )
    fields += (
        ("0", "8", "08", "29", "30", "31", "32"),
        ("2", "02", "23", "24"),
        ("5", "30", "60"),
    )
    inputs = ["{}/{}/{} {}:{}".format(*parts) for parts in itertools.product(*fields)]
    inputs += [
        None,
        "",
        "2026/01/04",
        "2026-01-03 07:15",
        "2026/01/03 07:15:00",
        " 2026/1/3 7:15",
        "2026/1/3 7:15\n",
    ]
    assert_rows(
        evaluate(spark, inputs, times.police_time("cell")),
        [(c, plain.parse_police_time(c)) for c in inputs],
    )
    codes = ["".join(parts) for parts in itertools.product(*fields)] + [
        None,
        "",
        "2.02601E+11",
        "+20260103071",
    ]
    assert_rows(
        evaluate(spark, codes, times.highway_time("cell")),
        [(c, plain.parse_highway_time(c)) for c in codes],
    )


def test_timestamp_in_session_dst_gap_is_preserved(spark):
    dst_gap_ts = datetime(2026, 3, 8, 2, 35)
    derived_df = (
        frame(spark, [(dst_gap_ts,)], ts="timestamp_ntz")
        .withColumns(
            {"minutes": times.epoch_minute("ts"), "month": times.month_code("ts")}
        )
        .select(
            times.hour_start("ts"),
            times.from_epoch_minute("minutes"),
            times.step_code("ts"),
            times.step_label("ts"),
            times.month_label("month"),
        )
    )
    assert_rows(
        derived_df,
        [
            (
                datetime(2026, 3, 8, 2),
                dst_gap_ts,
                "202603080235",
                "03-08(日) 02:35",
                "2026年3月",
            )
        ],
    )


def test_days_of_month_matches_month_length(spark):
    lengths = {"202402": 29, "202602": 28, "202604": 30, "202512": 31}
    assert_rows(
        evaluate(spark, lengths, size(times.days_of_month("cell"))), lengths.items()
    )


def test_month_arguments_are_normalised_and_validated():
    assert (
        times.normalise_month("2026-01") == times.normalise_month("202601") == "202601"
    )
    with pytest.raises(InvalidRequest):
        times.normalise_month("2026-13")


def test_csv_parsing_matches_reference_and_round_trips(spark):
    rng = random.Random(1)
    lines = {
        "".join(rng.choices('a道 ,,""\\', k=rng.randint(1, 9))) for _ in range(3000)
    } | {f'"{"x," * 20_000}"'}
    parsed_df = evaluate(spark, lines, text.csv_cells(col("cell")).alias("cells"))
    round_trip_df = parsed_df.withColumn("line", text.csv_line(col("cells"))).select(
        "cell", text.csv_cells(col("line"))
    )
    expected = [(line, plain.cells(line)) for line in lines]
    assert_rows(parsed_df, expected)
    assert_rows(round_trip_df, expected)


def test_direction_hint_is_the_last_two_characters(spark):
    hints = {"試験町東西": "東西", "東西 ": "西 ", "𠮷南": "𠮷南", "東": "", None: None}
    assert_rows(evaluate(spark, hints, stations.direction_hint("cell")), hints.items())


def test_unknown_location_sources_are_restricted(spark):
    is_open_by_source = {
        "mlit_api": True,
        "tmt_csv": False,
        "MLIT_API": False,
        "other": False,
        None: False,
    }
    df = frame(
        spark, ((source,) for source in is_open_by_source), location_source="string"
    )
    assert_rows(df.select("*", stations.has_open_licence()), is_open_by_source.items())


def test_mesh_centres(spark):
    centres = {
        "533945": (139.6875, 35.70833333333),
        "533948": None,
        " 533945": None,
        "53394": None,
        None: None,
    }
    assert_rows(evaluate(spark, centres, geo.mesh_centre("cell")), centres.items())


def test_point_in_polygon_handles_concave_ring(spark):
    ring = [(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (2.0, 1.0), (0.0, 4.0)]
    points = {
        (1.0, 1.0): True,
        (2.0, 3.0): False,
        (3.5, 2.0): True,
        (5.0, 1.0): False,
        (-1.0, 0.0): False,
    }
    ring_type = "array<struct<lon:double,lat:double>>"
    df = frame(
        spark,
        ((*point, ring) for point in points),
        lon="double",
        lat="double",
        ring=ring_type,
    )
    result_df = df.select("lon", "lat", geo.inside_ring("ring", "lon", "lat"))
    assert_rows(result_df, [(*point, is_inside) for point, is_inside in points.items()])
