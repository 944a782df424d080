"""Test row numbering and quantiles across many partitions, with data skewed towards one key."""

import random

import numpy as np

from roadtally.operators.quantiles import compute_exact_quantiles
from roadtally.operators.ranking import (
    add_global_row_number,
    rank_within_groups,
    build_timeline,
)
from tests.builders import frame
from tests.compare import assert_rows

_RNG = random.Random(1)
ROWS = [
    (_RNG.choice(["hot"] * 6 + list("abc")), value)
    for value in _RNG.sample(range(-500, 2500), 2000)
]
ROWS += [("single", 7000)]


def groups():
    return {
        key: sorted(value for row_key, value in ROWS if row_key == key)
        for key, _ in dict(ROWS).items()
    }


def test_rows_are_numbered_without_gaps(spark, many_partitions):
    df = frame(spark, ROWS, key="string", value="int")
    expected = [(*row, number) for number, row in enumerate(sorted(ROWS))]
    assert_rows(add_global_row_number(df, ["key", "value"], "number"), expected)
    assert (
        add_global_row_number(df.filter("value > 9000"), ["value"], "number").count()
        == 0
    )


def test_groups_are_ranked_across_partitions(spark, many_partitions):
    ranked_df = rank_within_groups(
        frame(spark, ROWS, key="string", value="int"), "key", ["value"], "rank", "size"
    )
    expected = [
        (key, n, rank, len(values))
        for key, values in groups().items()
        for rank, n in enumerate(values, 1)
    ]
    assert_rows(ranked_df.select("key", "value", "rank", "size"), expected)


def test_timeline_links_distinct_values(spark):
    timeline_df = build_timeline(frame(spark, [(9,), (2,), (9,), (5,)], at="int"), "at")
    assert_rows(timeline_df, [(2, 0, None, 5), (5, 1, 2, 9), (9, 2, 5, None)])


def test_quantiles_interpolate_like_numpy(spark):
    df = frame(
        spark,
        [*((key, value // 40) for key, value in ROWS), ("hot", None)],
        key="string",
        volume="int",
    )
    binned = {key: np.array(values) // 40 for key, values in groups().items()}
    expected = [
        (key, len(values), values.mean(), *np.percentile(values, [0, 50, 99, 100]))
        for key, values in binned.items()
    ]
    assert_rows(
        compute_exact_quantiles(df, ["key"], "volume", [0, 50, 99, 100]), expected
    )
