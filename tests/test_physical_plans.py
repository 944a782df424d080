"""Test the physical plan properties that determine performance at scale."""

import re

from roadtally.feeds import Feeds
from roadtally.operators.counts import highway_counts, in_police_month, police_rows
from roadtally.runtime import broadcast_if_small, join_skewed_with_summary
from tests.builders import input_frame, police_row


def get_physical_plan(df):
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE), plan


def test_hourly_totals_read_four_columns_parse_once_and_shuffle_once(spark, tiny_dir):
    operators, plan = get_physical_plan(Feeds(spark, tiny_dir).police_hourly)
    assert (
        "ReadSchema: struct<obs_time:string,joho_gen_code:string,station_no:string,volume:string>"
        in plan
    )
    assert plan.count("RLIKE(obs_time") == 1
    assert [
        operator
        for operator in operators
        if "Aggregate" in operator or operator == "Exchange"
    ] == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]


def test_unpivot_scans_each_feed_once_without_a_shuffle(spark, tiny_dir):
    operators, _ = get_physical_plan(
        highway_counts(Feeds(spark, tiny_dir).highway_rows)
    )
    assert operators.count("Scan") == 2 and "Exchange" not in operators


def test_month_filter_is_pushed_down_for_padded_and_unpadded_formats(spark, tiny_dir):
    _, plan = get_physical_plan(
        police_rows(
            Feeds(spark, tiny_dir).table("police_raw").filter(in_police_month("202601"))
        )
    )
    assert (
        "Or(StringStartsWith(obs_time,2026/01/),StringStartsWith(obs_time,2026/1/))"
        in plan
    )
    times = (
        "2026/01/05 08:00",
        "2026/1/5 8:00",
        "2026/11/05 08:00",
        "2025/01/05 08:00",
    )
    assert (
        input_frame(spark, "police_raw", map(police_row, times))
        .filter(in_police_month("202601"))
        .count()
        == 2
    )


def test_reading_a_table_does_not_modify_session_config(spark, tiny_dir):
    session = spark.newSession()
    conf_before = session.conf.getAll
    Feeds(session, tiny_dir).table("police_raw")
    assert session.conf.getAll == conf_before


def test_broadcast_join_is_used_only_within_row_limit(spark, monkeypatch):
    monkeypatch.setattr("roadtally.runtime.BROADCAST_MAX_ROWS", 10)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for n_rows, expected_join in ((10, "BroadcastHashJoin"), (11, "SortMergeJoin")):
        operators, _ = get_physical_plan(
            session.range(1000).join(broadcast_if_small(session.range(n_rows)), "id")
        )
        assert expected_join in operators


def test_summary_join_splits_skewed_partition(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "40")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = session.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "sha1(string(id))"
    )
    joined_df = join_skewed_with_summary(df, df.groupBy("key").count(), "key")
    assert joined_df.toArrow().num_rows == 90_000
    assert "skew=true" in get_physical_plan(joined_df)[1]
