"""Top-N selection and row numbering without moving a whole table or skewed group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sort_array,
    spark_partition_id,
)

from roadtally.functions.columns import named
from roadtally.runtime import join_skewed_with_summary, materialize

Order = Sequence[Column | str]

# monotonically_increasing_id() stores the row's index within its partition in this many low bits.
_ROW_BITS = 33


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies the limit in every task before the shuffle, which reduces skew from hot keys.
    """
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(f"{rank_col} <= {n}")


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row per key according to ``order_by``."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def add_global_row_number(df: DataFrame, order_by: Order, output_col: str) -> DataFrame:
    """Number all rows from 0 using a range sort and per-partition offsets. ``order_by`` must be a total order."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {
                "_part": spark_partition_id(),
                "_place": monotonically_increasing_id() % (1 << _ROW_BITS),
            }
        )
    )
    partition_sizes = dict(sorted_df.groupBy("_part").count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    offset = expr(f"array({', '.join(f'{value}L' for value in offsets)})[_part]")
    return sorted_df.withColumn(output_col, offset + col("_place")).drop(
        "_part", "_place"
    )


def rank_within_groups(
    df: DataFrame, key: str, order_by: Order, rank_col: str, size_col: str
) -> DataFrame:
    """Add a 1-based row number (``rank_col``) and group size (``size_col``) per ``key``. Groups may span partitions."""
    numbered_df = add_global_row_number(df, [key, *order_by], "_row")
    group_stats_df = numbered_df.groupBy(key).agg(
        F.min("_row").alias("_first"), count("*").alias(size_col)
    )
    ranked_df = join_skewed_with_summary(numbered_df, group_stats_df, key).withColumn(
        rank_col, expr("CAST(_row - _first + 1 AS INT)")
    )
    return ranked_df.drop("_row", "_first")


def build_timeline(df: DataFrame, time_col: str) -> DataFrame:
    """Return the distinct ``time_col`` values with a 0-based ``step_no`` and their ``previous`` and ``next`` values.

    The collected array is bounded by the date range, regardless of the number of rows or stations.
    """
    times_df = (
        df.select(time_col)
        .distinct()
        .agg(sort_array(collect_list(time_col)).alias("times"))
    )
    return times_df.select(
        "times", posexplode("times").alias("step_no", time_col)
    ).select(
        time_col,
        "step_no",
        *named(previous="get(times, step_no - 1)", next="get(times, step_no + 1)"),
    )
