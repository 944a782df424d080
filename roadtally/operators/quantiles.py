"""Exact quantiles of integer volumes, computed from a histogram."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from roadtally.functions.columns import named


def _interpolated_percentile_sql(percentile: int) -> str:
    # Keep the position scaled by 100 so that integer quantiles have no floating-point error.
    position = f"{percentile} * (n_values - 1)"
    lower = f"min(value) FILTER (WHERE reached > {position} DIV 100)"
    upper = f"min(value) FILTER (WHERE reached > ({position} + 99) DIV 100)"
    return f"{lower} + ({upper} - {lower}) * max({position} % 100) / 100D"


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    weight: str = "1L",
) -> DataFrame:
    """Compute ``n_values``, ``mean`` and linearly interpolated ``p<percentile>`` columns over non-null values per key.

    Rows are pre-aggregated into a histogram, with each row counted ``weight`` times. Volumes have low
    cardinality, so even a heavily skewed group is small by the time it is sorted.
    """
    histogram_df = (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*keys, col(value_col).cast("bigint").alias("value"))
        .agg(*named(n=f"sum({weight})"))
    )
    running_window = Window.partitionBy(*keys).orderBy("value")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_df = histogram_df.withColumns(
        {
            "reached": F.sum("n").over(running_window),
            "n_values": F.sum("n").over(full_window),
        }
    )
    return cumulative_df.groupBy(*keys).agg(
        *named(
            n_values="sum(n)",
            mean="sum(CAST(value AS DOUBLE) * n) / sum(n)",
            **{
                f"p{percentile}": _interpolated_percentile_sql(percentile)
                for percentile in percentiles
            },
        )
    )
