"""Detect sensor faults from hourly volumes. The police feed has no fault flags, so these checks act as a proxy.

Each window partition holds hourly totals for a single station, so its size is bounded by the date range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, hour, lead, median

from roadtally.functions.columns import named
from roadtally.functions.times import is_weekday
from roadtally.operators.hourly import filter_complete_hours


def compute_station_health(
    hourly_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count complete hours for each station that has any, and set ``always_zero`` if they all have zero volume."""
    per_source_df = (
        filter_complete_hours(hourly_df)
        .groupBy(*group_cols, "station_uid", "source")
        .agg(*named(n="count(*)", peak="max(volume_1h)"))
    )
    return per_source_df.groupBy(*group_cols, "station_uid").agg(
        *named(source="min(source)", n_ok_hours="sum(n)", always_zero="max(peak) = 0")
    )


def zero_stations(hourly_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return stations whose maximum volume over complete hours is zero; they are likely broken or switched off."""
    return (
        compute_station_health(hourly_df, group_cols)
        .filter("always_zero")
        .drop("always_zero")
    )


def summarise_always_zero_stations(
    health_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the always-zero stations per source in ``compute_station_health`` output."""
    return health_df.groupBy(*group_cols, "source").agg(
        *named(
            n_ok_stations="count(*)",
            n_zero_stations="count_if(always_zero)",
            zero_pct="round(100D * count_if(always_zero) / count(*), 2)",
        )
    )


def filter_healthy_station_hours(hourly_df: DataFrame) -> DataFrame:
    """Return complete hours, excluding always-zero stations."""
    peak_volume = F.max("volume_1h").over(Window.partitionBy("station_uid"))
    return (
        filter_complete_hours(hourly_df)
        .withColumn("peak", peak_volume)
        .filter("peak != 0")
        .drop("peak")
    )


def find_zero_runs(hourly_df: DataFrame, min_hours: int = 6) -> DataFrame:
    """Find runs of at least ``min_hours`` complete zero-volume hours. Only a complete non-zero hour ends a run."""
    window = Window.partitionBy("station_uid").orderBy("ts_hour")
    labelled_df = filter_complete_hours(hourly_df).withColumns(
        {
            "breaks": count_if(col("volume_1h") != 0).over(window),
            "is_last": lead("ts_hour").over(window).isNull(),
        }
    )
    runs_df = (
        labelled_df.filter("volume_1h = 0")
        .groupBy("station_uid", "breaks")
        .agg(
            *named(
                first_hour="min(ts_hour)",
                last_hour="max(ts_hour)",
                n_hours="count(*)",
                ongoing="any(is_last)",
            )
        )
    )
    long_runs_df = runs_df.filter(col("n_hours") >= min_hours)
    return long_runs_df.withColumn("whole_period", expr("ongoing AND breaks = 0")).drop(
        "breaks"
    )


def detect_anomalies(
    hourly_df: DataFrame,
    min_rows: int = 4,
    min_mads: float = 5,
    min_vehicles: float = 20,
) -> DataFrame:
    """Find complete hours that are outliers for their station, hour of day and day type.

    An outlier differs from the median by more than both ``min_mads`` median absolute deviations and ``min_vehicles``.
    """
    window = Window.partitionBy("station_uid", "hour_of_day", "on_weekday")
    return (
        filter_complete_hours(hourly_df)
        .withColumns(
            {"hour_of_day": hour("ts_hour"), "on_weekday": is_weekday("ts_hour")}
        )
        .withColumns(
            {
                "n_alike": count("*").over(window),
                "median_volume": median("volume_1h").over(window),
            }
        )
        .filter(col("n_alike") >= min_rows)
        .withColumn("deviation", expr("abs(volume_1h - median_volume)"))
        .withColumn("mad", median("deviation").over(window))
        .filter(f"deviation > {min_mads} * mad AND deviation > {min_vehicles}")
        .withColumn("kind", expr("if(volume_1h > median_volume, 'high', 'low')"))
        .select("station_uid", "ts_hour", "volume_1h", "median_volume", "mad", "kind")
    )
