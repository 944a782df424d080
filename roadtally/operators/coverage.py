"""Data coverage metrics by day, month, region and source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hour,
    inline,
    lit,
    median,
    struct,
)

from roadtally.functions.columns import named
from roadtally.functions.times import day_code, days_between, month_code
from roadtally.operators.ranking import build_timeline
from roadtally.operators.stations import with_prefecture
from roadtally.runtime import materialize

# A day has low coverage when its record count is below this fraction of the daily median.
LOW_COVERAGE_RATIO = 0.5

# 2 ** 14 registers: at most about 8 kB per sketch and a standard error below one percent.
SKETCH_PRECISION = 14


def daily_record_counts(counts_df: DataFrame, *keys: str) -> DataFrame:
    """Count records per ``keys`` and calendar day as ``n_records``."""
    return counts_df.groupBy(*keys, *named(obs_date="date(ts)")).agg(
        count("*").alias("n_records")
    )


def low_coverage_days(
    daily_df: DataFrame, keys: Sequence[str], ratio: float = LOW_COVERAGE_RATIO
) -> DataFrame:
    """Return the ``daily_record_counts`` below ``ratio`` times the median per ``keys``. Empty days are not detected."""
    with_median_df = daily_df.withColumn(
        "median_records", median("n_records").over(Window.partitionBy(*keys))
    )
    return with_median_df.filter(col("n_records") < col("median_records") * ratio)


def find_missing_days(
    daily_df: DataFrame, keys: Sequence[str], ratio: float = LOW_COVERAGE_RATIO
) -> DataFrame:
    """Find ``low_coverage_days`` over the input's full date range, including days with no rows."""
    daily_df = materialize(daily_df)
    calendar_df = daily_df.agg(
        *named(first_day="min(obs_date)", last_day="max(obs_date)")
    ).select(days_between("first_day", "last_day"))
    expected_df = (
        daily_df.groupBy(*keys)
        .agg(median("n_records").alias("median_records"))
        .withColumn("days", calendar_df.scalar())
        .withColumn("obs_date", explode("days"))
    )
    return (
        expected_df.join(daily_df, [*keys, "obs_date"], "left")
        .fillna(0, ["n_records"])
        .filter(col("n_records") < col("median_records") * ratio)
        .select(
            *keys,
            "obs_date",
            "n_records",
            "median_records",
            *named(status="if(n_records = 0, 'absent', 'low')"),
        )
    )


def compute_publication_delays(df: DataFrame) -> DataFrame:
    """Compute each publication's delay after month end and cumulative completeness, per police region and month."""
    window = Window.partitionBy("region_key", "year_month")
    publications_df = df.groupBy(
        "region_key", month_code("ts").alias("year_month"), "published_at"
    ).agg(
        *named(
            delay_days="datediff(published_at, last_day(max(ts)))", n_rows="count(*)"
        )
    )
    running_total = F.sum("n_rows").over(window.orderBy("published_at"))
    return publications_df.withColumn(
        "complete_pct", 100.0 * running_total / F.sum("n_rows").over(window)
    )


def compute_station_churn(df: DataFrame) -> DataFrame:
    """Count active police stations per region and month, and those added or removed since the previous month."""
    active_df = materialize(
        df.select(
            "region_key", "station_uid", month_code("ts").alias("year_month")
        ).distinct()
    )
    months_df = build_timeline(active_df, "year_month")
    # Emit each station twice: as active in its own month and as previously active in the next.
    activity_sql = "inline(array(struct(year_month, true AS now), struct(next AS year_month, false AS now)))"
    changes_df = (
        active_df.join(months_df, "year_month")
        .select("region_key", "station_uid", expr(activity_sql))
        .filter("year_month IS NOT NULL")
        .groupBy("region_key", "year_month", "station_uid")
        .agg(*named(is_active="bool_or(now)", was_active="bool_or(NOT now)"))
        .groupBy("region_key", "year_month")
        .agg(
            *named(
                active="count_if(is_active)",
                added="count_if(NOT was_active)",
                removed="count_if(NOT is_active)",
            )
        )
    )
    all_months = months_df.agg(collect_list(struct("year_month", "step_no"))).scalar()
    region_months_df = (
        active_df.select("region_key").distinct().withColumn("months", all_months)
    )
    return (
        region_months_df.select("region_key", inline("months"))
        .join(changes_df, ["region_key", "year_month"], "left")
        .select(
            "region_key",
            "year_month",
            *named(
                n_stations="coalesce(active, 0)",
                n_added="if(step_no > 0, coalesce(added, 0), NULL)",
                n_removed="if(step_no > 0, coalesce(removed, 0), NULL)",
            ),
        )
    )


def build_coverage_cube(hourly_df: DataFrame, master_df: DataFrame) -> DataFrame:
    """Count stations and incomplete hours by prefecture, month and source, labelling all subtotals ``*``."""
    dimensions = ("pref_code", "year_month", "source")
    # Pre-aggregate to station-months, because the cube expands each input row into eight grouping sets.
    station_months_df = hourly_df.groupBy(
        "station_uid", month_code("ts_hour").alias("year_month"), "source"
    ).agg(
        *named(
            hours="count(*)",
            partial="count_if(quality = 'partial')",
            missing="count_if(quality = 'missing')",
        )
    )
    measures = {
        "n_stations": "count(DISTINCT station_uid)",
        "station_hours": "sum(hours)",
        "partial_hours": "sum(partial)",
        "missing_hours": "sum(missing)",
        "not_ok_pct": "100D * sum(partial + missing) / sum(hours)",
    }
    cube_df = (
        with_prefecture(station_months_df, master_df)
        .cube(*dimensions)
        .agg(*named(rollup_level="CAST(grouping_id() AS INT)", **measures))
    )
    return cube_df.fillna("*", dimensions).select(
        "rollup_level", *dimensions, *measures
    )


def compute_monthly_coverage(hourly_df: DataFrame, master_df: DataFrame) -> DataFrame:
    """Count the days with data from each network, and from both, per prefecture and month."""
    # Encode the days of the month as a bitmask, so that union and intersection are bitwise operations.
    station_months_df = hourly_df.groupBy(
        "station_uid",
        month_code("ts_hour").alias("year_month"),
        *named(is_police="source = 'police'"),
    ).agg(*named(days="bit_or(shiftleft(1L, day(ts_hour)))"))
    police_mask = "bit_or(if(is_police, days, 0))"
    highway_mask = "bit_or(if(is_police, 0, days))"
    return (
        with_prefecture(station_months_df, master_df)
        .groupBy("pref_code", "year_month")
        .agg(
            *named(
                police_days=f"CAST(bit_count({police_mask}) AS BIGINT)",
                mlit_days=f"CAST(bit_count({highway_mask}) AS BIGINT)",
                shared_days=f"CAST(bit_count({police_mask} & {highway_mask}) AS BIGINT)",
                complete=f"{police_mask} > 0 AND {highway_mask} > 0",
            )
        )
    )


def compute_availability_by_hour(hourly_df: DataFrame) -> DataFrame:
    """Compute completeness per source and hour of day. ``hourly_df`` carries ``flagged`` for feeds with flags."""
    return hourly_df.groupBy("source", hour("ts_hour").alias("hour_of_day")).agg(
        *named(
            station_hours="count(*)",
            ok_hours="count_if(quality = 'ok')",
            partial_hours="count_if(quality = 'partial')",
            missing_hours="count_if(quality = 'missing')",
            ok_pct="100D * count_if(quality = 'ok') / count(*)",
            flagged_ok_hours="count_if(quality = 'ok' AND flagged)",
        )
    )


def build_daily_station_sketches(counts_df: DataFrame) -> DataFrame:
    """Count non-null volumes and build a mergeable HyperLogLog sketch of their stations, per source and day."""
    return (
        counts_df.filter("volume IS NOT NULL")
        .groupBy("source", *named(obs_date="date(ts)"))
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("station_uid", SKETCH_PRECISION).alias("stations"),
        )
    )


def estimate_active_stations(sketches_df: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct stations per source for each day, each month and ``all``."""
    periods = array(day_code("obs_date"), month_code("obs_date"), lit("all"))
    return (
        sketches_df.withColumn("period", explode(periods))
        .groupBy("source", "period")
        .agg(
            *named(
                n_rows="sum(n_rows)",
                est_stations="hll_sketch_estimate(hll_union_agg(stations))",
            )
        )
    )
