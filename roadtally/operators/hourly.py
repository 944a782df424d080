"""Hourly cross-section totals, the grain at which the two networks can be compared.

Totals are plain sums, so Spark applies map-side partial aggregation. Even a heavily skewed station shuffles
only one row per hour and task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, when

from roadtally.functions.columns import named
from roadtally.functions.quality import completeness, highway_quality
from roadtally.functions.times import hour_start, hour_window_start
from roadtally.operators.counts import with_section_total
from roadtally.schemas import DIRECTIONS, HOURLY, VEHICLE_CLASSES

SLOTS_PER_HOUR = 12

# Precedence order: a station-hour reported by both highway feeds is attributed to the first.
HIGHWAY_SOURCES = ("mlit_cctv", "mlit_tracan")
SOURCES = (*HIGHWAY_SOURCES, "police")


def counts_to_partial_aggregates(
    counts_df: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Convert long-format counts to hourly partial aggregates. Only police timestamps are truncated to the hour."""
    return counts_df.select(
        "station_uid",
        when(col("source") == "police", hour_start("ts"))
        .otherwise(col("ts"))
        .alias("ts_hour"),
        *named(
            volume_1h="CAST(volume AS BIGINT)",
            n_obs="CAST(volume IS NOT NULL AS BIGINT)",
            n_cells="1L",
        ),
        "source",
        *extra_cols,
    )


def wide_rows_to_partial_aggregates(
    df: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Convert wide-format highway rows to hourly partial aggregates without unpivoting them first."""
    n_cells = len(DIRECTIONS) * len(VEHICLE_CLASSES)
    return with_section_total(df).select(
        "station_uid",
        *named(ts_hour="ts", volume_1h="volume", n_obs="n_obs", n_cells=f"{n_cells}L"),
        "source",
        *extra_cols,
    )


def merge_partial_aggregates(
    partials_df: DataFrame,
    group_cols: Sequence[str] = (),
    flags: Sequence[str] = (),
    sources: Sequence[str] = SOURCES,
) -> DataFrame:
    """Sum partial aggregates per station and hour, classify completeness, and combine ``flags`` with logical OR.

    The result keeps ``n_cells`` and is itself a partial aggregate, so stored totals can be merged incrementally.
    Listing only the ``sources`` that can occur lets Spark skip the aggregation when filtering on another source.
    """
    # Encode the source as an integer to keep this a hash aggregation; min() on a string would force a sort.
    encode_source_sql = " ".join(
        f"WHEN '{source}' THEN {index}" for index, source in enumerate(sources)
    )
    decode_source_sql = " ".join(
        f"WHEN {index} THEN '{source}'" for index, source in enumerate(sources)
    )
    totals_df = partials_df.groupBy(*group_cols, "station_uid", "ts_hour").agg(
        *named(
            volume_1h="sum(volume_1h)",
            n_obs="sum(n_obs)",
            n_cells="sum(n_cells)",
            source=f"CASE min(CASE source {encode_source_sql} END) {decode_source_sql} END",
            **{flag: f"bool_or({flag})" for flag in flags},
        )
    )
    quality = completeness("n_obs", f"if(source = 'police', {SLOTS_PER_HOUR}, n_cells)")
    return totals_df.withColumn("quality", quality).select(
        *HOURLY, *group_cols, *flags, "n_cells"
    )


def compute_hourly_totals(
    counts_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Sum long-format counts from any source per station and hour. Rows are not deduplicated."""
    return merge_partial_aggregates(
        counts_to_partial_aggregates(counts_df, *group_cols), group_cols
    ).drop("n_cells")


def police_hourly(
    df: DataFrame, group_cols: Sequence[str] = (), **measures: str
) -> DataFrame:
    """Compute hourly totals from police rows, followed by any additional aggregates in ``measures``."""
    return (
        df.withColumn("ts_hour", hour_window_start("ts"))
        .groupBy(*group_cols, "station_uid", "ts_hour")
        .agg(*named(volume_1h="sum(volume)", n_obs="count(volume)", **measures))
        .withColumns(
            {"quality": completeness("n_obs", SLOTS_PER_HOUR), "source": lit("police")}
        )
        .select(*HOURLY, *group_cols, *measures)
    )


def highway_hourly(df: DataFrame) -> DataFrame:
    """Compute hourly totals directly from wide-format highway rows."""
    return merge_partial_aggregates(
        wide_rows_to_partial_aggregates(df), sources=HIGHWAY_SOURCES
    ).drop("n_cells")


def aggregate_highway_hourly_with_flags(df: DataFrame) -> DataFrame:
    """Compute ``highway_hourly`` totals with ``flagged`` (any count is not ok) and ``faulty`` (power or sensor fault)."""
    qualities = array(
        *(
            highway_quality(d, f"{d}_{vehicle}")
            for d in DIRECTIONS
            for vehicle in VEHICLE_CLASSES
        )
    )
    flags = named(
        flagged="size(array_remove(qualities, 'ok')) > 0",
        faulty="arrays_overlap(qualities, array('sensor_ng', 'power_outage'))",
    )
    partials_df = wide_rows_to_partial_aggregates(
        df.withColumn("qualities", qualities), *flags
    )
    return merge_partial_aggregates(
        partials_df, flags=("flagged", "faulty"), sources=HIGHWAY_SOURCES
    ).drop("n_cells")


def filter_complete_hours(hourly_df: DataFrame) -> DataFrame:
    """Return complete hours, the only ones used for statistics. Their volume is never null."""
    return hourly_df.filter("quality = 'ok'")


def summarise_by_source(
    hourly_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Summarise station-hour count, completeness and mean volume per source."""
    return hourly_df.groupBy(*group_cols, "source").agg(
        *named(
            station_hours="count(*)",
            mean_volume="round(avg(volume_1h), 1)",
            ok_pct="round(100D * count_if(quality = 'ok') / count(*), 2)",
            mean_ok_volume="round(avg(volume_1h) FILTER (WHERE quality = 'ok'), 1)",
        )
    )
