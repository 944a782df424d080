"""Highway feed operators: vehicle classes, device flags, regional extracts and archive upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    desc_nulls_last,
    expr,
    get,
    struct,
)

from roadtally.functions.columns import named
from roadtally.functions.numbers import parse_finite_double, parse_vehicle_count
from roadtally.functions.quality import highway_quality
from roadtally.functions.times import month_code
from roadtally.operators.ranking import first_per_key
from roadtally.operators.spatial import join_bounding_boxes, pair_distance
from roadtally.schemas import CLASS_COUNT_COLUMNS, DIRECTIONS, FLAGS, VEHICLE_CLASSES

# The road type code for national roads, and the start and end times of a daily API request.
NATIONAL_ROAD = "3"
DAY_START = "0000"
DAY_END = "2300"

ARCHIVE_KEY = ("source", "station_uid", "ts", "direction", "vehicle_class")
FAULT_KINDS = ("had_missing", "had_power", "had_sensor")


def compute_vehicle_mix(df: DataFrame) -> DataFrame:
    """Compute heavy-vehicle share and directional split per station from wide rows whose six counts are all ok."""
    for direction in DIRECTIONS:
        all_classes_sql = " & ".join(
            f"{direction}_{vehicle}" for vehicle in VEHICLE_CLASSES
        )
        df = df.filter(highway_quality(direction, all_classes_sql) == "ok")
    totals_df = df.groupBy("station_uid", "source").agg(
        *named(
            n_rows="count(*)",
            **{col_name: f"sum({col_name})" for col_name in CLASS_COUNT_COLUMNS},
        )
    )
    stack_args = ", ".join(
        f"'{d}', {d}_small, {d}_large, {d}_unknown" for d in DIRECTIONS
    )
    volume_cols = ("small_volume", "large_volume", "unknown_volume")
    return totals_df.selectExpr(
        "*", f"stack(2, {stack_args}) AS (direction, {', '.join(volume_cols)})"
    ).select(
        "station_uid",
        "source",
        "direction",
        "n_rows",
        *volume_cols,
        *named(
            large_share="try_divide(large_volume, small_volume + large_volume)",
            direction_share=f"try_divide({' + '.join(volume_cols)}, {' + '.join(CLASS_COUNT_COLUMNS)})",
        ),
    )


def summarise_total_mismatches(df: DataFrame) -> DataFrame:
    """Summarise how often and by how much each direction's reported total differs from the sum of its three classes."""
    reported_totals = {
        f"{d}_total": parse_vehicle_count(f"{d}_total").cast("bigint")
        for d in DIRECTIONS
    }
    stack_args = ", ".join(
        f"'{d}', {d}_total - {d}_small - {d}_large - {d}_unknown" for d in DIRECTIONS
    )
    return (
        df.withColumns(reported_totals)
        .selectExpr(
            "station_uid",
            "source",
            f"stack(2, {stack_args}) AS (direction, difference)",
        )
        .filter("difference IS NOT NULL")
        .groupBy("station_uid", "source", "direction")
        .agg(
            *named(
                n_compared="count(*)",
                n_differing="count_if(difference != 0)",
                net_difference="sum(difference)",
            )
        )
    )


def find_station_moves(df: DataFrame, stations_df: DataFrame) -> DataFrame:
    """Find reported highway station positions that differ from ``stations_df``, with time range and distance."""
    reported_df = df.groupBy(
        "station_uid",
        parse_finite_double("lon").alias("other_lon"),
        parse_finite_double("lat").alias("other_lat"),
    ).agg(*named(n_rows="count(*)", first_ts="min(ts)", last_ts="max(ts)"))
    return (
        reported_df.join(stations_df.select("station_uid", "lon", "lat"), "station_uid")
        .select(*reported_df.columns, pair_distance().alias("dist_m"))
        .filter("dist_m > 0")
        .withColumnsRenamed({"other_lon": "lon", "other_lat": "lat"})
    )


def compute_flag_frequencies(df: DataFrame) -> DataFrame:
    """Count raised, missing and unrecognised values of each device flag, per source and month."""
    when_clauses = " ".join(
        f"WHEN '{kind}' THEN map_from_arrays(array{flags}, array({', '.join(flags)}))"
        for kind, flags in FLAGS.items()
    )
    return (
        df.withColumn("year_month", month_code("ts"))
        .select(
            "source",
            "year_month",
            "station_uid",
            expr(f"explode(CASE kind {when_clauses} END) AS (flag, state)"),
        )
        .groupBy("source", "year_month", "flag")
        .agg(
            *named(
                n_rows="count(*)",
                n_raised="count_if(state = '1')",
                n_absent="count_if(coalesce(state, '') = '')",
                n_other="count_if(state NOT IN ('', '0', '1'))",
                n_stations_raised="count(DISTINCT if(state = '1', station_uid, NULL))",
            )
        )
    )


def infer_detector_types(df: DataFrame) -> DataFrame:
    """Infer whether each fixed counter uses loop coils or ultrasonic sensors from the fault flags it reports."""
    hourly_flags_df = df.groupBy("station_uid", "ts").agg(
        *named(
            loop="any('1' IN (up_loop, down_loop))",
            ultrasonic="any('1' IN (up_ultrasonic, down_ultrasonic))",
        )
    )
    detector_type_sql = """CASE
        WHEN loop_hours > 0 AND ultrasonic_hours > 0 THEN 'mixed'
        WHEN loop_hours > 0 THEN 'loop'
        WHEN ultrasonic_hours > 0 THEN 'ultrasonic'
        ELSE 'unknown'
    END"""
    return (
        hourly_flags_df.groupBy("station_uid")
        .agg(
            *named(
                n_hours="count(*)",
                loop_hours="count_if(loop)",
                ultrasonic_hours="count_if(ultrasonic)",
            )
        )
        .withColumn("detector_type", expr(detector_type_sql))
    )


def faulty_times(df: DataFrame) -> DataFrame:
    """Return the distinct flagged timestamps per fixed counter and direction, with the ``FAULT_KINDS`` columns."""
    stack_args = ", ".join(
        f"'{d}', {d}_missing <=> '1', {d}_power <=> '1', {d}_loop <=> '1' OR {d}_ultrasonic <=> '1'"
        for d in DIRECTIONS
    )
    return (
        df.selectExpr(
            "station_uid",
            "ts",
            f"stack(2, {stack_args}) AS (direction, {', '.join(FAULT_KINDS)})",
        )
        .filter(" OR ".join(FAULT_KINDS))
        .groupBy("station_uid", "direction", "ts")
        .agg(*named(**{kind: f"any({kind})" for kind in FAULT_KINDS}))
    )


def merge_fault_episodes(
    intervals_df: DataFrame, max_gap_minutes: int = 60
) -> DataFrame:
    """Merge overlapping or nearby fault intervals (``first_ts`` to ``last_ts``), summing their ``n_hours``."""
    window = Window.partitionBy("station_uid", "direction").orderBy(
        "first_ts", "last_ts"
    )
    max_previous_end = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_episode = expr(
        f"first_ts > covered_until + INTERVAL {max_gap_minutes} MINUTES"
    )
    return (
        intervals_df.withColumn("covered_until", max_previous_end)
        .withColumn("episode", count_if(is_new_episode).over(window))
        .groupBy("station_uid", "direction", "episode")
        .agg(
            *named(
                first_ts="min(first_ts)", last_ts="max(last_ts)", n_hours="sum(n_hours)"
            ),
            *named(**{kind: f"any({kind})" for kind in FAULT_KINDS}),
        )
        .drop("episode")
    )


def extract_region_rows(
    df: DataFrame, regions_df: DataFrame, road_type: str = NATIONAL_ROAD
) -> DataFrame:
    """Select the wide rows that each region's daily API request would return, adding ``region_key`` and ``obs_date``."""
    bbox_cols = ("min_lon", "min_lat", "max_lon", "max_lat")
    bboxes_df = regions_df.select(
        "region_key",
        *(get("mlit_bbox", i).alias(name) for i, name in enumerate(bbox_cols)),
    )
    filtered_df = df.filter(
        (col("road_type") == road_type) & expr(f"right(time_code, 4) <= '{DAY_END}'")
    )
    points_df = filtered_df.withColumns(
        {
            "lon": parse_finite_double("lon"),
            "lat": parse_finite_double("lat"),
            "obs_date": expr("date(ts)"),
        }
    )
    return join_bounding_boxes(points_df, bboxes_df)


def get_latest_counts(counts_df: DataFrame) -> DataFrame:
    """Deduplicate on ``ARCHIVE_KEY``, keeping the latest fetch and breaking ties by highest volume."""
    # Put ts first: sorting is faster with a high-cardinality leading key, and source has few distinct values.
    keys = sorted(ARCHIVE_KEY, key=lambda name: name != "ts")
    order_by = [desc("fetched_at"), desc_nulls_last("volume"), "quality"]
    return first_per_key(
        counts_df.select(*ARCHIVE_KEY, "volume", "quality", "fetched_at"),
        keys,
        order_by,
    )


def get_counts_to_upsert(archive_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return the changes that are new or were fetched later than the archived row, with their upsert ``action``."""
    existing_df = archive_df.select(
        *ARCHIVE_KEY, struct("volume", "quality", "fetched_at").alias("old")
    )
    action_sql = """CASE
        WHEN old IS NULL THEN 'inserted'
        WHEN volume <=> old.volume AND quality = old.quality THEN 'confirmed'
        ELSE 'updated'
    END"""
    upserts_df = changes_df.join(existing_df, list(ARCHIVE_KEY), "left").filter(
        "old IS NULL OR fetched_at > old.fetched_at"
    )
    return upserts_df.withColumn("action", expr(action_sql)).drop("old")
