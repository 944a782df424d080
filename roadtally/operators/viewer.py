"""Datasets for the map viewer: the station layer, per-step frames, colour scales and sparklines.

A step is a timestamp at which at least one station has a complete hour; steps need not be consecutive hours.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    map_from_entries,
    percentile_approx,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from roadtally.functions.columns import named, evaluate_once
from roadtally.functions.stations import display_source, point_feature
from roadtally.functions.times import day_code, month_label, step_code
from roadtally.operators.faults import zero_stations
from roadtally.operators.hourly import filter_complete_hours
from roadtally.operators.quantiles import compute_exact_quantiles
from roadtally.operators.ranking import build_timeline
from roadtally.operators.slots import SLOT_MINUTES, get_latest_slot_series
from roadtally.operators.stations import located
from roadtally.runtime import materialize, task_count

LAYER_PROPERTIES = (
    "station_uid",
    "source",
    "name",
    "direction_hint",
    "observer_type",
    "location_source",
)

# Six decimal places of a degree give a precision of about ten centimetres.
LAYER_DECIMALS = 6

# The colour scale maximum is this volume percentile, falling back to the default if it is null or zero.
SCALE_PERCENTILE = 99
DEFAULT_SCALE_1H = 1000
DEFAULT_SCALE_5M = 100

# Colour band thresholds as percentages of the scale maximum. Denser at the low end to match the volume distribution.
COLOUR_STOPS = (6, 14, 26, 42, 62, 100)
NO_DATA_BAND = -1

SPARKLINE_STEPS = 24
SPARKLINE_LEAD = 12
_SPARKLINE_BLOCK = 96


def build_station_layer(stations: DataFrame) -> DataFrame:
    """Round station coordinates and add a compact GeoJSON ``feature`` that omits null properties."""
    rounded = stations.withColumns(
        {axis: F.round(axis, LAYER_DECIMALS) for axis in ("lon", "lat")}
    )
    return rounded.withColumns(
        {
            "n_properties": size(array_compact(array(*LAYER_PROPERTIES))),
            "feature": point_feature(LAYER_PROPERTIES, keep_nulls=False),
        }
    )


def get_hourly_values(hourly: DataFrame) -> DataFrame:
    """Return the hourly map's values in the format of ``get_five_minute_values``, with one volume per row."""
    return filter_complete_hours(hourly).selectExpr(
        "station_uid", "ts_hour AS ts", "array(volume_1h) AS volumes"
    )


def get_five_minute_values(police_rows: DataFrame) -> DataFrame:
    """Return each police slot's latest non-null value, in ``volumes`` arrays per ``station_uid`` starting at ``ts``."""
    return get_latest_slot_series(police_rows.filter("volume IS NOT NULL"))


def build_frame_parts(values: DataFrame, n_parts: int | None = None) -> DataFrame:
    """Group each timestamp's stored values into ``n_parts`` arrays of ``entries``, each sorted by station.

    The default creates enough parts for a single day to use all tasks. Values are shuffled as one row per
    station-hour and exploded into slots afterwards, to avoid shuffling the station ID with every slot.
    """
    n_tasks = task_count(values)
    entries_expr = """transform(
        filter(stations, s -> s.volumes[slot] IS NOT NULL),
        s -> named_struct('station_uid', s.station_uid, 'volume', bigint(s.volumes[slot])))"""
    return (
        values.withColumn(
            "part",
            pmod(xxhash64("station_uid"), lit(n_parts or math.ceil(n_tasks / 24))),
        )
        .repartition(n_tasks, "ts", "part")
        .groupBy("ts", "part")
        .agg(*named(stations="sort_array(collect_list(struct(station_uid, volumes)))"))
        .withColumn("slot", expr("explode(sequence(0, size(stations[0].volumes) - 1))"))
        .filter("exists(stations, s -> s.volumes[slot] IS NOT NULL)")
        .select(
            *named(
                ts=f"ts + make_dt_interval(0, 0, {SLOT_MINUTES} * slot)",
                entries=entries_expr,
            )
        )
    )


def build_frames(values: DataFrame) -> DataFrame:
    """Build one row per ``step`` from the stored values, with a sorted ``frame`` array of one entry per station."""
    frames = build_frame_parts(values, n_parts=1).withColumn("step", step_code("ts"))
    return frames.select(
        "ts", *named(n_stations="bigint(size(entries))", frame="entries"), "step"
    )


def build_five_minute_histogram(police_counts: DataFrame) -> DataFrame:
    """Count occurrences (``n``) of each police volume per ``year_month`` and day, as input to the monthly index."""
    return (
        police_counts.groupBy("year_month", *named(obs_date="date(ts)"), "volume")
        .agg(count("volume").alias("n"))
        .filter("n > 0")
    )


def _scale_max() -> Column:
    """Return the colour scale maximum from a ``compute_exact_quantiles`` row, or null if it is missing or zero."""
    return expr(f"CAST(nullif(p{SCALE_PERCENTILE}, 0) AS BIGINT)")


def _compute_steps_and_scales(hourly: DataFrame, histogram: DataFrame) -> DataFrame:
    """Compute the hours and days with data, and each colour scale's maximum, per ``year_month``.

    Grouping sets count the values by time and by volume in one pass. All outputs derive from that small aggregate.
    """
    keys = ["year_month", "is_hourly"]
    hours = filter_complete_hours(hourly).select(
        "year_month", *named(is_hourly="true", ts="ts_hour", volume="volume_1h", n="1L")
    )
    days = histogram.select(
        "year_month",
        *named(is_hourly="false", ts="to_timestamp_ntz(obs_date)"),
        "volume",
        "n",
    )
    grouped = hours.union(days).groupingSets(
        [[*keys, "ts"], [*keys, "volume"]], *keys, "ts", "volume"
    )
    frequencies = materialize(grouped.agg(*named(n="sum(n)")))
    quantiles = compute_exact_quantiles(
        frequencies, keys, "volume", [SCALE_PERCENTILE], "n"
    )
    is_hourly = col("is_hourly")
    scale_max = _scale_max()
    return (
        frequencies.unionByName(quantiles, allowMissingColumns=True)
        .groupBy("year_month")
        .agg(
            sort_array(collect_list(when(is_hourly, step_code("ts")))).alias("hours"),
            sort_array(collect_list(when(~is_hourly, day_code("ts")))).alias("days_5m"),
            F.max(when(is_hourly, scale_max)).alias("scale_max_1h"),
            F.max(when(~is_hourly, scale_max)).alias("scale_max_5m"),
        )
    )


def build_monthly_index(hourly: DataFrame, histogram: DataFrame) -> DataFrame:
    """Build the viewer index per ``year_month``: steps, days, always-zero stations, station counts and scale limits."""
    stations = hourly.groupBy("year_month", "station_uid").agg(
        *named(
            police="any(source = 'police')",
            tracan="any(source = 'mlit_tracan')",
            cctv="any(source = 'mlit_cctv')",
            peak="max(volume_1h) FILTER (WHERE quality = 'ok')",
        )
    )
    station_count_exprs = {
        "police_stations": "count_if(police)",
        "mlit_stations": "count_if(NOT police)",
        "tracan_stations": "count_if(tracan)",
        "cctv_stations": "count_if(cctv)",
    }
    zero_stations_expr = "sort_array(collect_list(station_uid) FILTER (WHERE peak = 0))"
    index = stations.groupBy("year_month").agg(
        *named(zero_stations=zero_stations_expr, **station_count_exprs)
    )
    return index.join(
        _compute_steps_and_scales(hourly, histogram), "year_month", "left"
    ).select(
        col("year_month").alias("target_month"),
        month_label("year_month").alias("target_month_label"),
        *named(hours="coalesce(hours, array())", days_5m="coalesce(days_5m, array())"),
        "zero_stations",
        *station_count_exprs,
        *named(
            scale_max_1h=f"coalesce(scale_max_1h, {DEFAULT_SCALE_1H})",
            scale_max_5m=f"coalesce(scale_max_5m, {DEFAULT_SCALE_5M})",
        ),
    )


def estimate_scale_quantiles(
    hourly: DataFrame, police_counts: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate quantiles per ``year_month`` and resolution from mergeable sketches (rank error 1 / ``accuracy``)."""
    values = filter_complete_hours(hourly).select(
        "year_month", *named(resolution="'1h'", volume="volume_1h")
    )
    values = values.unionByName(
        police_counts.select("year_month", *named(resolution="'5m'"), "volume")
    )
    estimates = values.groupBy("year_month", "resolution").agg(
        count("volume").alias("n_values"),
        percentile_approx("volume", [0.5, 0.9, 0.99], accuracy).alias("p"),
    )
    return estimates.filter("n_values > 0").select(
        "year_month",
        "resolution",
        "n_values",
        *named(p50="p[0]", p90="p[1]", p99="p[2]"),
    )


def compute_station_visibility(
    stations: DataFrame,
    hourly: DataFrame,
    devices: Sequence[str],
    hide_zero: bool = True,
) -> DataFrame:
    """Flag whether each located station passes the viewer's device type and always-zero sensor filters."""
    zero_flags = zero_stations(hourly).select(
        "station_uid", lit(True).alias("always_zero")
    )
    flagged = (
        located(stations)
        .select("station_uid", display_source().alias("display_source"))
        .join(zero_flags, "station_uid", "left")
        .fillna(False, ["always_zero"])
    )
    return flagged.withColumn(
        "visible",
        col("display_source").isin(*devices) & ~(col("always_zero") & hide_zero),
    )


def count_stations_by_band(stations: DataFrame, hourly: DataFrame) -> DataFrame:
    """Count the located stations in each colour band at each step.

    Stations without data are counted by subtraction to avoid a cross join of stations and steps.
    """
    complete_hours = filter_complete_hours(hourly)
    quantiles = compute_exact_quantiles(
        complete_hours, [], "volume_1h", [SCALE_PERCENTILE]
    )
    (scale_max,) = quantiles.select(
        coalesce(_scale_max(), lit(DEFAULT_SCALE_1H))
    ).first()
    band_expr = " + ".join(
        f"CAST(100 * volume_1h >= {stop * scale_max}L AS INT)" for stop in COLOUR_STOPS
    )

    located_stations = located(stations).select(
        "station_uid", display_source().alias("display_source")
    )
    band_deltas = complete_hours.join(located_stations, "station_uid").selectExpr(
        "ts_hour",
        "display_source",
        f"stack(2, {band_expr}, 1L, {NO_DATA_BAND}, -1L) AS (band, n)",
    )
    device_totals = located_stations.groupBy("display_source").agg(
        count("*").alias("n")
    )
    no_data_baseline = (
        complete_hours.select("ts_hour")
        .distinct()
        .withColumn(
            "totals",
            device_totals.agg(collect_list(struct("display_source", "n"))).scalar(),
        )
        .select("ts_hour", lit(NO_DATA_BAND).alias("band"), inline("totals"))
    )
    return (
        band_deltas.unionByName(no_data_baseline)
        .groupBy("ts_hour", "display_source", "band")
        .agg(*named(n_stations="sum(n)", scale_max=f"{scale_max}L"))
        .filter("n_stations > 0")
    )


def _filter_displayed_hours(stations: DataFrame, hourly: DataFrame) -> DataFrame:
    return filter_complete_hours(hourly).join(
        located(stations), "station_uid", "left_semi"
    )


def compute_frame_deltas(stations: DataFrame, hourly: DataFrame) -> DataFrame:
    """Compute the ``set`` and ``clear`` operations that update the map from one step to the next."""
    steps = build_timeline(filter_complete_hours(hourly), "ts_hour")
    # Each value also emits a null tombstone at the next step; an actual value at that step overrides it.
    return (
        _filter_displayed_hours(stations, hourly)
        .join(steps, "ts_hour")
        .selectExpr(
            "station_uid",
            "stack(2, ts_hour, volume_1h, next, NULL) AS (ts_hour, volume)",
        )
        .filter("ts_hour IS NOT NULL")
        .groupBy("ts_hour", "station_uid")
        .agg(*named(op="if(count(volume) > 0, 'set', 'clear')", volume="max(volume)"))
    )


def build_sparklines(stations: DataFrame, hourly: DataFrame) -> DataFrame:
    """Build a sparkline around each step for each located station, keeping those with at least two non-null values.

    Steps are bucketed into fixed-size blocks. Each station and block gets a dense array of values that overlaps
    the adjacent blocks, so every series in the block is a slice of that array.
    """
    block_size = _SPARKLINE_BLOCK
    lead = SPARKLINE_LEAD
    width = SPARKLINE_STEPS
    steps = build_timeline(filter_complete_hours(hourly), "ts_hour").select(
        "ts_hour", "step_no"
    )
    block_range_expr = f"sequence(greatest(step_no - {width - lead - 1}, 0) DIV {block_size}, (step_no + {lead}) DIV {block_size})"
    blocks = (
        _filter_displayed_hours(stations, hourly)
        .join(steps, "ts_hour")
        .withColumn("block_no", explode(expr(block_range_expr)))
        .groupBy("station_uid", *named(start=f"CAST(block_no * {block_size} AS INT)"))
        .agg(*named(entries="collect_list(struct(step_no, volume_1h))"))
        .withColumn("known", evaluate_once(map_from_entries("entries")))
        .withColumn("last_step", steps.agg(F.max("step_no")).scalar())
        .filter("start <= last_step")
    )
    dense_expr = f"transform(sequence(start - {lead}, least(start + {block_size + width}, last_step)), at -> known[at])"
    second_largest_expr = "get(sort_array(series, false), 1)"
    return (
        blocks.select("station_uid", "start", *named(dense=dense_expr))
        .withColumn(
            "step_no", expr(f"explode(sequence(start, start + {block_size - 1}))")
        )
        .join(steps, "step_no")
        .select(
            "station_uid",
            "ts_hour",
            *named(
                volume=f"get(dense, step_no - start + {lead})",
                series=f"slice(dense, greatest(step_no, {lead}) - start + 1, {width})",
            ),
        )
        .filter(f"{second_largest_expr} IS NOT NULL")
        .withColumn("scale_max", expr("greatest(array_max(series), 1L)"))
    )
