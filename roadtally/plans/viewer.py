"""Build the files and tables used by the map viewer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from roadtally.feeds import Feeds
from roadtally.functions.times import day_code, step_label
from roadtally.jobs import export
from roadtally.lake import ALL_MONTHS_PARTITION, Lake
from roadtally.operators import viewer
from roadtally.operators.counts import with_month
from roadtally.operators.ranking import add_global_row_number
from roadtally.operators.stations import located
from roadtally.plans.exports import get_or_build_master
from roadtally.runtime import materialize, snapshot, snapshot_concurrently
from roadtally.settings import Settings


def export_viewer_stations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the lightweight station layer that the viewer loads at startup and return its numbered features."""
    lake = Lake(spark, out_dir)
    master = get_or_build_master(lake, data_dir)
    export.export_station_layer(lake, master, [ALL_MONTHS_PARTITION])
    layer = viewer.build_station_layer(located(master)).select(
        "station_uid", "lon", "lat", "n_properties", "feature"
    )
    return add_global_row_number(layer, ["station_uid"], "feature_no").select(
        "station_uid", "feature_no", *layer.columns[1:]
    )


def export_frames_1h(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return one frame per hourly step, containing the volume of every station with a complete hour."""
    frame_values = export.export_hourly_frames(
        Lake(spark, out_dir), Feeds(spark, data_dir).hourly
    )
    return viewer.build_frames(frame_values).select(
        "step", step_label("ts").alias("step_label"), "n_stations", "frame"
    )


def export_frames_5m(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the five-minute police frames, one file per day, and return them."""
    frame_values = export.export_five_minute_frames(
        Lake(spark, out_dir), Feeds(spark, data_dir).police_rows
    )
    return viewer.build_frames(frame_values).select(
        "step", day_code("ts").alias("ymd"), "n_stations", "frame"
    )


def export_viewer_meta(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Write and return each month's index: time steps, station numbers, dead stations and colour scale limits."""
    feeds = Feeds(spark, data_dir)
    hourly, histogram = snapshot_concurrently(
        feeds.hourly, viewer.build_five_minute_histogram(with_month(feeds.police_rows))
    )
    index = materialize(
        viewer.build_monthly_index(with_month(hourly, "ts_hour"), histogram)
    )
    export.export_viewer_index(Lake(spark, out_dir), index, settings.attribution)
    return index


def visible_stations(
    spark: SparkSession,
    data_dir: str,
    devices: Sequence[str] = ("police", "mlit_tracan"),
    hide_zero: bool = True,
) -> DataFrame:
    """Apply the viewer's device type and dead sensor filters to stations with coordinates."""
    feeds = Feeds(spark, data_dir)
    hourly = snapshot(feeds.hourly)
    return viewer.compute_station_visibility(
        feeds.places(hourly), hourly, devices, hide_zero
    )


def intensity_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stations per colour scale band and hourly step, including stations with no data."""
    feeds = Feeds(spark, data_dir)
    hourly = snapshot(feeds.hourly)
    return viewer.count_stations_by_band(materialize(feeds.places(hourly)), hourly)


def station_sparklines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 24-step sparkline series around each hourly step for stations with coordinates."""
    feeds = Feeds(spark, data_dir)
    return viewer.build_sparklines(
        *snapshot_concurrently(feeds.known_places, feeds.hourly)
    )


def frame_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the set and clear operations that update the map from one hourly step to the next."""
    feeds = Feeds(spark, data_dir)
    return viewer.compute_frame_deltas(
        *snapshot_concurrently(feeds.known_places, feeds.hourly)
    )


def approx_scale_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the volume quantiles for the colour scales per month and resolution, using bounded memory."""
    feeds = Feeds(spark, data_dir)
    return viewer.estimate_scale_quantiles(
        with_month(feeds.hourly, "ts_hour"), with_month(feeds.police_rows)
    )
