"""Queries that fit a model: imputation, clustering, forecasting and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadtally.feeds import Feeds
from roadtally.models import faults, forecast, imputation, night, profiles
from roadtally.operators.counts import union_present
from roadtally.operators.hourly import aggregate_highway_hourly_with_flags


def impute_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing police hourly volumes from each station's baseline level and its prefecture's traffic pattern."""
    feeds = Feeds(spark, data_dir)
    return imputation.impute_missing_hours(feeds.police_hourly, feeds.police_stations)


def daily_profile_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Cluster police stations into ``k`` road types by their weekday traffic profiles."""
    return profiles.cluster_profiles(
        profiles.weekday_profiles(Feeds(spark, data_dir).police_hourly), k
    )


def hourly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a two-day forecast of each station's hourly volumes on the latest two days."""
    return forecast.backtest(Feeds(spark, data_dir).hourly)


def camera_night_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the night-time volumes that cameras miss or undercount, using a model trained on fixed counters."""
    return night.estimate_nights(Feeds(spark, data_dir).highway_hourly)


def sensor_fault_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a fault classifier using the fixed counters' flags as labels, and score the police hourly records."""
    feeds = Feeds(spark, data_dir)
    hourly = union_present(
        (feeds.police_hourly, aggregate_highway_hourly_with_flags(feeds.highway_rows)),
        "raw feed",
    )
    return faults.score_hours(hourly)
