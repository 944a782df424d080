"""Hourly volume forecasts per station, backtested on the most recent days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    datediff,
    desc,
    expr,
    hour,
    lit,
    median,
    row_number,
)

from roadtally.functions.columns import named
from roadtally.functions.times import is_weekday
from roadtally.operators.hourly import filter_complete_hours
from roadtally.runtime import snapshot

# Historical volumes are clipped to a margin around their median: a fraction of the median plus a few vehicles.
_CLIP_FRACTION = 0.25
_CLIP_VEHICLES = 3

# Weight of the prior (the median across all day types), in days of the matching day type.
_PRIOR_DAYS = 0.5

# A sensor whose latest complete hours all read zero is treated as stuck and forecast as zero.
_STUCK_HOURS = 6


def forecast(
    history: DataFrame, targets: DataFrame, min_history: int = 72
) -> DataFrame:
    """Add ``predicted`` and a naive ``baseline`` to the station-hours in ``targets``, using only ``history``.

    The prediction is the station's mean for that hour and day type (weekday or weekend), with spikes and
    dropouts clipped. Stations with fewer than ``min_history`` hours are excluded.
    """
    calendar_cols = {
        "hour_of_day": hour("ts_hour"),
        "on_weekday": is_weekday("ts_hour"),
    }
    station_keys, hour_keys, slot_keys = (
        ["station_uid", *list(calendar_cols)[:depth]] for depth in range(3)
    )
    margin = f"({_CLIP_FRACTION}D * abs(usual) + {_CLIP_VEHICLES})"
    # Repartition by station once so that all windows and aggregations below share one shuffle.
    observations = (
        history.select("station_uid", "ts_hour", "volume_1h")
        .repartition("station_uid")
        .withColumns(calendar_cols)
    )
    per_slot = (
        observations.withColumn(
            "usual", median("volume_1h").over(Window.partitionBy(slot_keys))
        )
        .groupBy(slot_keys)
        .agg(
            *named(
                n_days="count(*)",
                clipped=f"sum(least(greatest(volume_1h, usual - {margin}), usual + {margin}))",
            )
        )
    )
    per_hour = observations.groupBy(hour_keys).agg(
        *named(hour_mean="avg(volume_1h)", hour_median="median(volume_1h)")
    )
    per_station = (
        observations.withColumn(
            "age",
            row_number().over(
                Window.partitionBy(station_keys).orderBy(desc("ts_hour"))
            ),
        )
        .groupBy(station_keys)
        .agg(
            *named(
                n="count(*)",
                mean="avg(volume_1h)",
                stuck=f"every(age > {_STUCK_HOURS} OR volume_1h = 0)",
            )
        )
        .filter(col("n") >= min_history)
    )
    smoothed_mean = f"(coalesce(clipped, 0) + {_PRIOR_DAYS}D * hour_median) / (coalesce(n_days, 0) + {_PRIOR_DAYS}D)"
    estimates = named(
        baseline="coalesce(hour_mean, mean)",
        predicted=f"if(stuck, 0D, greatest(coalesce({smoothed_mean}, mean), 0D))",
    )
    return (
        targets.withColumns(calendar_cols)
        .join(per_station, station_keys)
        .join(per_hour, hour_keys, "left")
        .join(per_slot, slot_keys, "left")
        .select(*targets.columns, *estimates)
    )


def backtest(hourly: DataFrame, test_days: int = 2) -> DataFrame:
    """Forecast the complete hours of the last ``test_days`` from earlier data, alongside the ``actual`` volume."""
    complete_hours = snapshot(
        filter_complete_hours(hourly).select("station_uid", "ts_hour", "volume_1h")
    )
    (last_day,) = complete_hours.agg(expr("max(date(ts_hour))")).first()
    is_holdout = datediff(lit(last_day).cast("date"), expr("date(ts_hour)")) < test_days
    return forecast(
        complete_hours.filter(~is_holdout),
        complete_hours.filter(is_holdout).withColumnRenamed("volume_1h", "actual"),
    )
