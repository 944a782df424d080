"""Imputation of missing hourly volumes as the product of a station factor and an hour factor.

The factors are estimated by iterative proportional fitting: station and hour factors are updated alternately
until the fitted totals match the observed totals both per station and per hour.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, expr

from roadtally.functions.columns import named
from roadtally.operators.hourly import filter_complete_hours
from roadtally.runtime import cached, is_broadcastable, materialize, snapshot

_HOUR_KEYS = ["group", "ts_hour"]
_ITERATIONS_PER_CHECKPOINT = 3

# Over-relaxing each update by this factor saves about a third of the iterations.
_OVER_RELAXATION_FACTOR = 1.4


def _run_iteration(
    observations: DataFrame, hour_factors: DataFrame, step_size: float
) -> DataFrame:
    """Fit station factors given ``hour_factors`` and return each hour's remaining ``error`` and ``next_factor``."""
    station_window = Window.partitionBy("station_uid")
    return (
        observations.join(hour_factors, _HOUR_KEYS)
        .withColumn(
            "station_factor",
            F.sum("observed").over(station_window)
            / F.sum("factor").over(station_window),
        )
        .groupBy(_HOUR_KEYS)
        .agg(
            *named(
                factor="max(factor)", fit="sum(station_factor * factor) / sum(observed)"
            )
        )
        .select(
            *_HOUR_KEYS,
            "factor",
            *named(
                error="abs(fit - 1)", next_factor=f"factor / pow(fit, {step_size}D)"
            ),
        )
    )


def _fit_hour_factors(observations: DataFrame, tolerance: float) -> DataFrame:
    state = materialize(
        observations.groupBy(_HOUR_KEYS).agg(avg("observed").alias("next_factor"))
    )
    # One factor per prefecture and hour regardless of station count, but years of data may be too large to broadcast.
    maybe_broadcast = broadcast if is_broadcastable(state) else lambda factors: factors
    step_size = 1.0
    previous_error = math.inf
    relaxation = _OVER_RELAXATION_FACTOR
    with cached(
        observations.repartition("station_uid").sortWithinPartitions("station_uid")
    ) as by_station:
        while previous_error > tolerance:
            for _ in range(_ITERATIONS_PER_CHECKPOINT):
                state = _run_iteration(
                    by_station,
                    maybe_broadcast(
                        state.select(*_HOUR_KEYS, *named(factor="next_factor"))
                    ),
                    step_size,
                )
            state = materialize(state)
            error = state.agg(F.max("error")).first()[0] or 0.0
            relaxation = relaxation if error < previous_error else 1.0
            step_size, previous_error = relaxation, error
    return maybe_broadcast(state.select(*_HOUR_KEYS, "factor"))


def impute_missing_hours(
    hourly: DataFrame, stations: DataFrame, tolerance: float = 0.0009
) -> DataFrame:
    """Return each police station's hours from its first to its last observation, with gaps imputed in ``filled``.

    Observations are complete hours with a positive volume. Stations with the same ``pref_code`` share hour factors,
    and ``tolerance`` is the maximum relative difference between fitted and observed totals.
    """
    # Wrap pref_code in an array so that a null prefecture still produces a non-null join key.
    groups = stations.select(
        "station_uid", array("pref_code").cast("string").alias("group"), "pref_code"
    )
    complete_hours = snapshot(
        filter_complete_hours(hourly)
        .select("station_uid", "ts_hour", *named(observed="volume_1h"))
        .join(groups, "station_uid")
    )
    observations = complete_hours.filter("observed > 0")
    hour_factors = _fit_hour_factors(observations.drop("pref_code"), tolerance)
    station_factors = (
        observations.join(hour_factors, _HOUR_KEYS)
        .groupBy("station_uid", "group", "pref_code")
        .agg(
            *named(
                level="sum(observed) / sum(factor)",
                first_hour="min(ts_hour)",
                last_hour="max(ts_hour)",
            )
        )
    )
    return (
        station_factors.withColumn(
            "offset",
            expr(
                "explode(sequence(0L, (last_hour - first_hour) DIV INTERVAL '1' HOUR))"
            ),
        )
        .withColumn("ts_hour", expr("first_hour + INTERVAL '1' HOUR * offset"))
        .join(hour_factors, _HOUR_KEYS)
        .join(
            complete_hours.drop("group", "pref_code"),
            ["station_uid", "ts_hour"],
            "left",
        )
        .select(
            "station_uid",
            "ts_hour",
            "pref_code",
            "observed",
            *named(
                imputed="observed IS NULL",
                fitted="level * factor",
                filled="coalesce(observed, level * factor)",
            ),
        )
    )
