"""Estimation of night volumes from the same day's daytime volumes, which cameras count reliably.

For each night hour and day type, a ridge regression trained on fixed counters predicts the ratio of night volume
to the daytime mean from the daytime profile: through routes stay busy at night, while commuter roads do not.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from roadtally.functions.columns import named
from roadtally.functions.times import is_weekday
from roadtally.operators.hourly import filter_complete_hours
from roadtally.runtime import materialize

DAY_HOURS = range(7, 19)
NIGHT_HOURS = tuple(hour for hour in range(24) if hour not in DAY_HOURS)
MIN_DAY_HOURS = 8

_DAY_BANDS = ((7, 8), (9, 10), (11, 13), (14, 15), (16, 18))
_N_FEATURES = len(_DAY_BANDS) + 2
_RIDGE_PENALTY = 0.1

# Night-to-day ratios outside this range indicate faults. Targets are clipped to it; predictions to its maximum.
_MIN_SHARE, _MAX_SHARE = 0.02, 5.0


def _build_night_features(hourly: DataFrame) -> DataFrame:
    """Return daytime features ``x`` and the ``observed`` volume per night hour, for days with enough daytime hours."""
    daytime_filter = (
        f"FILTER (WHERE hour_of_day BETWEEN {DAY_HOURS[0]} AND {DAY_HOURS[-1]})"
    )
    day_mean = f"avg(volume_1h) {daytime_filter}"
    band_features = [
        f"coalesce(try_divide(avg(volume_1h) FILTER (WHERE hour_of_day BETWEEN {first} AND {last}), {day_mean}), 1) - 1"
        for first, last in _DAY_BANDS
    ]
    coeff_of_variation = (
        f"coalesce(try_divide(stddev_pop(volume_1h) {daytime_filter}, {day_mean}), 0)"
    )
    features = ", ".join(
        f"least(greatest({feature}, -1D), 1D)"
        for feature in (*band_features, coeff_of_variation)
    )
    night_entries = ", ".join(
        f"{hour}, max(volume_1h) FILTER (WHERE hour_of_day = {hour} AND full)"
        for hour in NIGHT_HOURS
    )
    return (
        filter_complete_hours(hourly)
        .select(
            "*",
            *named(
                day="date(ts_hour)",
                hour_of_day="hour(ts_hour)",
                full="minute(ts_hour) = 0",
            ),
        )
        .groupBy("station_uid", "source", "day")
        .agg(
            *named(
                n=f"count(*) {daytime_filter}",
                day_mean=day_mean,
                x=f"array(1D, {features})",
                night=f"map({night_entries})",
            )
        )
        .filter(f"n >= {MIN_DAY_HOURS}")
        .select(
            "*",
            is_weekday("day").alias("on_weekday"),
            explode("night").alias("hour_of_day", "observed"),
        )
        .drop("n", "night")
    )


def _fit(train_df: DataFrame) -> tuple[float, dict[tuple[int, bool], np.ndarray]]:
    """Return the overall night-to-day ratio and the ridge coefficients per night hour and day type."""
    target = f"ln(least(greatest(observed / day_mean, {_MIN_SHARE}D), {_MAX_SHARE}D))"
    columns = [*(f"x[{j}]" for j in range(_N_FEATURES)), "y"]
    products = ", ".join(
        f"sum(weight * x[{i}] * {column})"
        for i in range(_N_FEATURES)
        for column in columns
    )
    sums = (
        train_df.select(
            "*",
            *named(
                weight="if(day_mean > 0, 1D, 0D)", y=f"if(day_mean > 0, {target}, 0D)"
            ),
        )
        .groupBy("hour_of_day", "on_weekday")
        .agg(
            *named(
                volume="sum(observed)",
                day_mean="sum(day_mean)",
                products=f"array({products})",
            )
        )
        .collect()
    )
    normal_equations = {
        (row.hour_of_day, row.on_weekday): np.reshape(row.products, (_N_FEATURES, -1))
        for row in sums
    }
    penalty = np.diag([0.0] + [_RIDGE_PENALTY] * (_N_FEATURES - 1))
    coefficients = {
        key: np.linalg.solve(system[:, :-1] + penalty, system[:, -1])
        for key, system in normal_equations.items()
        if system[0, 0]
    }
    # A day type missing from the training data falls back to the other day type's model.
    fallbacks = {
        (hour, not on_weekday): weights
        for (hour, on_weekday), weights in coefficients.items()
    }
    total_day_mean = sum(row.day_mean for row in sums)
    return (
        sum(row.volume for row in sums) / total_day_mean if total_day_mean else 0.0
    ), fallbacks | coefficients


def estimate_nights(hourly: DataFrame) -> DataFrame:
    """Return ``predicted`` night volumes for highway stations, alongside a fixed-ratio ``baseline`` and ``observed``.

    The model is trained on the fixed counters' odd days. Their even days are included in the output as a
    holdout set for evaluation against ground truth.
    """
    nights = materialize(_build_night_features(hourly))
    is_training = expr("source = 'mlit_tracan' AND day(day) % 2 = 1")
    baseline_ratio, coefficients = _fit(
        nights.filter(is_training).filter("observed IS NOT NULL")
    )
    model_entries = ", ".join(
        f"{2 * hour + on_weekday}, array({', '.join(f'{float(weight)!r}D' for weight in weights)})"
        for (hour, on_weekday), weights in coefficients.items()
    )
    model_lookup = f"CAST(map({model_entries}) AS MAP<INT, ARRAY<DOUBLE>>)[2 * hour_of_day + int(on_weekday)]"
    log_ratio = " + ".join(f"model[{i}] * x[{i}]" for i in range(_N_FEATURES))
    predicted_ratio = f"if(model IS NULL, {baseline_ratio!r}D, exp(least({log_ratio}, {math.log(_MAX_SHARE)}D)))"
    return (
        nights.filter(~is_training)
        .withColumn("model", expr(model_lookup))
        .select(
            "station_uid",
            "source",
            *named(
                ts_hour="CAST(day AS TIMESTAMP_NTZ) + make_dt_interval(0, hour_of_day)"
            ),
            "day_mean",
            "observed",
            *named(
                baseline=f"day_mean * {baseline_ratio!r}D",
                predicted=f"greatest(day_mean * {predicted_ratio}, 0D)",
            ),
        )
    )
