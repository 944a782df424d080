"""A classifier for faulty hours, trained on the fixed counters' fault flags and applied to the police feed."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    avg,
    expr,
    greatest,
    hour,
    lit,
    log1p,
    median,
    percentile_approx,
)

from roadtally.functions.columns import named
from roadtally.operators.hourly import filter_complete_hours
from roadtally.runtime import broadcast_if_small, materialize, snapshot

# Features are relative to each station's own baseline, so they transfer between devices with different scales.
FEATURES = ("shortfall", "excess", "shortfall_around")

# Cap log ratios at a factor of about seven; larger deviations are no stronger evidence of a fault.
_MAX_LOG_RATIO = 2


def with_features(hours: DataFrame) -> DataFrame:
    """Add ``FEATURES``: deviations of each hour and its neighbours from the station's hour-of-day median volume.

    Network-wide effects, such as weekends or snow, are removed first.
    """
    log_volume = log1p(greatest("volume_1h", lit(0)))
    baseline = median(log_volume).over(Window.partitionBy("station_uid", "hour_of_day"))
    residuals = snapshot(
        hours.withColumn("hour_of_day", hour("ts_hour")).withColumn(
            "residual", log_volume - baseline
        )
    )
    network_medians = residuals.groupBy("ts_hour").agg(
        percentile_approx("residual", 0.5, 1000).alias("shared")
    )
    rolling_window = (
        Window.partitionBy("station_uid").orderBy("ts_hour").rowsBetween(-1, 1)
    )
    log_ratios = named(
        shortfall=f"least(greatest(shared - residual, 0D), {_MAX_LOG_RATIO})",
        excess=f"least(greatest(residual - shared, 0D), {_MAX_LOG_RATIO})",
    )
    deviations = residuals.join(
        broadcast_if_small(materialize(network_medians)), "ts_hour"
    ).select(*hours.columns, *log_ratios)
    return deviations.withColumn(
        "shortfall_around", avg("shortfall").over(rolling_window)
    )


def _fit(train_df: DataFrame) -> Column:
    """Fit the classifier and return a fault probability over ``FEATURES``, or 0 if ``train_df`` lacks either class."""
    examples = materialize(
        train_df.select(array(*FEATURES).alias("x"), *named(label="double(faulty)"))
    )
    if examples.select("label").distinct().count() < 2:
        return lit(0.0)
    estimator = LogisticRegression(regParam=0.01, maxIter=20, tol=1e-4)
    model = estimator.fit(examples.withColumn("features", array_to_vector("x")))
    terms = " + ".join(
        f"{float(weight)!r}D * {name}"
        for weight, name in zip(model.coefficients, FEATURES)
    )
    return expr(f"1 / (1 + exp(-({model.intercept!r}D + {terms})))")


def score_hours(hourly: DataFrame) -> DataFrame:
    """Compute a fault ``score`` from 0 to 1 for complete police hours.

    ``hourly`` must include ``faulty`` labels for the fixed counters. Their odd days are used for training, and
    their even days are scored as a holdout set.
    """
    columns = ("station_uid", "ts_hour", "source", "volume_1h", "faulty")
    hours = with_features(
        filter_complete_hours(hourly)
        .filter("source IN ('police', 'mlit_tracan')")
        .select(*columns)
    )
    is_training = expr("source = 'mlit_tracan' AND day(ts_hour) % 2 = 1")
    # The station_uid predicate can be pushed down below the per-station window, so training skips police rows.
    score = _fit(hours.filter("startswith(station_uid, 'mlit:')").filter(is_training))
    return hours.filter(~is_training).select(*columns, score.alias("score"))
