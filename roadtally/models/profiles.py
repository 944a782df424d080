"""Road type identification by clustering each station's weekday traffic profile."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr, hour, lit

from roadtally.functions.columns import named
from roadtally.functions.times import is_weekday
from roadtally.operators.hourly import filter_complete_hours
from roadtally.runtime import materialize, run_concurrently


def weekday_profiles(hourly: DataFrame) -> DataFrame:
    """Compute each hour's share of the mean weekday volume, for stations with traffic and data for all 24 hours."""
    return (
        filter_complete_hours(hourly)
        .filter(is_weekday("ts_hour"))
        .groupBy("station_uid", hour("ts_hour").alias("hour_of_day"))
        .agg(avg("volume_1h").alias("mean"))
        .groupBy("station_uid")
        .agg(*named(means="sort_array(collect_list(struct(hour_of_day, mean))).mean"))
        .withColumn(
            "total", expr("aggregate(means, 0D, (total, mean) -> total + mean)")
        )
        .filter("size(means) = 24 AND total > 0")
        .select("station_uid", *named(profile="transform(means, mean -> mean / total)"))
    )


def cluster_profiles(profiles: DataFrame, k: int = 4, restarts: int = 6) -> DataFrame:
    """Add a k-means ``cluster``, using the seeded restart with the most non-empty clusters, then the lowest cost."""
    points = materialize(profiles).withColumn("features", array_to_vector("profile"))
    if points.isEmpty():
        return profiles.withColumn("cluster", lit(0))

    def fit(seed: int) -> tuple[int, float, int, KMeansModel]:
        model = KMeans(
            k=k, seed=seed, initSteps=k, maxIter=30, predictionCol="cluster"
        ).fit(points)
        return (
            k - sum(size > 0 for size in model.summary.clusterSizes),
            model.summary.trainingCost,
            seed,
            model,
        )

    *_, best_model = min(
        run_concurrently(
            profiles.sparkSession, *(partial(fit, seed) for seed in range(restarts))
        )
    )
    return best_model.transform(points).drop("features")
