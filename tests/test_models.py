"""Test model and estimate outputs against reference SQL and check their accuracy on held-out data."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import expr

from roadtally.feeds import Feeds
from roadtally.models import forecast, profiles
from roadtally.plans import estimates, quality, viewer
from tests.builders import frame, highway_row, police_hour, write_tables
from tests.compare import assert_matches_sql, assert_rows, to_sorted_rows, run_sql


def total_absolute_error(pdf, prediction_col, label_col):
    return (pdf[prediction_col] - pdf[label_col]).abs().sum()


def test_imputation_fits_rank_one_model_matching_station_and_hour_totals(
    spark, odd_dir
):
    result_df = estimates.impute_missing_hours(spark, odd_dir)
    expected_sql = """
        WITH seen AS (SELECT * FROM complete_hours JOIN parse_police_stations USING (station_uid) WHERE volume_1h > 0),
        spans AS (
            SELECT station_uid, pref_code, min(ts_hour) AS first_hour, max(ts_hour) AS last_hour FROM seen GROUP BY ALL)
        SELECT station_uid, ts_hour, spans.pref_code, volume_1h AS observed, volume_1h IS NULL AS imputed
        FROM spans
        JOIN (SELECT DISTINCT pref_code, ts_hour FROM seen) AS steps
            ON steps.pref_code IS NOT DISTINCT FROM spans.pref_code AND ts_hour BETWEEN first_hour AND last_hour
        LEFT JOIN complete_hours USING (station_uid, ts_hour)
    """
    assert_matches_sql(result_df.drop("fitted", "filled"), odd_dir, expected_sql)

    pdf = result_df.toArrow().to_pandas()
    assert (pdf["fitted"] > 0).all() and (
        pdf["filled"] == pdf["observed"].fillna(pdf["fitted"])
    ).all()
    for group_cols in (["station_uid"], ["pref_code", "ts_hour"]):
        sums = (
            pdf[pdf["observed"] > 0].groupby(group_cols)[["fitted", "observed"]].sum()
        )
        np.testing.assert_allclose(sums["fitted"], sums["observed"], rtol=0.001)
    for _, group in pdf.groupby("pref_code"):
        fitted = group.pivot(index="ts_hour", columns="station_uid", values="fitted")
        ratios = fitted.div(fitted[fitted.count().idxmax()], axis=0)
        np.testing.assert_allclose(ratios.min(), ratios.max())


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_imputation_recovers_missing_hour_in_proportional_series(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr("roadtally.runtime.BROADCAST_MAX_ROWS", broadcast_limit)
    hours = [datetime(2026, 1, 5, hour) for hour in range(4)]
    rows = [row for n, hour in enumerate(hours, 1) for row in police_hour(hour, n, "1")]
    rows += [
        row
        for n, hour in enumerate(hours, 1)
        if n != 3
        for row in police_hour(hour, 10 * n, "2")
    ]
    (imputed,) = (
        estimates.impute_missing_hours(spark, write_tables(tmp_path, police_raw=rows))
        .where("imputed")
        .collect()
    )
    assert (imputed.ts_hour, imputed.pref_code, imputed.filled) == (
        hours[2],
        None,
        pytest.approx(360, rel=0.01),
    )


def within_cluster_sum_of_squares(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def test_profile_cluster_cost_is_close_to_best_reference_kmeans_run(spark, data_dir):
    result_df = estimates.daily_profile_clusters(spark, data_dir)
    expected_sql = """
        WITH means AS (
            SELECT station_uid, hour(ts_hour) AS h, avg(volume_1h) AS mean,
                sum(mean) OVER (PARTITION BY station_uid) AS total
            FROM complete_hours WHERE source = 'police' AND isodow(ts_hour) <= 5 GROUP BY station_uid, h)
        SELECT station_uid, list(mean / total ORDER BY h) AS profile
        FROM means WHERE total > 0 GROUP BY 1 HAVING count(*) = 24
    """
    assert_matches_sql(result_df.drop("cluster"), data_dir, expected_sql)

    pdf = result_df.toPandas()
    points = np.stack(pdf["profile"])
    rng = np.random.default_rng(1)
    best_cost = np.inf
    for _ in range(200):
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(20):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        best_cost = min(best_cost, within_cluster_sum_of_squares(points, labels))
    assert set(pdf["cluster"]) == {0, 1, 2, 3}
    assert within_cluster_sum_of_squares(
        points, pdf["cluster"].to_numpy()
    ) <= best_cost + 0.05 * within_cluster_sum_of_squares(points, np.zeros(len(points)))


@pytest.mark.parametrize("n_shapes", [1, 3, 5])
def test_cluster_count_is_capped_by_distinct_profiles(spark, n_shapes):
    distinct_profiles = [[0.1 * index, 1 - 0.1 * index] for index in range(n_shapes)]
    rows = enumerate(
        distinct_profiles + distinct_profiles + [distinct_profiles[0]] * 200
    )
    clustered_df = profiles.cluster_profiles(
        frame(spark, rows, station="int", profile="array<double>"), restarts=2
    )
    assignments = clustered_df.select("profile", "cluster").distinct().collect()
    assert len(assignments) == n_shapes and len(
        {row.cluster for row in assignments}
    ) == min(n_shapes, 4)


def test_forecast_beats_baseline_without_data_leakage(spark, data_dir):
    result_df = estimates.hourly_volume_forecast(spark, data_dir)
    expected_sql = """
        WITH marked AS (SELECT *, ts_hour::DATE < max(ts_hour::DATE) OVER () - 1 AS past FROM complete_hours)
        SELECT station_uid, ts_hour, volume_1h AS actual, coalesce(
            avg(volume_1h) FILTER (past) OVER (PARTITION BY station_uid, hour(ts_hour)),
            avg(volume_1h) FILTER (past) OVER (PARTITION BY station_uid)) AS baseline
        FROM marked
        QUALIFY NOT past AND count_if(past) OVER (PARTITION BY station_uid) >= 72
    """
    assert_matches_sql(result_df.drop("predicted"), data_dir, expected_sql)
    pdf = result_df.toArrow().to_pandas()
    assert (pdf["predicted"] >= 0).all()
    assert total_absolute_error(
        pdf, "predicted", "actual"
    ) < 0.95 * total_absolute_error(pdf, "baseline", "actual")

    first_test_day = f"DATE'{pdf['ts_hour'].min().date()}'"
    masked_volume = expr(f"if(date(ts_hour) >= {first_test_day}, 7, volume_1h)")
    masked_result_df = forecast.backtest(
        Feeds(spark, data_dir).hourly.withColumn("volume_1h", masked_volume)
    )
    assert_rows(masked_result_df.drop("actual"), result_df.drop("actual"))


def test_night_estimates_beat_global_ratio_baseline_on_held_out_days(spark, data_dir):
    result_df = estimates.camera_night_correction(spark, data_dir)
    expected_sql = """
        WITH days AS (
            SELECT station_uid, source, ts_hour::DATE AS d, avg(volume_1h) AS day_mean FROM complete_hours
            WHERE source <> 'police' AND hour(ts_hour) BETWEEN 7 AND 18 GROUP BY ALL HAVING count(*) >= 8),
        grid AS (
            SELECT *, source = 'mlit_tracan' AND day(d) % 2 = 1 AS training,
                d + to_hours(unnest(range(7) || range(19, 24))) AS ts_hour
            FROM days)
        SELECT station_uid, source, ts_hour, day_mean, volume_1h AS observed,
            day_mean * sum(volume_1h) FILTER (training) OVER ()
                / sum(day_mean) FILTER (training AND volume_1h IS NOT NULL) OVER () AS baseline
        FROM grid LEFT JOIN complete_hours USING (station_uid, source, ts_hour)
        QUALIFY NOT training
    """
    assert_matches_sql(result_df.drop("predicted"), data_dir, expected_sql)
    pdf = result_df.toArrow().to_pandas()
    assert np.isfinite(pdf["predicted"]).all() and (pdf["predicted"] >= 0).all()
    labelled_pdf = pdf[(pdf["source"] == "mlit_tracan") & pdf["observed"].notna()]
    assert total_absolute_error(
        labelled_pdf, "predicted", "observed"
    ) < 0.8 * total_absolute_error(labelled_pdf, "baseline", "observed")


def test_fault_classifier_exceeds_auc_threshold_on_held_out_days(spark, data_dir):
    result_df = estimates.sensor_fault_classifier(spark, data_dir)
    expected_sql = """
        WITH flags AS (
            SELECT station_uid, ts AS ts_hour, bool_or(quality IN ('sensor_ng', 'power_outage')) AS faulty
            FROM ingest_mlit_counts GROUP BY ALL)
        SELECT station_uid, ts_hour, source, volume_1h, faulty
        FROM complete_hours LEFT JOIN flags USING (station_uid, ts_hour)
        WHERE source = 'police' OR source = 'mlit_tracan' AND day(ts_hour) % 2 = 0
    """
    assert_matches_sql(result_df.drop("score"), data_dir, expected_sql)
    pdf = result_df.toArrow().to_pandas()
    assert pdf["score"].between(0, 1).all()
    labelled_pdf = pdf.dropna(subset="faulty")
    faulty = labelled_pdf["faulty"].astype(bool)
    roc_auc = (labelled_pdf["score"].rank()[faulty].mean() - (faulty.sum() + 1) / 2) / (
        ~faulty
    ).sum()
    assert roc_auc > 0.85


def test_models_fall_back_without_training_data(spark, tmp_path):
    day = datetime(2026, 1, 6)
    hourly_rows = [
        highway_row(f"{day + timedelta(hours=hour):%Y%m%d%H%M}") for hour in range(24)
    ]
    data_dir = write_tables(
        tmp_path, police_raw=police_hour(day, 0), tracan_raw=hourly_rows
    )
    assert_rows(
        estimates.sensor_fault_classifier(spark, data_dir).select("score"),
        [(0.0,)] * 25,
    )
    assert_rows(
        estimates.camera_night_correction(spark, data_dir).select(
            "baseline", "predicted"
        ),
        [(0.0, 0.0)] * 12,
    )
    for query in (
        estimates.impute_missing_hours,
        estimates.daily_profile_clusters,
        estimates.hourly_volume_forecast,
    ):
        assert query(spark, data_dir).count() == 0


def test_approximate_quantiles_are_within_rank_tolerance(spark, odd_dir):
    sorted_values_sql = """
        SELECT year_month, '1h', list(volume_1h ORDER BY volume_1h) FROM complete_hours GROUP BY 1
        UNION ALL
        SELECT year_month, '5m', list(volume ORDER BY volume) FROM usable_police_rows WHERE volume NOT NULL GROUP BY 1
    """
    values_by_group = {
        (month, resolution): values
        for month, resolution, values in to_sorted_rows(
            run_sql(odd_dir, sorted_values_sql)
        )
    }
    for month, resolution, n_values, *quantiles in viewer.approx_scale_maxima(
        spark, odd_dir
    ).collect():
        values = values_by_group.pop((month, resolution))
        assert n_values == len(values)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                quantile
                in values[
                    int((probability - 0.001) * n_values) : int(
                        (probability + 0.001) * n_values
                    )
                    + 1
                ]
            )
    assert not values_by_group


def test_sketches_estimate_distinct_stations_per_period(spark, odd_dir):
    expected_sql = """
        SELECT source, period, count(*) AS n_rows, count(DISTINCT station_uid) AS n_stations
        FROM (SELECT *, unnest([strftime(ts, '%Y%m%d'), year_month, 'all']) AS period FROM all_counts)
        WHERE volume IS NOT NULL
        GROUP BY ALL ORDER BY ALL
    """
    estimated = sorted(quality.approx_active_stations(spark, odd_dir).collect())
    for row, expected in zip(
        estimated, run_sql(odd_dir, expected_sql).to_pylist(), strict=True
    ):
        assert row[:3] == tuple(expected.values())[:3]
        assert row.est_stations == pytest.approx(
            expected["n_stations"], rel=0.05, abs=2
        )
