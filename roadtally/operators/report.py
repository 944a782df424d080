"""Build the monthly verification report as DataFrames."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from roadtally.functions.columns import named
from roadtally.operators.counts import highway_counts, with_month
from roadtally.operators.coverage import low_coverage_days
from roadtally.operators.faults import (
    compute_station_health,
    summarise_always_zero_stations,
)
from roadtally.operators.hourly import (
    highway_hourly,
    police_hourly,
    summarise_by_source,
)
from roadtally.operators.pairs import near_pairs, pair_correlation
from roadtally.operators.stations import (
    highway_stations,
    build_station_inventory,
    station_master,
    mark_as_unlocated_police,
)
from roadtally.runtime import materialize, run_concurrently, snapshot_concurrently

_MONTH = ("year_month",)
_MONTH_SOURCE = ["year_month", "source"]

SOURCE_METRICS = (
    "n_records",
    "not_ok_pct",
    "first_ts",
    "last_ts",
    "n_stations",
    "station_hours",
    "ok_pct",
    "mean_ok_volume",
    "n_ok_stations",
    "n_zero_stations",
    "zero_pct",
    "n_low_days",
)


@dataclass(frozen=True)
class VerificationReport:
    """The report sections. Each has a ``year_month`` column and none contains coordinates."""

    sources: DataFrame
    networks: DataFrame
    low_days: DataFrame
    zero_stations: DataFrame
    pairs: DataFrame


def station_days(counts_df: DataFrame) -> DataFrame:
    """Aggregate counts into the report's daily metrics per station. Requires a ``year_month`` column."""
    return counts_df.groupBy(
        *_MONTH_SOURCE, "station_uid", *named(obs_date="date(ts)")
    ).agg(
        *named(
            n_records="count(*)",
            n_not_ok="count_if(quality != 'ok')",
            volume="sum(volume)",
        ),
        *named(first_ts="min(ts)", last_ts="max(ts)"),
    )


def aggregate_police_hourly_with_metrics(df: DataFrame) -> DataFrame:
    """Compute police hourly totals with ``year_month`` and the metrics needed by ``aggregate_police_daily``."""
    return with_month(
        police_hourly(df, n_rows="count(*)", first_ts="min(ts)", last_ts="max(ts)"),
        "ts_hour",
    )


def aggregate_police_daily(hourly_df: DataFrame) -> DataFrame:
    """Roll up ``aggregate_police_hourly_with_metrics`` to ``station_days`` metrics without rescanning the counts."""
    return hourly_df.groupBy(
        *_MONTH_SOURCE, "station_uid", *named(obs_date="date(ts_hour)")
    ).agg(
        *named(
            n_records="sum(n_rows)",
            n_not_ok="sum(n_rows - n_obs)",
            volume="sum(volume_1h)",
        ),
        *named(first_ts="min(first_ts)", last_ts="max(last_ts)"),
    )


def verify(
    station_days_df: DataFrame, hourly_df: DataFrame, stations_df: DataFrame
) -> VerificationReport:
    """Verify each ``year_month`` independently from its ``station_days`` metrics, hourly totals and stations."""
    record_stats_df = station_days_df.groupBy(_MONTH_SOURCE).agg(
        *named(
            n_records="sum(n_records)",
            not_ok_pct="round(100D * sum(n_not_ok) / sum(n_records), 3)",
            first_ts="min(first_ts)",
            last_ts="max(last_ts)",
            n_stations="count(DISTINCT station_uid)",
        )
    )
    daily_df = station_days_df.groupBy(*_MONTH_SOURCE, "obs_date").agg(
        F.sum("n_records").alias("n_records")
    )

    def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
        return run_concurrently(
            station_days_df.sparkSession, *(partial(materialize, df) for df in dfs)
        )

    def check_sources() -> tuple[DataFrame, DataFrame, DataFrame]:
        low_days_df, health_df = materialize_all(
            low_coverage_days(daily_df, _MONTH_SOURCE),
            compute_station_health(hourly_df, _MONTH),
        )
        sources_df = (
            record_stats_df.join(
                summarise_by_source(hourly_df, _MONTH), _MONTH_SOURCE, "left"
            )
            .join(
                summarise_always_zero_stations(health_df, _MONTH), _MONTH_SOURCE, "left"
            )
            .join(
                low_days_df.groupBy(_MONTH_SOURCE).agg(count("*").alias("n_low_days")),
                _MONTH_SOURCE,
                "left",
            )
            .fillna(
                0, ["station_hours", "n_ok_stations", "n_zero_stations", "n_low_days"]
            )
        )
        return (
            materialize(sources_df.select(*_MONTH_SOURCE, *SOURCE_METRICS)),
            low_days_df,
            health_df,
        )

    def check_networks() -> list[DataFrame]:
        return materialize_all(
            build_station_inventory(stations_df, *_MONTH),
            pair_correlation(near_pairs(stations_df, _MONTH), hourly_df, _MONTH),
        )

    (sources_df, low_days_df, health_df), (networks_df, pairs_df) = run_concurrently(
        station_days_df.sparkSession, check_sources, check_networks
    )
    return VerificationReport(
        sources_df,
        networks_df,
        low_days_df,
        health_df.filter("always_zero").select(*_MONTH, "station_uid"),
        pairs_df,
    )


def verify_rows(
    police_df: DataFrame, highway_df: DataFrame, positions_df: DataFrame | None
) -> VerificationReport:
    """Run ``verify`` directly from the typed rows of both networks, scanning the police rows only once."""
    highway_df = with_month(highway_df)
    police_hourly_df, highway_hourly_df, highway_daily_df, highway_stations_df = (
        snapshot_concurrently(
            aggregate_police_hourly_with_metrics(police_df),
            with_month(highway_hourly(highway_df), "ts_hour"),
            station_days(highway_counts(highway_df, *_MONTH)),
            highway_stations(highway_df, _MONTH),
        )
    )
    station_days_df = materialize(
        aggregate_police_daily(police_hourly_df).unionByName(highway_daily_df)
    )
    police_stations_df = mark_as_unlocated_police(
        station_days_df.filter("source = 'police'")
        .select("station_uid", *_MONTH)
        .distinct()
    )
    master_df = materialize(
        station_master(police_stations_df, highway_stations_df, positions_df, _MONTH)
    )
    return verify(
        station_days_df,
        police_hourly_df.select(highway_hourly_df.columns).unionByName(
            highway_hourly_df
        ),
        master_df,
    )
