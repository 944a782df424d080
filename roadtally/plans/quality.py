"""Data quality checks on the feeds: invalid rows, gaps, sensor faults and coverage."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from roadtally.feeds import Feeds
from roadtally.jobs import export, load
from roadtally.lake import Lake
from roadtally.operators import coverage, faults, highway, report, slots, validation
from roadtally.operators.counts import highway_rows, union_present, with_month
from roadtally.operators.hourly import aggregate_highway_hourly_with_flags
from roadtally.runtime import snapshot_with_scaled_partitions, run_concurrently


def verify_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each month's verification report and return its metrics per source."""
    feeds = Feeds(spark, data_dir)
    checks = report.verify_rows(
        feeds.police_rows, feeds.highway_rows, feeds.purchased_positions
    )
    export.export_report(Lake(spark, out_dir), checks, feeds.region_keys)
    return checks.sources


def validate_raw_feeds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count each raw feed's rows by their first failed validation rule and quarantine unusable rows."""
    feeds = Feeds(spark, data_dir)
    lake = Lake(spark, out_dir)
    raw_tables = {feed: feeds.table(feed) for feed in validation.RULES_BY_TABLE}
    run_concurrently(
        spark,
        *(
            partial(load.quarantine_raw, lake, feed, df)
            for feed, df in raw_tables.items()
        ),
    )
    validation_counts = (
        validation.count_verdicts(raw_tables[feed], rules).select(
            lit(feed).alias("feed"), "*"
        )
        for feed, rules in validation.RULES_BY_TABLE.items()
    )
    return union_present(validation_counts, "raw feed")


def low_coverage_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a source delivered less than half of its typical record count."""
    return coverage.low_coverage_days(
        coverage.daily_record_counts(Feeds(spark, data_dir).counts, "source"),
        ["source"],
    )


def region_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days with low coverage or no data for each police region."""
    daily_counts = coverage.daily_record_counts(
        Feeds(spark, data_dir).police_rows, "region_key"
    )
    return coverage.find_missing_days(daily_counts, ["region_key"])


def publication_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute publication delays per police region and month, to show how long to wait before loading."""
    return coverage.compute_publication_delays(Feeds(spark, data_dir).police_rows)


def coverage_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stations and incomplete hours by prefecture, month and source, with all subtotals."""
    feeds = Feeds(spark, data_dir)
    return coverage.build_coverage_cube(feeds.hourly, feeds.master)


def complete_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which prefectures and months have data from both networks."""
    feeds = Feeds(spark, data_dir)
    return coverage.compute_monthly_coverage(feeds.hourly, feeds.master)


def availability_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report completeness by hour of day and device type, including how many complete hours are flagged."""
    feeds = Feeds(spark, data_dir)
    hourly = union_present(
        (feeds.police_hourly, aggregate_highway_hourly_with_flags(feeds.highway_rows)),
        "raw feed",
    )
    return coverage.compute_availability_by_hour(hourly)


def approx_active_stations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a cardinality sketch per source and day, then use the sketches to estimate active stations per period."""
    schema = {
        "source": "string",
        "obs_date": "date",
        "n_rows": "bigint",
        "stations": "binary",
    }
    table = Lake(spark, out_dir).table(
        "extracts/station_sketches", schema, ["year_month"]
    )
    table.replace(
        with_month(
            coverage.build_daily_station_sketches(Feeds(spark, data_dir).counts),
            "obs_date",
        )
    )
    return coverage.estimate_active_stations(table.read())


def zero_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stations that always report zero and should be excluded from analyses."""
    return faults.zero_stations(Feeds(spark, data_dir).hourly)


def zero_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find long runs of zero readings from police detectors."""
    return faults.find_zero_runs(Feeds(spark, data_dir).police_hourly)


def stuck_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find police detectors stuck at the same non-zero value for hours, a fault that completeness checks miss."""
    return snapshot_with_scaled_partitions(
        slots.find_stuck_readings(Feeds(spark, data_dir).police_rows)
    )


def hourly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag complete hours whose volume is an outlier for the station."""
    return faults.detect_anomalies(Feeds(spark, data_dir).hourly)


def police_slot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find police station outages, which appear only as missing rows."""
    return slots.find_slot_gaps(Feeds(spark, data_dir).police_rows)


def repeated_slot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the police hourly records whose total and completeness are distorted by duplicate slots."""
    return snapshot_with_scaled_partitions(
        slots.audit_duplicate_slots(Feeds(spark, data_dir).police_rows)
    )


def reconcile_hourly_with_5m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the highway feed's hourly totals with the sums of its five-minute values."""
    feeds = Feeds(spark, data_dir)
    return slots.reconcile_hourly_totals(
        slots.compute_highway_five_minute_totals(
            highway_rows(feeds.table("mlit_5m_raw"))
        ),
        feeds.highway_hourly,
    )


def feed_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the highway feed's reported direction totals against the vehicle class counts used to derive our totals."""
    return highway.summarise_total_mismatches(Feeds(spark, data_dir).highway_rows)


def flag_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each device flag is set in the highway feeds, per month."""
    return highway.compute_flag_frequencies(Feeds(spark, data_dir).highway_rows)
