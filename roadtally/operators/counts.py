"""Parse raw string rows into typed rows and long-format counts. These conversions do not shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from roadtally.errors import MissingInput
from roadtally.functions.columns import named, evaluate_once
from roadtally.functions.numbers import parse_vehicle_count
from roadtally.functions.quality import highway_quality, police_quality
from roadtally.functions.stations import highway_uid, police_uid
from roadtally.functions.times import highway_time, month_code, police_time
from roadtally.schemas import (
    CLASS_COUNT_COLUMNS,
    COUNTS,
    DIRECTIONS,
    FLAGS,
    VEHICLE_CLASSES,
    Schema,
    text,
)

# A raw row has a valid station key when none of its key columns is null or empty.
HAS_POLICE_KEY = "joho_gen_code != '' AND station_no != ''"
HAS_HIGHWAY_KEY = "station_code != ''"


def union_present(dfs: Iterable[DataFrame | None], description: str) -> DataFrame:
    """Union the non-None DataFrames by name, null-filling missing columns. Raise ``MissingInput`` if there are none."""
    present_dfs = [df for df in dfs if df is not None]
    if not present_dfs:
        raise MissingInput(f"found no {description}")
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        present_dfs,
    )


def add_missing_columns(df: DataFrame, schema: Schema) -> DataFrame:
    """Add any ``schema`` columns missing from ``df`` as typed nulls."""
    existing_cols = set(df.columns)
    missing_cols = {
        name: f"CAST(NULL AS {dtype})"
        for name, dtype in schema.items()
        if name not in existing_cols
    }
    return df.select("*", *named(**missing_cols))


def with_month(df: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Add a ``year_month`` column derived from ``ts_col``."""
    return df.withColumn("year_month", month_code(ts_col))


def _with_valid_timestamp(raw_df: DataFrame, ts_expr: Column) -> DataFrame:
    return raw_df.withColumn("ts", evaluate_once(ts_expr)).filter("ts IS NOT NULL")


def cast_police_columns(raw_df: DataFrame) -> DataFrame:
    """Add ``station_uid`` to raw police rows and parse ``volume`` as a number."""
    uid = police_uid("joho_gen_code", "station_no")
    return raw_df.withColumns(
        {"station_uid": uid, "volume": parse_vehicle_count("volume")}
    )


def police_rows(raw_df: DataFrame) -> DataFrame:
    """Parse ``ts``, drop police rows with an invalid key or timestamp, and apply ``cast_police_columns``."""
    return cast_police_columns(
        _with_valid_timestamp(raw_df.filter(HAS_POLICE_KEY), police_time("obs_time"))
    )


def in_police_month(month: str | None) -> Column:
    """Build a predicate for raw police rows in ``month`` (all rows if None). Supports Parquet row group pruning."""
    if month is None:
        return lit(True)
    year, month_num = month[:4], month[4:]
    return expr(
        f"obs_time LIKE '{year}/{month_num}/%' OR obs_time LIKE '{year}/{int(month_num)}/%'"
    )


def filter_highway_month(raw_df: DataFrame, month: str | None) -> DataFrame:
    """Filter raw highway rows to those whose ``time_code`` is in ``month``, if given."""
    return (
        raw_df if month is None else raw_df.filter(col("time_code").startswith(month))
    )


def police_counts(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Project ``police_rows`` output to the long-format count schema, followed by ``extra_cols``."""
    return df.select(
        "station_uid",
        "ts",
        *named(interval="'5m'", direction="'section'", vehicle_class="'all'"),
        "volume",
        police_quality().alias("quality"),
        lit("police").alias("source"),
        *extra_cols,
    )


def union_highway_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union the raw hourly feeds, keyed by device kind, adding ``kind`` and any missing flag columns."""
    combined_df = union_present(
        (raw_df.withColumn("kind", lit(kind)) for kind, raw_df in feeds.items()),
        "highway feed (tracan_raw or cctv_raw)",
    )
    return add_missing_columns(
        combined_df, text(*(flag for flags in FLAGS.values() for flag in flags))
    )


def highway_rows(raw_df: DataFrame) -> DataFrame:
    """Return valid wide-format highway rows with ``station_uid``, ``ts``, ``source`` and numeric class counts."""
    return _with_valid_timestamp(
        raw_df.filter(HAS_HIGHWAY_KEY), highway_time("time_code")
    ).withColumns(
        {
            "station_uid": highway_uid("station_code"),
            "source": expr("concat('mlit_', kind)"),
            **{
                col_name: parse_vehicle_count(col_name)
                for col_name in CLASS_COUNT_COLUMNS
            },
        }
    )


def highway_counts(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpivot each ``highway_rows`` row into six long-format counts in a single pass, appending ``extra_cols``."""
    count_structs = [
        struct(
            *named(
                direction=f"'{direction}'",
                vehicle_class=f"'{vehicle}'",
                volume=f"{direction}_{vehicle}",
            ),
            highway_quality(direction, f"{direction}_{vehicle}").alias("quality"),
        )
        for direction in DIRECTIONS
        for vehicle in VEHICLE_CLASSES
    ]
    return df.select(
        "*", lit("1h").alias("interval"), inline(array(*count_structs))
    ).select(*COUNTS, *extra_cols)


def with_section_total(df: DataFrame) -> DataFrame:
    """Add ``n_obs`` (number of non-null class counts) and ``volume`` (their sum, null if none) to highway rows."""
    n_obs_sql = " + ".join(
        f"CAST({col_name} IS NOT NULL AS BIGINT)" for col_name in CLASS_COUNT_COLUMNS
    )
    total_sql = " + ".join(
        f"coalesce({col_name}, 0L)" for col_name in CLASS_COUNT_COLUMNS
    )
    return df.withColumn("n_obs", expr(n_obs_sql)).withColumn(
        "volume", expr(f"if(n_obs > 0, {total_sql}, NULL)")
    )


def summarise_counts(counts_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Summarise row counts, distinct stations, total volume and time range, grouped by ``keys``."""
    return counts_df.groupBy(*keys).agg(
        *named(
            n_rows="count(*)",
            n_not_ok="count_if(quality != 'ok')",
            n_stations="count(DISTINCT station_uid)",
            total_volume="sum(volume)",
            first_ts="min(ts)",
            last_ts="max(ts)",
        )
    )
