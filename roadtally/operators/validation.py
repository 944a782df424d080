"""Data quality checks for raw rows."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, minute, when

from roadtally.functions.columns import named, evaluate_once
from roadtally.functions.numbers import parse_vehicle_count
from roadtally.functions.times import highway_time, police_time
from roadtally.operators.counts import HAS_HIGHWAY_KEY, HAS_POLICE_KEY
from roadtally.schemas import CLASS_COUNT_COLUMNS

# Rows with these verdicts lack a station key or a valid timestamp, so they are excluded from all tables.
QUARANTINE_VERDICTS = ("no_station", "bad_time")


@dataclass(frozen=True)
class FeedRules:
    """Validation settings for a raw feed: its key check, time and volume columns, and reporting interval."""

    has_key: str
    time_column: str
    read_time: Callable[[str], Column]
    volume_columns: tuple[str, ...]
    grid_minutes: int
    arrival_column: str


POLICE_RULES = FeedRules(
    HAS_POLICE_KEY, "obs_time", police_time, ("volume",), 5, "published_at"
)
HIGHWAY_RULES = FeedRules(
    HAS_HIGHWAY_KEY, "time_code", highway_time, CLASS_COUNT_COLUMNS, 60, "fetched_at"
)
RULES_BY_TABLE = {
    "police_raw": POLICE_RULES,
    "tracan_raw": HIGHWAY_RULES,
    "cctv_raw": HIGHWAY_RULES,
}


def _key_or_time_error(rules: FeedRules, ts: Column) -> Column:
    return when(expr(f"({rules.has_key}) IS NOT TRUE"), "no_station").when(
        ts.isNull(), "bad_time"
    )


def filter_invalid_rows(raw: DataFrame, rules: FeedRules) -> DataFrame:
    """Return raw rows that lack a station key or a parseable timestamp, adding the reason as ``verdict``."""
    verdict = _key_or_time_error(rules, rules.read_time(rules.time_column))
    return raw.withColumn("verdict", verdict).filter("verdict IS NOT NULL")


def with_verdict(raw: DataFrame, rules: FeedRules) -> DataFrame:
    """Add the parsed ``ts`` to raw rows, and a ``verdict`` for those that are invalid.

    Rows read from a file are also invalid when ``fits_header`` is false.
    """
    verdict = _key_or_time_error(rules, col("ts"))
    if "fits_header" in raw.columns:
        verdict = when(col("fits_header"), verdict).otherwise("bad_width")
    return raw.withColumn(
        "ts", evaluate_once(rules.read_time(rules.time_column))
    ).withColumn("verdict", verdict)


def count_verdicts(raw: DataFrame, rules: FeedRules) -> DataFrame:
    """Count rows by their first failed check, or as ``clean`` if all checks pass."""

    def any_volume_matches(predicate_template: str) -> Column:
        return expr(
            " OR ".join(
                predicate_template.format(cell=column)
                for column in rules.volume_columns
            )
        )

    parsed = raw.withColumns(
        {
            "ts": rules.read_time(rules.time_column),
            **{
                f"{column}_value": parse_vehicle_count(column)
                for column in rules.volume_columns
            },
        }
    )
    verdict = (
        _key_or_time_error(rules, col("ts"))
        .when(minute("ts") % rules.grid_minutes != 0, "off_grid")
        .when(
            any_volume_matches("({cell} != '' AND {cell}_value IS NULL)"), "bad_volume"
        )
        .when(any_volume_matches("{cell}_value < 0"), "negative_volume")
        .when(any_volume_matches("{cell}_value IS NULL"), "blank_volume")
        .otherwise("clean")
    )
    verdict_counts = parsed.groupBy(verdict.alias("verdict")).agg(
        *named(n_rows="count(*)")
    )
    return verdict_counts.withColumn(
        "quarantined", col("verdict").isin(*QUARANTINE_VERDICTS)
    )
