"""Expressions for timezone-naive timestamps. Arguments are column names or SQL expressions.

Observation times have minute precision and no time zone. ``date_trunc``, ``date_format`` and ``timestampdiff``
would convert them through the session time zone and shift values in its daylight-saving gap, so these functions
operate on calendar fields instead.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, window

from roadtally.errors import InvalidRequest

_POLICE_TIME_PATTERN = (
    r"^(?!0000)[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}\z"
)
_TIME_CODE_PATTERN = r"^(?!0000)[0-9]{12}\z"

# Japanese day names, Sunday to Saturday.
DAY_NAMES = "日月火水木金土"


def police_time(column: str) -> Column:
    """Parse ``year/month/day hour:minute`` with optional zero padding; null if the timestamp is invalid."""
    return expr(
        f"if({column} RLIKE r'{_POLICE_TIME_PATTERN}', try_cast(replace({column}, '/', '-') AS TIMESTAMP_NTZ), NULL)"
    )


def highway_time(column: str) -> Column:
    """Parse ``yyyyMMddHHmm``; null if the timestamp is invalid."""
    fields = ", ".join(
        f"try_cast(substr({column}, {start}, {width}) AS INT)"
        for start, width in ((1, 4), (5, 2), (7, 2), (9, 2), (11, 2))
    )
    return expr(
        f"if({column} RLIKE r'{_TIME_CODE_PATTERN}', try_make_timestamp_ntz({fields}, 0), NULL)"
    )


def hour_start(ts: str) -> Column:
    """Truncate ``ts`` to the hour."""
    return expr(f"{ts} - make_dt_interval(0, 0, minute({ts}))")


def hour_window_start(ts: str) -> Column:
    """Compute ``hour_start`` using only arithmetic, for the largest tables. Rows with a null ``ts`` are dropped."""
    return window(ts, "1 hour")["start"]


def epoch_minute(ts: str) -> Column:
    """Convert ``ts`` to minutes since 1970-01-01 00:00."""
    return expr(
        f"unix_date(CAST({ts} AS DATE)) * 1440L + hour({ts}) * 60 + minute({ts})"
    )


def from_epoch_minute(minutes: str) -> Column:
    """Convert minutes since the epoch to a timestamp; the inverse of ``epoch_minute``."""
    return expr(f"TIMESTAMP_NTZ'1970-01-01' + INTERVAL '1' MINUTE * ({minutes})")


def is_weekday(ts: str) -> Column:
    """Return whether ``ts`` falls on Monday to Friday."""
    return expr(f"weekday({ts}) < 5")


def month_code(ts: str) -> Column:
    """Format ``ts`` as ``yyyyMM``."""
    return expr(f"lpad(CAST(year({ts}) * 100 + month({ts}) AS STRING), 6, '0')")


def day_code(ts: str) -> Column:
    """Format ``ts`` as ``yyyyMMdd``."""
    return expr(
        f"lpad(CAST(year({ts}) * 10000 + month({ts}) * 100 + day({ts}) AS STRING), 8, '0')"
    )


def step_code(ts: str) -> Column:
    """Format ``ts`` as ``yyyyMMddHHmm``."""
    return concat(
        day_code(ts),
        expr(f"lpad(CAST(hour({ts}) * 100 + minute({ts}) AS STRING), 4, '0')"),
    )


def step_label(ts: str) -> Column:
    """Format a time step as a viewer label, such as ``01-05(月) 08:00``."""
    day_name = f"substr('{DAY_NAMES}', dayofweek({ts}), 1)"
    return expr(
        f"format_string('%02d-%02d(%s) %02d:%02d', month({ts}), day({ts}), {day_name}, hour({ts}), minute({ts}))"
    )


def month_label(year_month: str) -> Column:
    """Format a ``yyyyMM`` month as a viewer label, such as ``2026年1月``."""
    return expr(
        f"concat(left({year_month}, 4), '年', CAST(right({year_month}, 2) AS INT), '月')"
    )


def days_between(start_date: str, end_date: str) -> Column:
    """Return an array of all dates from ``start_date`` to ``end_date``, inclusive."""
    return expr(
        f"transform(sequence(0, datediff({end_date}, {start_date})), n -> date_add({start_date}, n))"
    )


def days_of_month(year_month: str) -> Column:
    """Return an array of all dates in a ``yyyyMM`` month."""
    month_start = f"make_date(CAST(left({year_month}, 4) AS INT), CAST(right({year_month}, 2) AS INT), 1)"
    return days_between(month_start, f"last_day({month_start})")


def normalise_month(month: str) -> str:
    """Validate a ``yyyy-MM`` or ``yyyyMM`` job argument and normalise it to ``yyyyMM``."""
    match = re.fullmatch(r"([0-9]{4})-?(0[1-9]|1[0-2])", month)
    if not match:
        raise InvalidRequest(f"month must look like 2026-01 or 202601, not {month!r}")
    return match[1] + match[2]
