"""Data quality labels for counts and totals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Device flags in order of precedence, with the quality label assigned when the flag is exactly "1".
# The first four come from fixed counters, the last two from cameras.
FLAG_QUALITIES = (
    ("{direction}_missing", "missing"),
    ("{direction}_power", "power_outage"),
    ("{direction}_loop", "sensor_ng"),
    ("{direction}_ultrasonic", "sensor_ng"),
    ("{direction}_gap_flag", "partial_5m"),
    ("camera_preset", "camera_ng"),
)


def police_quality(volume: str = "volume") -> Column:
    """Return ``missing`` for a null count and ``ok`` otherwise; the police feed has no device flags."""
    return expr(f"if({volume} IS NULL, 'missing', 'ok')")


def highway_quality(direction: str, volume: str) -> Column:
    """Return the quality label for one count in a wide highway row. Flags for the other device type are null."""
    when_clauses = " ".join(
        f"WHEN {flag.format(direction=direction)} = '1' THEN '{quality}'"
        for flag, quality in FLAG_QUALITIES
    )
    return expr(
        f"CASE WHEN {volume} IS NULL THEN 'missing' {when_clauses} ELSE 'ok' END"
    )


def completeness(n_obs: str, expected: str | int) -> Column:
    """Return the quality label for a total: ``ok`` only if ``n_obs`` equals the ``expected`` observation count."""
    return expr(
        f"CASE {n_obs} WHEN 0 THEN 'missing' WHEN {expected} THEN 'ok' ELSE 'partial' END"
    )
