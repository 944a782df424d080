"""Numeric parsing for dirty string columns. Malformed values return null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# An ASCII decimal number with optional sign, fraction, exponent and surrounding spaces.
_DECIMAL_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_INTEGER_COUNT_PATTERN = r"^[0-9]{1,9}\z"


def parse_vehicle_count(column: str) -> Column:
    """Parse the string ``column`` as a 32-bit integer count, rounding half away from zero.

    Nearly all values are plain digits and take the fast path in the first branch. The rest are rounded exactly
    as decimals, after a magnitude check rules out exponents too extreme for a decimal cast.
    """
    return expr(f"""CASE
            WHEN {column} RLIKE r'{_INTEGER_COUNT_PATTERN}' THEN CAST({column} AS INT)
            WHEN {column} NOT RLIKE r'{_DECIMAL_PATTERN}' THEN NULL
            WHEN abs(try_cast({column} AS DOUBLE)) < 0.25D THEN 0
            WHEN abs(try_cast({column} AS DOUBLE)) < 3e9D THEN try_cast(try_cast({column} AS DECIMAL(10)) AS INT)
        END""")


def parse_finite_double(column: str) -> Column:
    """Parse the string ``column`` as a finite double."""
    value = f"try_cast({column} AS DOUBLE)"
    return expr(
        f"if({column} RLIKE r'{_DECIMAL_PATTERN}' AND abs({value}) < double('inf'), {value}, NULL)"
    )
