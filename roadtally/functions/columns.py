"""Helpers for building column lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, expr


def named(**expressions: str) -> list[Column]:
    """Return SQL expressions as columns aliased to their keyword names, for ``select`` and ``agg``."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def evaluate_once(expression: Column) -> Column:
    """Force an expensive ``expression`` to be evaluated once per row.

    Spark inlines a column's expression into the filters and lambdas that reference it. It does not inline across
    a generator, so exploding a single-element array acts as an optimizer barrier.
    """
    return explode(array(expression))
