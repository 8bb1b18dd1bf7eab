"""Expressions over ratings and predictions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values that are ranked or bucketed are first cut to this many decimals, so that the order in
# which tasks add up floating-point numbers cannot change a result.
DECIMALS = 9


def clamp(value: str, low: float = 0.0, high: float = 5.0) -> Column:
    """Limits a prediction to the rating scale. Null stays null."""
    return F.expr(
        f"if({value} IS NULL, NULL, least(greatest({value}, {low}D), {high}D))"
    )


def pearson(x: str, y: str) -> Column:
    """Aggregate: the correlation of two columns, and 0 where either is constant."""
    correlation = f"covar_pop({x}, {y}) / sqrt(var_pop({x}) * var_pop({y}))"
    both_vary = f"min({x}) < max({x}) AND min({y}) < max({y})"
    return F.expr(f"if({both_vary}, least(greatest({correlation}, -1D), 1D), 0D)")


def dot_product(left: str, right: str, length: int) -> Column:
    """The dot product of two arrays of known length, unrolled so that it is compiled."""
    return F.expr(
        " + ".join(f"{left}[{index}] * {right}[{index}]" for index in range(length))
    )
