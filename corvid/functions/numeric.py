"""Exact ratios and half-up rounding to 5 decimals.

Several results are rounded to 5 decimals inside recurrences, where exact
ties (a 5 in the sixth place) are common: 0.85 * 0.2875 is 0.244375 exactly
but 0.24437499999999998 as a double. Values are therefore carried as
decimals with 18 fraction digits, formed from integer counts, and rounded
there. Decimal results stay within 12 integer digits so products with the
scale factor keep all 18 fraction digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal used for exact intermediate values: 12 integer, 18 fraction digits.
EXACT = "decimal(30,18)"
SCALE = 100_000  # five decimal places
# Tolerance below a tie that still counts as the tie. A quotient of counts
# that is not a tie lies at least 1/(2 * denominator) away from it, far more
# than this for any realistic denominator, while the decimal error of a sum
# of quotients stays far below it.
TIE_SLACK = "0.000000000001"


def exact(x: Column) -> Column:
    """Cast to the exact decimal type."""
    return x.cast(EXACT)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as an exact decimal; null when the divisor is 0."""
    return F.try_divide(numerator.cast("decimal(20,0)"), denominator.cast("decimal(20,0)")).cast(EXACT)


def round5_scaled(x: Column) -> Column:
    """floor(x * 1e5 + 0.5) for a decimal ``x``, as bigint (x in units of 1e-5)."""
    shifted = x.cast(EXACT) * F.lit(SCALE) + F.lit("0.5").cast("decimal(2,1)") + F.lit(TIE_SLACK).cast("decimal(13,12)")
    return F.floor(shifted).cast("bigint")


def round5(x: Column) -> Column:
    """floor(x * 1e5 + 0.5) / 1e5 of a decimal ``x``, returned as double."""
    return from_scaled(round5_scaled(x))


def from_scaled(units: Column) -> Column:
    """A bigint count of 1e-5 units as the nearest double."""
    return (units.cast("decimal(20,0)") / F.lit(SCALE)).cast("double")


def to_scaled_exact(units: Column) -> Column:
    """A bigint count of 1e-5 units as an exact decimal."""
    return (units.cast("decimal(20,0)") / F.lit(SCALE)).cast(EXACT)


def mean_half_up(total: str, count: str, places: int = 5) -> Column:
    """total / count rounded half up to ``places`` decimals, from integers.

    ``total`` and ``count`` are SQL expressions of non-negative integers.
    Integer division gives the exact result, so no intermediate rounding can
    move a tie. A zero count gives null.
    """
    scale = 10**places
    units = F.expr(
        f"CASE WHEN ({count}) <> 0 THEN (CAST(({total}) AS DECIMAL(38,0)) * {2 * scale} + ({count})) "
        f"DIV (CAST(({count}) AS DECIMAL(38,0)) * 2) END"
    )
    return (units.cast("decimal(38,0)") / F.lit(scale)).cast("double")
