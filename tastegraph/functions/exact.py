"""Exact threshold tests on counts.

Model thresholds such as ``co_count > 0.1 * rows`` or ``support >= 0.00001``
are decided on integers: the decimal parameter is turned into a fraction
``num / den`` and the test becomes ``count * den > num * base``.  Floating
point would misjudge pairs that sit exactly on the boundary
(``100 * 0.29 < 29`` in doubles).
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_fraction(value: float | str | Fraction) -> Fraction:
    """The decimal written for ``value`` as an exact fraction (0.1 -> 1/10)."""
    if isinstance(value, Fraction):
        return value
    return Fraction(str(value))


def _scaled(col: Column | str, factor: int) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("decimal(38,0)") * F.lit(factor).cast("decimal(38,0)")


def _may_reach(count: Column | str, share: Fraction, base: Column | str) -> Column:
    """False only where ``count`` is below ``share * base`` by more than rounding; spares most rows the slow decimals."""
    c, b = (F.col(x) if isinstance(x, str) else x for x in (count, base))
    bound = b.cast("double") * F.lit(float(share))
    return c.cast("double") >= bound - F.abs(bound) * F.lit(1e-9)


def greater_than_share(count: Column | str, share: float | str | Fraction, base: Column | str) -> Column:
    """``count > share * base``, compared exactly."""
    f = as_fraction(share)
    return _may_reach(count, f, base) & (_scaled(count, f.denominator) > _scaled(base, f.numerator))


def at_least_share(count: Column | str, share: float | str | Fraction, base: Column | str) -> Column:
    """``count >= share * base``, compared exactly."""
    f = as_fraction(share)
    return _may_reach(count, f, base) & (_scaled(count, f.denominator) >= _scaled(base, f.numerator))


def exact_ratio(part: Column | str, whole: Column) -> Column:
    """``part / whole`` to 26 decimals, for ordering by ratios that are equal only if they are so exactly.

    Two different ratios with wholes below 10**13 never share a value; NULL
    where ``whole`` is 0.
    """
    c = F.col(part) if isinstance(part, str) else part
    return c.cast("decimal(12,0)") / F.nullif(whole.cast("decimal(25,0)"), F.lit(0).cast("decimal(25,0)"))
