"""Close-to-close change arithmetic and currency conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Changes are stored to six decimal places.
CHANGE_SCALE = 1e6


def round6(x: Column) -> Column:
    """Round to 6 decimals, ties to even: scale by 10^6, round half-even, unscale.

    ``rint`` rounds half to even on the scaled double, which is what a
    scale-round-unscale in double precision gives; Spark's ``round`` (half up)
    and ``bround`` (decimal based) disagree with it on near-ties. Adding 0.0
    turns -0.0 into 0.0.
    """
    return F.rint(x * F.lit(CHANGE_SCALE)) / F.lit(CHANGE_SCALE) + F.lit(0.0)


def change_pair(close: Column, prev_close: Column) -> tuple[Column, Column]:
    """(change, percentage change) of ``close`` against ``prev_close``, each rounded to 6 places.

    Both are NULL when either close is NULL or the previous close is 0. The
    percentage uses the unrounded difference and the signed previous close,
    so -10 to -5 is +5 and -50%.
    """
    defined = close.isNotNull() & prev_close.isNotNull() & (prev_close != F.lit(0.0))
    diff = close - prev_close
    change = F.when(defined, round6(diff))
    pct = F.when(defined, round6(diff / prev_close * F.lit(100.0)))
    return change, pct


def finite_or_null(x: Column) -> Column:
    """The value when it is a finite double; NaN and both infinities become NULL."""
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)
