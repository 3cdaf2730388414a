"""Aggregates of money that do not depend on row order.

Amounts are summed as decimals so the result is the same whatever the
partitioning; a NaN amount makes the result NaN, NULLs are skipped, and a
group without amounts gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale kept while summing: money has two decimals, four more guard against
# inputs with finer fractions.
SUM_DECIMAL = "decimal(38,6)"
_NAN = float("nan")


def _finite(c: Column) -> Column:
    return F.when(~F.isnan(c) & (F.abs(c) < float("inf")), c)


def _has_nan(c: Column) -> Column:
    return F.max(F.isnan(c)).eqNullSafe(F.lit(True))


def decimal_sum(c: Column | str) -> Column:
    """Sum of the finite amounts as a decimal, for totals that are added up further."""
    return F.sum(_finite(F.col(c) if isinstance(c, str) else c).cast(SUM_DECIMAL))


def amount_sum(c: Column | str, scale: int | None = None) -> Column:
    """Sum of non-NULL amounts; NaN if any is NaN; NULL if there are none.

    With ``scale`` the exact sum is rounded half away from zero first.
    """
    c = F.col(c) if isinstance(c, str) else c
    total = decimal_sum(c)
    exact = (total if scale is None else F.round(total, scale)).cast("double")
    return F.when(_has_nan(c), F.lit(_NAN)).otherwise(exact)


def amount_mean(c: Column | str, scale: int = 2) -> Column:
    """Mean of non-NULL amounts rounded half away from zero to ``scale`` places."""
    c = F.col(c) if isinstance(c, str) else c
    exact = F.round(F.avg(_finite(c).cast(SUM_DECIMAL)), scale).cast("double")
    return F.when(_has_nan(c), F.lit(_NAN)).otherwise(exact)


def rounded_mean(c: Column | str, scale: int) -> Column:
    """Mean of a numeric column rounded half away from zero, order-independent."""
    c = F.col(c) if isinstance(c, str) else c
    return amount_mean(c.cast("double"), scale)
