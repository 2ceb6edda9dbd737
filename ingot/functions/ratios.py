"""Ratios and percentages for the KPI views, in exact decimal arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _rounded_quotient(x: Column, y: Column, factor: int) -> Column:
    """x / y x ``factor``, rounded half up to two places, once; NULL when y is 0 or NULL.

    A decimal division rounds its own result, and rounding that again goes wrong just below a half.  So the quotient
    is found in whole hundredths: half a unit is added, and the remainder taken off makes the division exact.
    """
    dividend = F.abs(x.cast("decimal(24,2)")) * F.lit(200 * factor).cast("decimal(6,0)")
    divisor = F.nullif(F.abs(y.cast("decimal(24,2)")), F.lit(0)) * F.lit(2).cast("decimal(1,0)")
    raised = (dividend + divisor / F.lit(2).cast("decimal(1,0)")).cast("decimal(34,2)")
    hundredths = F.try_divide(raised - raised % divisor, divisor).cast("decimal(32,0)")
    sign = F.signum(x.cast("double")) * F.signum(y.cast("double"))
    return F.when(sign < 0, -hundredths).otherwise(hundredths) * F.lit("0.01").cast("decimal(2,2)")


def safe_ratio(x: Column, y: Column, dtype: str = "decimal(24,2)") -> Column:
    """x / y rounded half up to two places; NULL when y is 0 or NULL."""
    return _rounded_quotient(x, y, 1).cast(dtype)


def safe_pct(x: Column, y: Column, dtype: str = "decimal(12,2)") -> Column:
    """x / y x 100 rounded half up to two places; NULL when y is 0 or NULL."""
    return _rounded_quotient(x, y, 100).cast(dtype)
