"""Exact percentages and ratios, rounded half away from zero.

Rates are computed on decimals, never doubles, so that a ratio that lands
exactly on a half cent (``23 / 40 = 57.5 %``) rounds the same way on every
engine and every run.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crmfunnel.schemas import PCT


def pct(num: Column, den: Column, *, when_zero: Column | int | None = 0) -> Column:
    """``100 * num / den`` rounded half away from zero to 2 places, as decimal(10,2).

    Both arguments are non-negative counts.  The rounding is done in integer
    arithmetic, ``floor((20000 * num + den) / (2 * den))`` hundredths, which is
    exact whatever the magnitudes.  ``when_zero`` is returned when ``den`` is 0.
    """
    x = num.cast("decimal(38,0)") * F.lit(20000) + den.cast("decimal(38,0)")
    y = den.cast("decimal(38,0)") * F.lit(2)
    hundredths = ((x - F.pmod(x, y)) / y).cast("decimal(38,0)")
    value = (hundredths / F.lit(100)).cast(PCT)
    zero = when_zero if isinstance(when_zero, Column) else F.lit(when_zero).cast(PCT)
    return F.when(den == 0, zero).otherwise(value)


def half_up_ratio(num: Column, den: Column, *, scale: int = 2, precision: int = 20) -> Column:
    """Signed ``num / den`` rounded half away from zero to ``scale`` places.

    Computed in decimal arithmetic with at least 15 exact fractional digits;
    NULL when ``den`` is 0 or NULL.
    """
    exact = num.cast("decimal(20,0)") / den.cast("decimal(20,0)")
    return F.when(den != 0, F.round(exact, scale).cast(f"decimal({precision},{scale})"))
