"""Exact percentages of whole counts.

``n * 100 / d`` rounded half away from zero to 2 places is computed in integer
arithmetic, so there is no double rounding whatever the size of ``d``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_ratio_pct(n: str | Column, d: str | Column) -> Column:
    """Percentage n x 100 / d of whole numbers of any sign, rounded half away
    from zero to 2 places, typed decimal(38,2); NULL when d is 0 or NULL."""
    n, d = _col(n).cast("long"), _col(d).cast("long")
    an, ad = F.abs(n), F.abs(d)
    # round(|n| * 10000 / |d|) half up == floor((2 * |n| * 10000 + |d|) / (2 * |d|))
    hundredths = F.call_function("div", an * F.lit(20000) + ad, F.nullif(ad, F.lit(0)) * F.lit(2))
    signed = hundredths * F.signum(n).cast("long") * F.signum(d).cast("long")
    return F.when(d != 0, (signed.cast("decimal(38,0)") / F.lit(100)).cast("decimal(38,2)"))


def exact_pct(n: str | Column, d: str | Column) -> Column:
    """Share of a count in a total, as a percentage rounded half up to 2 places."""
    return exact_ratio_pct(n, d)
