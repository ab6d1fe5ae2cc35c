"""Money arithmetic.

Amounts are stored as doubles.  Sums are taken exactly: each value is first
fixed to 6 decimal places, the decimals are summed (the result does not depend
on partition or row order, unlike a double sum), and the total is rounded half
away from zero to cents once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 22 integer digits and 6 fraction digits: wide enough for any metered amount,
# and a sum of them fits decimal(38, 6).
MONEY_TYPE = "decimal(28,6)"
CENTS_TYPE = "decimal(38,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_money(c: str | Column) -> Column:
    """A double amount fixed to 6 decimal places (decimal of the shortest
    decimal text of the double, so 1.005 stays 1.005)."""
    return _col(c).cast(MONEY_TYPE)


def round_cents(c: Column) -> Column:
    """Round a decimal half away from zero to 2 places, typed decimal(38,2)."""
    return F.round(c, 2).cast(CENTS_TYPE)


def money_sum(c: str | Column) -> Column:
    """Aggregate: exact sum of an amount, rounded to cents; NULLs skipped,
    NULL when the group has no value."""
    return round_cents(F.sum(exact_money(c)))


def trip_cost(total: str | Column = "total_amount", tip: str | Column = "tip_amount") -> Column:
    """What the ride cost without the tip: the double difference total - tip,
    fixed to 9 decimals, then rounded half away from zero to cents."""
    return round_cents((_col(total) - _col(tip)).cast("decimal(38,9)"))
