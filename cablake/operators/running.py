"""Running sums over a whole table in order, without one task seeing all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_sums(rows: DataFrame, at: str, sums: list[str], block: int) -> DataFrame:
    """``rows`` with each column of ``sums`` replaced by its sum up to and with the
    row, in order of the whole number ``at``, which no two rows share.

    Rows are summed within blocks of ``block`` values of ``at``, and each block
    starts from the total of those before it, so a task holds at most ``block``
    rows, and only the blocks' totals are put in order in one place.
    """
    others = [c for c in rows.columns if c not in sums]
    blocked = rows.withColumn("_block", F.floor(F.col(at) / F.lit(block)))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    totals = blocked.groupBy("_block").agg(*(F.sum(c).alias(c) for c in sums)).select(
        "_block", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_before_{c}") for c in sums))
    within = Window.partitionBy("_block").orderBy(at)
    return blocked.join(totals, "_block").select(*others, *((F.sum(c).over(within) + F.col(f"_before_{c}")).alias(c) for c in sums))
