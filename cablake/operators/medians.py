"""Exact medians of groups of any size.

A built-in median keeps every different value of a group in one task.  Here
the different values are counted, sorted by range over many tasks and stored
with their range; the middle of each group is then found from running counts,
first over its ranges and then within one range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cablake.runtime import materialize


def exact_medians(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """One row per group of ``keys`` with a non-NULL ``value``: the keys, ``n``
    (values, repeats counted) and ``median`` (mean of the two middle values for
    an even count).  Without keys, the whole frame is one group."""
    counted = rows.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_value")).agg(
        F.count(F.lit(1)).alias("_count"))
    ranged = materialize(
        counted.repartitionByRange(*keys, "_value").withColumn("_range", F.spark_partition_id()), "ranged-values")

    group = Window.partitionBy(*keys)
    earlier = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy(*keys, "_range").agg(F.sum("_count").alias("_in_range")).select(
        *keys, "_range", "_in_range", F.sum("_in_range").over(group).alias("n"),
        F.coalesce(F.sum("_in_range").over(earlier), F.lit(0)).alias("_before"))
    # Places of the two middle values, from 1; equal for an odd count.
    low, high = F.expr("(n + 1) div 2"), F.expr("n div 2 + 1")
    middle = ranges.where((F.col("_before") < high) & (F.col("_before") + F.col("_in_range") >= low))

    same = F.col("v._range") == F.col("m._range")
    for key in keys:
        same = same & F.col(f"v.{key}").eqNullSafe(F.col(f"m.{key}"))
    values = ranged.alias("v").join(middle.alias("m"), same).select(
        *[f"v.{key}" for key in keys], "v._range", "_value", "_count", "n", "_before")
    last = F.col("_before") + F.sum("_count").over(Window.partitionBy(*keys, "_range").orderBy("_value"))
    return (
        values.withColumn("_last", last)
        .where((F.col("_last") - F.col("_count") < high) & (F.col("_last") >= low))
        .groupBy(*keys, "n")
        .agg(((F.min("_value") + F.max("_value")) / 2).alias("median"))
    )
