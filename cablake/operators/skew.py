"""Joins with keys that a large share of all rows may hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Parts in which the rows of one key are joined.
PARTS = 8


def spread_join(rows: DataFrame, groups: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Join ``rows`` to ``groups``, which holds each key of ``on`` once.

    The rows of a key are dealt over several parts by a hash of their other
    columns, and each group is repeated once per part; adaptive execution can
    split a part further, as both sides are shuffled for the join alone.
    """
    other = [c for c in rows.columns if c not in on]
    parts = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*other), F.lit(PARTS)).cast("int"))
    return dealt.join(groups.withColumn("_part", parts), [*on, "_part"], how).drop("_part")
