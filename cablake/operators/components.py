"""Connected components of graphs of any size.

Edges contract towards the smallest node of their neighbourhood in
alternating steps until every node points at the smallest node of its
component; the number of steps grows with the logarithm of a component's
size.  A node with very many neighbours costs no task more than its share:
minima are pre-aggregated, and joined back in several parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cablake.operators.skew import spread_join
from cablake.runtime import materialize


def _relink(edges: DataFrame) -> DataFrame:
    """``edges(a, b)`` with ``m``, the smallest of ``a`` and all its ``b``."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return spread_join(edges, least, ["a"])


def _drop_loops(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected ``edges(a, b)``:
    ``component`` is the smallest node reachable.  Nodes whose edges all lead
    to themselves are left out."""
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    current = materialize(_drop_loops(edges.select(high, low)), "links")
    seen = None
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        far = _drop_loops(_relink(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        near = _relink(far)
        near = near.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(near.select("a", F.col("m").alias("b")))
        current = materialize(_drop_loops(near), "links")
        # The same links as after the step before: nothing moved.
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            roots = current.select(F.col("b").alias("node")).distinct()
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                roots.withColumn("component", F.col("node")))
        seen = state
