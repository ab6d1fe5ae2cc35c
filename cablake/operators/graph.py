"""Iterative graph algorithms on DataFrames of nodes and weighted edges.

Each iteration is a join of the current node values with the edge list and a
hash aggregation by target node; nothing is collected.  Lineage is cut with a
reliable ``checkpoint()`` (in the session's checkpoint folder) every few
iterations, and convergence is tested on a single scalar per checkpoint.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cablake.operators import components
from cablake.runtime import checkpoint_dir

CHECK_EVERY = 3


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             max_iter: int | None = None) -> DataFrame:
    """Stationary ranks of a random walk with restart.

    ``nodes(id)`` and ``edges(src, dst, weight)``: from ``u`` the walk moves
    to ``v`` with probability weight(u, v) / out-weight(u); a node without
    out-edges moves to every node uniformly; with probability 1 - damping it
    restarts at a uniformly chosen node.  Ranks sum to 1.

    Every node gets a zero-weight edge to itself so that it appears in each
    iteration's aggregate, and each dangling node an edge to NULL that
    collects the mass to spread uniformly.

    It ends when ranks change by less than ``tol`` in total; reaching
    ``max_iter`` rounds before that raises an error.
    """
    n = nodes.count()
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    trans = edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("p"))
    dangling = nodes.join(out_w, nodes["id"] == out_w["src"], "left_anti").select(
        F.col("id").alias("src"), F.lit(None).cast(nodes.schema["id"].dataType).alias("dst"), F.lit(1.0).alias("p")
    )
    selfs = nodes.select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(0.0).alias("p"))
    steps = _cut(trans.unionByName(dangling).unionByName(selfs))
    ranks = _cut(nodes.select("id", F.lit(1.0 / n).alias("rank")))
    base, keep = (1.0 - damping) / n, damping
    previous = ranks
    for i in count(1):
        contrib = ranks.join(steps, ranks["id"] == steps["src"]).groupBy("dst").agg(
            F.sum(F.col("rank") * F.col("p")).alias("c")
        )
        spread = F.coalesce(F.sum(F.when(F.col("dst").isNull(), F.col("c"))).over(Window.partitionBy()), F.lit(0.0))
        ranks = contrib.select(
            F.col("dst").alias("id"), (F.lit(base) + F.lit(keep) * (F.col("c") + spread / n)).alias("rank")
        ).where(F.col("id").isNotNull())
        if i % CHECK_EVERY == 0:
            ranks = _cut(ranks)
            delta = ranks.join(previous.withColumnRenamed("rank", "_old"), "id").agg(
                F.sum(F.abs(F.col("rank") - F.col("_old")))
            ).first()[0]
            previous = ranks
            if delta is None or delta < tol:
                return ranks
            if max_iter is not None and i >= max_iter:
                raise RuntimeError(f"ranks still change by {delta} after {i} rounds")


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node of an undirected graph given by ``edges(a, b)``:
    ``component_id`` = the smallest node id in the component."""
    return components.connected_components(edges).select(
        F.col("node").alias("id"), F.col("component").alias("component_id"))


def label_propagation(edges: DataFrame, max_iter: int | None = None) -> DataFrame:
    """Communities of a weighted undirected graph ``edges(a, b, weight)`` (one
    row per unordered pair) by label propagation.

    A node moves to the label with the largest total edge weight among its
    neighbours when that exceeds what it has at its own label (its self-loop
    included); of several such labels it takes the smallest.  In each round a
    changing half of the nodes may move, so that neighbours do not swap labels
    for ever.  It ends when no node gains by moving; reaching ``max_iter``
    rounds before that raises an error."""
    pairs = edges.where(F.col("a") != F.col("b"))
    both = _cut(
        pairs.select("a", "b", "weight").unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "weight"))
    )
    loops = edges.where(F.col("a") == F.col("b")).select(F.col("a").alias("id"), F.col("weight").alias("_self"))
    ids = both.select(F.col("a").alias("id")).distinct()
    own = ids.join(loops, "id", "left").select("id", F.coalesce("_self", F.lit(0)).cast("double").alias("_self"))
    own = _cut(own)
    labels = _cut(ids.withColumn("label", F.col("id")))
    for turn in count():
        if turn == max_iter:
            raise RuntimeError(f"labels still move after {max_iter} rounds")
        votes = both.join(labels, both["b"] == labels["id"]).select(
            F.col("a").alias("id"), "label", "weight", F.lit(0).alias("own"))
        mine = own.join(labels, "id").select("id", "label", F.col("_self").alias("weight"), F.lit(1).alias("own"))
        tally = votes.unionByName(mine).groupBy("id", "label").agg(
            F.sum("weight").alias("w"), F.max("own").alias("own"))
        best = tally.groupBy("id").agg(
            F.max(F.struct("w", "own", (-F.col("label")).alias("low"))).alias("best"),
            F.max(F.when(F.col("own") == 1, F.col("label"))).alias("label"))
        gains = F.col("best.own") == 0
        may_move = F.pmod(F.xxhash64("id", F.lit(turn)), F.lit(2)) == 0
        moved = _cut(best.select(
            "id", F.when(gains & may_move, -F.col("best.low")).otherwise(F.col("label")).alias("label"), gains.alias("gains")))
        labels = moved.select("id", "label")
        if moved.where("gains").isEmpty():
            return labels


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Length of the shortest path between every two different nodes that
    ``edges(src, dst, length)`` connect, as ``src``, ``dst`` and ``length``.

    Each round joins the paths found so far end to end, which doubles the number of
    edges a path may have, and keeps the shortest.  It ends when no path becomes
    shorter.  Lengths must be positive."""
    def shortest(paths: DataFrame) -> DataFrame:
        return paths.where("src <> dst").groupBy("src", "dst").agg(F.min("length").alias("length"))

    paths = _cut(shortest(edges.select("src", "dst", "length")))
    while True:
        onward = paths.select(F.col("src").alias("dst"), F.col("dst").alias("_end"), F.col("length").alias("_further"))
        joined = paths.join(onward, "dst").select("src", F.col("_end").alias("dst"), (F.col("length") + F.col("_further")).alias("length"))
        longer = _cut(shortest(paths.unionByName(joined)))
        known = paths.withColumnRenamed("length", "_known")
        if longer.join(known, ["src", "dst"], "left").where("_known IS NULL OR length < _known").isEmpty():
            return paths
        paths = longer
