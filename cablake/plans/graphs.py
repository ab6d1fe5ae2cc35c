"""The zone trip-flow graph: zones are nodes, trips are weighted edges.

The graph has one node per location id and at most one edge per ordered pair,
so its size is bounded by the zone list however many trips there are; the
trips only enter through one hash aggregation that builds the edge weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cablake.functions import duration_seconds
from cablake.operators.graph import connected_components, label_propagation, pagerank, shortest_paths
from cablake.operators.medians import exact_medians
from cablake.plans.rides import DROP, PICK, distinct_rides
from cablake.runtime import materialize


def _routed(trips: DataFrame) -> DataFrame:
    return trips.where(F.col("pulocationid").isNotNull() & F.col("dolocationid").isNotNull())


def flow_edges(trips: DataFrame) -> DataFrame:
    """(src, dst, weight) = trips from pickup zone src to drop-off zone dst."""
    return _routed(trips).groupBy(F.col("pulocationid").alias("src"), F.col("dolocationid").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("weight")
    )


def zone_flow_rank(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """Stationary rank of every zone under a random walk along trips."""
    ids = trips.select(F.col("pulocationid").alias("id")).unionByName(trips.select(F.col("dolocationid").alias("id")))
    nodes = ids.where(F.col("id").isNotNull()).distinct()
    ranks = pagerank(nodes, flow_edges(trips), damping)
    return ranks.select(F.col("id").cast("int").alias("location_id"), "rank")


def undirected_trips(trips: DataFrame) -> DataFrame:
    """(a, b, weight) per unordered zone pair (a <= b): trips either way."""
    r = _routed(trips)
    a, b = F.least("pulocationid", "dolocationid"), F.greatest("pulocationid", "dolocationid")
    return r.groupBy(a.alias("a"), b.alias("b")).agg(F.count(F.lit(1)).alias("weight"))


def zone_components(trips: DataFrame, min_trips: int = 5) -> DataFrame:
    """Zones grouped into connected areas, two zones being linked when at least
    ``min_trips`` trips run between them (either way)."""
    links = undirected_trips(trips).where((F.col("a") != F.col("b")) & (F.col("weight") >= min_trips))
    comp = connected_components(links.select("a", "b"))
    size = F.count(F.lit(1)).over(Window.partitionBy("component_id"))
    return comp.select(
        F.col("id").cast("int").alias("location_id"),
        F.col("component_id").cast("int").alias("component_id"),
        size.cast("long").alias("component_size"),
    )


def zone_communities(trips: DataFrame, min_trips: int = 1) -> DataFrame:
    """Groups of zones that trade more trips among themselves than with the
    rest of the city.

    Two zones are tied by the trips between them *beyond* what their overall
    traffic predicts (deg(a) x deg(b) / 2m, the modularity null model); label
    propagation over these excess ties finds the groups.  Per zone: its
    community (named by its smallest zone id), the community's size, and the
    share of the community's trip ends that stay inside it."""
    pairs = undirected_trips(trips).where(F.col("weight") >= min_trips).select(
        "a", "b", F.col("weight").cast("double").alias("weight")
    )
    ends = pairs.select(F.col("a").alias("id"), "weight").unionByName(pairs.select(F.col("b").alias("id"), "weight"))
    degree = ends.groupBy("id").agg(F.sum("weight").alias("deg"))
    two_m = pairs.agg(F.sum("weight")).first()[0] * 2.0 if pairs.take(1) else 1.0
    da = degree.select(F.col("id").alias("a"), F.col("deg").alias("da"))
    db = degree.select(F.col("id").alias("b"), F.col("deg").alias("db"))
    excess = (
        pairs.join(da, "a").join(db, "b")
        .select("a", "b", "weight", (F.col("weight") - F.col("da") * F.col("db") / F.lit(two_m)).alias("gain"))
    )
    ties = excess.where((F.col("gain") > 0) | (F.col("a") == F.col("b"))).select(
        "a", "b", F.greatest(F.col("gain"), F.lit(0.0)).alias("weight")
    )
    labels = label_propagation(ties)
    everyone = degree.select("id").join(labels, "id", "left").select("id", F.coalesce("label", "id").alias("label"))
    named = everyone.withColumn("community_id", F.min("id").over(Window.partitionBy("label")))
    la = named.select(F.col("id").alias("a"), F.col("community_id").alias("ca"))
    lb = named.select(F.col("id").alias("b"), F.col("community_id").alias("cb"))
    tagged = pairs.join(la, "a").join(lb, "b").withColumn("inside", F.col("ca") == F.col("cb"))
    sides = tagged.select(F.col("ca").alias("community_id"), "weight", "inside").unionByName(
        tagged.select(F.col("cb").alias("community_id"), "weight", "inside")
    )
    share = sides.groupBy("community_id").agg(
        (F.sum(F.when(F.col("inside"), F.col("weight")).otherwise(0.0)) / F.sum("weight")).alias("internal_share")
    )
    size = F.count(F.lit(1)).over(Window.partitionBy("community_id"))
    return named.join(share, "community_id", "left").select(
        F.col("id").cast("int").alias("location_id"),
        F.col("community_id").cast("int").alias("community_id"),
        size.cast("long").alias("community_size"),
        "internal_share",
    )


def zone_travel_times(trips: DataFrame, min_rides: int = 3, max_seconds: int = 10_800) -> DataFrame:
    """Seconds from every zone to every other that known routes connect.

    A route is known from ``min_rides`` rides on; it takes the exact median of their
    times (``direct_seconds``).  ``travel_seconds`` is the shortest way over any
    number of known routes.  Rides within a zone, and those without a positive
    length of at most ``max_seconds``, do not count."""
    rides = distinct_rides(trips.where("pulocationid <> dolocationid")).select(
        F.col("pulocationid").alias("src"), F.col("dolocationid").alias("dst"), duration_seconds(PICK, DROP).alias("seconds"))
    medians = exact_medians(rides.where((F.col("seconds") > 0) & (F.col("seconds") <= max_seconds)), ["src", "dst"], "seconds")
    routes = materialize(medians.where(F.col("n") >= min_rides).select("src", "dst", F.col("median").alias("length")), "route-times")
    paths = shortest_paths(routes)
    return paths.join(routes.withColumnRenamed("length", "direct_seconds"), ["src", "dst"], "left").select(
        F.col("src").alias("from_id"), F.col("dst").alias("to_id"), F.col("length").alias("travel_seconds"), "direct_seconds")
