"""Attach pickup and drop-off zones to trips.

Both joins are plain left outer equi-joins against the zone lookup: a trip
whose id matches no zone keeps NULL zone columns, and a zone id that appears
on two lookup rows repeats the trip once per row.  The lookup is a small,
non-growing dimension, so after a size check it is broadcast and the trips are
never shuffled for the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cablake.runtime import BROADCAST_MAX_ROWS, broadcast_if_small

ENRICH_COLUMNS = ["PUBorough", "PUZone", "DOBorough", "DOZone", "service_zone"]


def attach_zones(trips: DataFrame, zones: DataFrame, max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Every trip column unchanged, then PUBorough, PUZone, DOBorough, DOZone
    and the pickup zone's service_zone.  ``zones`` must already have its
    missing-value tokens turned into NULL (see ``sources.zones.clean_zones``).
    A lookup above ``max_broadcast_rows`` rows is joined by a shuffle."""
    z = broadcast_if_small(zones.select("locationid", "borough", "zone", "service_zone"), max_broadcast_rows)
    pu = z.select(
        F.col("locationid").alias("_pu_id"),
        F.col("borough").alias("PUBorough"),
        F.col("zone").alias("PUZone"),
        F.col("service_zone").alias("_pu_service_zone"),
    )
    do = z.select(
        F.col("locationid").alias("_do_id"),
        F.col("borough").alias("DOBorough"),
        F.col("zone").alias("DOZone"),
    )
    cols = trips.columns
    joined = (
        trips.join(pu, trips["pulocationid"] == pu["_pu_id"], "left")
        .join(do, F.col("dolocationid") == do["_do_id"], "left")
    )
    return joined.select(
        *[F.col(f"`{c}`") for c in cols],
        "PUBorough", "PUZone", "DOBorough", "DOZone",
        F.col("_pu_service_zone").alias("service_zone"),
    )


def attach_borough(trips: DataFrame, zones: DataFrame, side: str = "pickup") -> DataFrame:
    """Add the borough of one trip end (``PUBorough`` or ``DOBorough``) with the
    same plain left-join semantics as ``attach_zones``."""
    id_col, name = ("pulocationid", "PUBorough") if side == "pickup" else ("dolocationid", "DOBorough")
    z = broadcast_if_small(zones.select("locationid", "borough")).select(
        F.col("locationid").alias(f"_{name}_id"), F.col("borough").alias(name)
    )
    return trips.join(z, F.col(id_col) == F.col(f"_{name}_id"), "left").drop(f"_{name}_id")
