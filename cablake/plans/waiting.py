"""How long cabs wait for their next riders, per zone and hour of arrival.

Within a zone cabs wait in line, so each pickup depends on all before it.  Time is
cut into blocks as long as a cab waits at most, and a block then only needs to know
how many cabs of the block before it are gone.  What a block does to that number is
always the same kind of function -- add, then keep within two limits -- which is
found for all blocks at once.  A short pass over the blocks of each zone gives every
block its start, and the pickups of all blocks are matched in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cablake.plans.rides import DROP, HOUR_MICROS, PICK, distinct_rides
from cablake.runtime import materialize

BLOCK = ["location_id", "block"]


def _limits(cabs: np.ndarray, pickups: np.ndarray, patience: int) -> tuple[list[int], list[int]]:
    """Per pickup: cabs that left in vain before it, and cabs that came by then."""
    return np.searchsorted(cabs, pickups - patience, "left").tolist(), np.searchsorted(cabs, pickups, "right").tolist()


def _line(row: dict, patience: int) -> tuple[np.ndarray, int, np.ndarray, list[int], list[int]]:
    """The cabs a block deals with, how many of them are from the block before, and its pickups."""
    before, pickups = np.sort(np.array(row["before"] or [], np.int64)), np.sort(np.array(row["pickups"] or [], np.int64))
    cabs = np.concatenate([before, np.sort(np.array(row["cabs"] or [], np.int64))])
    return cabs, len(before), pickups, *_limits(cabs, pickups, patience)


def _effect(row: dict, patience: int) -> dict:
    """What a block makes of the number of gone cabs: add ``more``, stay within ``least`` and ``most``."""
    _, before, _, left, come = _line(row, patience)
    least, most = 0, before
    for gone, there in zip(left, come):
        least, most = min(max(least, gone) + 1, there), min(max(most, gone) + 1, there)
    return {"more": len(left) - before, "least": max(least - before, 0), "most": max(most - before, 0)}


def _match(row: dict, patience: int) -> Iterator[dict]:
    """Cabs taken in a block, by their hour of arrival."""
    cabs, _, pickups, left, come = _line(row, patience)
    gone, taken, waited = row["gone"] or 0, [], []
    for pickup, expired, there in zip(pickups.tolist(), left, come):
        gone = max(gone, expired)
        if gone < there:
            taken.append(gone)
            waited.append(pickup)
            gone += 1
    arrived = cabs[taken] if taken else np.zeros(0, np.int64)
    waits, hours = np.array(waited, np.int64) - arrived, arrived // HOUR_MICROS % 24
    for hour in np.unique(hours).tolist():
        own = waits[hours == hour]
        yield {"location_id": row["location_id"], "arrival_hour": hour, "taken": len(own), "waited": int(own.sum()), "longest": int(own.max())}


def cab_waiting_times(trips: DataFrame, patience_seconds: int = 3600, max_seconds: int = 10_800) -> DataFrame:
    """Per zone and hour of arrival (0-23): cabs brought by a ride, how many of them
    a later pickup took, and the mean and longest wait of these in seconds.

    Each pickup takes the cab that waited longest; a cab leaves after
    ``patience_seconds``, and one that comes at the instant of a pickup can be taken.
    Rides without a positive length of at most ``max_seconds`` do not count.
    """
    patience = patience_seconds * 1_000_000
    length = max(patience, HOUR_MICROS)
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    start, end = (F.timestamp_diff("MICROSECOND", epoch, F.col(c)) for c in (PICK, DROP))
    rides = distinct_rides(trips).select("pulocationid", "dolocationid", start.alias("start"), end.alias("end")).where(
        (F.col("end") > F.col("start")) & (F.col("end") - F.col("start") <= max_seconds * 1_000_000))
    ends = rides.select(F.inline(F.array(
        F.struct(F.col("dolocationid").alias("location_id"), F.col("end").alias("at"), F.lit(True).alias("brings")),
        F.struct(F.col("pulocationid").alias("location_id"), F.col("start").alias("at"), F.lit(False).alias("brings")),
    ))).where("location_id IS NOT NULL")
    # A block holds one zone's events of an hour or so.
    blocks = materialize(ends.groupBy("location_id", F.floor(F.col("at") / F.lit(length)).alias("block")).agg(
        F.collect_list(F.when(F.col("brings"), F.col("at"))).alias("cabs"),
        F.collect_list(F.when(~F.col("brings"), F.col("at"))).alias("pickups")), "zone-blocks")
    before = blocks.select("location_id", (F.col("block") + 1).alias("block"), F.col("cabs").alias("before"))
    lines = blocks.join(before, BLOCK, "left")

    def effects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [{c: row[c] for c in BLOCK} | _effect(row, patience) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("location_id", pa.int32()), *((c, pa.int64()) for c in ("block", "more", "least", "most"))]))

    def starts(zone: pa.Table) -> pa.Table:
        gone, last, rows = 0, None, []
        for row in zone.sort_by("block").to_pylist():
            if row["block"] - 1 != last:
                gone = 0
            rows.append({"location_id": row["location_id"], "block": row["block"], "gone": gone})
            gone, last = min(max(gone + row["more"], row["least"]), row["most"]), row["block"]
        return pa.Table.from_pylist(rows, pa.schema([("location_id", pa.int32()), ("block", pa.int64()), ("gone", pa.int64())]))

    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = [("location_id", pa.int32()), ("arrival_hour", pa.int32()), *((c, pa.int64()) for c in ("taken", "waited", "longest"))]
        for batch in batches:
            yield pa.RecordBatch.from_pylist([found for row in batch.to_pylist() for found in _match(row, patience)], pa.schema(fields))

    begun = lines.mapInArrow(effects, "location_id int, block long, more long, least long, most long").groupBy("location_id").applyInArrow(
        starts, "location_id int, block long, gone long")
    taken = lines.join(begun, BLOCK).mapInArrow(matches, "location_id int, arrival_hour int, taken long, waited long, longest long")
    hour = (F.pmod(F.floor(F.col("at") / F.lit(HOUR_MICROS)), F.lit(24))).cast("int")
    arrivals = ends.where("brings").groupBy("location_id", hour.alias("arrival_hour")).agg(F.count(F.lit(1)).alias("arrivals"))
    waits = taken.groupBy("location_id", "arrival_hour").agg(
        F.sum("taken").alias("taken"), F.sum("waited").alias("waited"), F.max("longest").alias("longest"))
    return arrivals.join(waits, ["location_id", "arrival_hour"], "left").select(
        "location_id", "arrival_hour", "arrivals", F.coalesce("taken", F.lit(0)).alias("taken"),
        (F.col("waited") / F.col("taken") / 1_000_000).alias("mean_wait_seconds"), (F.col("longest") / 1_000_000).alias("longest_wait_seconds"))
