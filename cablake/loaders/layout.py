"""A table layout in which a filter on any one of several keys reads few files.

Sorting serves a filter on the first key only.  Here the rows are halved again and
again, each time by the next of the keys, until there is one part per file: every
file then holds a narrow range of every key, and Parquet's minimum and maximum
statistics skip most files whichever key is asked for.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cablake.plans.core import enrich_trips

# Whole-number keys of a trip, by name.
FILTER_KEYS = {
    "pickup_date": "unix_date(to_date(tpep_pickup_datetime))",
    "dropoff_date": "unix_date(to_date(tpep_dropoff_datetime))",
    "pulocationid": "pulocationid",
    "dolocationid": "dolocationid",
}
MOST_FILES = 256
# Rows looked at per file to find where to halve.
SAMPLE_PER_FILE = 200
# Stands for NULL, which every halving puts on the lower side.
LOWEST = -2**31


@dataclass(frozen=True)
class Halving:
    """A complete binary tree of ``depth`` levels: node ``n`` sends rows whose
    key number ``keys[n]`` exceeds ``bounds[n]`` to node ``2n + 1``, others to ``2n``."""

    depth: int
    keys: list[int]
    bounds: list[int]

    def part(self, values: list[Column]) -> Column:
        """The part, from 0, of a row with the given keys."""
        keys, bounds, levels = F.lit(self.keys), F.lit(self.bounds), F.lit(list(range(self.depth)))

        def place(row: Column) -> Column:
            return F.aggregate(levels, F.lit(1), lambda node, _: node * 2 + F.when(
                F.get(row, F.get(keys, node)) > F.get(bounds, node), 1).otherwise(0))

        # transform over an array of one row of keys binds them, so that they are computed once.
        row = F.array(*(F.coalesce(v.cast("int"), F.lit(LOWEST)) for v in values))
        return F.transform(F.array(row), place)[0] - 2**self.depth if self.depth else F.lit(0)


def halve(sample: np.ndarray, depth: int) -> Halving:
    """Find a ``Halving`` of rows like those of ``sample`` (a column per key).
    Equal values of a key stay on one side; a key with one value left is passed
    over, and a part in which no key can be halved stays whole."""
    keys, bounds = [0] * 2**depth, [2**31 - 1] * 2**depth
    parts = {1: sample}
    for node in range(1, 2**depth):
        rows = parts.pop(node, sample[:0])
        level = node.bit_length() - 1
        for key in np.roll(np.arange(sample.shape[1]), -level):
            values, counts = np.unique(rows[:, key], return_counts=True)
            if len(values) > 1:
                nearest = int(np.argmin(np.abs(np.cumsum(counts)[:-1] * 2 - len(rows))))
                keys[node], bounds[node] = int(key), int(values[nearest])
                upper = rows[:, key] > values[nearest]
                parts[2 * node], parts[2 * node + 1] = rows[~upper], rows[upper]
                break
        else:
            parts[2 * node] = rows
    return Halving(depth, keys, bounds)


def store_for_any_filter(spark: SparkSession, trips: DataFrame, zones: DataFrame, path: str, table_name: str,
                         most_files: int = MOST_FILES, filters: Sequence[str] = tuple(FILTER_KEYS)) -> DataFrame:
    """Store the enriched trips as a named table laid out for all keys of
    ``filters`` at once, and return it with ``stored_file``, the file of each row.

    Writes one file per part, a power of two of at most ``most_files``; raise it
    with the table, so that a file stays within what one task writes.  Where to
    halve is found from a sample of ``SAMPLE_PER_FILE`` rows a file; every row is
    then placed by its own keys.  A rerun replaces the table.
    """
    depth = max(most_files, 1).bit_length() - 1
    values = [F.expr(FILTER_KEYS[name]) for name in filters]
    wanted, rows = SAMPLE_PER_FILE * 2**depth, trips.count()
    looked_at = trips if rows <= wanted else trips.sample(wanted / rows, seed=1)
    sample = looked_at.select(*(F.coalesce(v.cast("int"), F.lit(LOWEST)).alias(name) for name, v in zip(filters, values))).toArrow()
    halving = halve(np.stack([column.to_numpy() for column in sample.columns], axis=1), depth)
    placed = enrich_trips(trips, zones, view_name=None).repartitionById(2**depth, halving.part(values))
    ordered = placed.sortWithinPartitions("tpep_pickup_datetime", "pulocationid")
    ordered.write.mode("overwrite").option("path", path).saveAsTable(table_name)
    return spark.table(table_name).select("*", F.col("_metadata.file_name").alias("stored_file"))
