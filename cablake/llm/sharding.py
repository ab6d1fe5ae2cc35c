"""A uniform shuffle of all rows into shards of equal size.

Sending each row to a random shard would leave shards of uneven size.  Here the
number of rows that each block of input sends to each cell of the output is
drawn first, from the distribution that a perfect shuffle would give it (the
hypergeometric).  Each block then deals out its rows in random order by these
numbers, the rows are exchanged, and each cell is put in random order.  Every
order of all rows is equally likely, and every shard has its exact size.

Blocks hold a bounded number of rows, cells also a bounded number of bytes on
average, and rows pass through a cell's task without being held.  A task draws the numbers of
its own block by halving the list of blocks, with a random stream per half, so
that all tasks agree without any of them holding the whole matrix.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cablake.runtime import materialize

BLOCK_ROWS = 1 << 20
CELL_ROWS = 1 << 20
CELL_BYTES = 128 << 20


def hypergeometric(good: int, bad: int, drawn: int, rng: np.random.Generator) -> int:
    """How many of ``drawn`` rows are among the ``good``.  Inverts the
    distribution function within 12 standard deviations of its peak, which is
    the whole of it for small numbers and for large ones all that ever occurs."""
    total = good + bad
    low, high = max(0, drawn - bad), min(drawn, good)
    if low == high:
        return low
    peak = min(max((drawn + 1) * (good + 1) // (total + 2), low), high)
    spread = int(12 * sqrt(drawn * (good / total) * (bad / total) * ((total - drawn) / max(total - 1, 1)))) + 12
    x = np.arange(max(low, peak - spread), min(high, peak + spread) + 1, dtype=float)
    ratio = (good - x[:-1]) * (drawn - x[:-1]) / ((x[:-1] + 1) * (bad - drawn + x[:-1] + 1))
    logs = np.concatenate([[0], np.cumsum(np.log(ratio))])
    weights = np.cumsum(np.exp(logs - logs.max()))
    return int(x[np.searchsorted(weights, rng.random() * weights[-1], "right")])


def draw_counts(block: int, rows: int, block_rows: int, cells: np.ndarray, seed: int) -> np.ndarray:
    """Rows that one block sends to each cell: a row of the communication
    matrix, whose columns add up to ``cells``."""
    low, high, left = 0, -(-rows // block_rows), [int(c) for c in cells]
    while high - low > 1:
        middle = (low + high) // 2
        drawn, rest = (middle - low) * block_rows, sum(left)
        rng, first = np.random.default_rng([seed, low, high]), []
        for cell in left:
            rest -= cell
            first.append(hypergeometric(cell, rest, drawn, rng))
            drawn -= first[-1]
        if block < middle:
            high, left = middle, first
        else:
            low, left = middle, [a - b for a, b in zip(left, first)]
    return np.array(left, np.int64)


def _sizes(total: int, parts: int) -> np.ndarray:
    return np.array([total // parts + (i < total % parts) for i in range(parts)], np.int64)


def _row_bytes(schema: T.StructType) -> Column:
    """About how many bytes a row holds."""
    total = F.lit(0).cast("long")
    for field in schema:
        value = F.col("`" + field.name.replace("`", "``") + "`")
        if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            value = value.cast("string")
        elif not isinstance(field.dataType, (T.StringType, T.BinaryType)):
            total = total + 8
            continue
        total = total + F.coalesce(F.octet_length(value), F.lit(0))
    return total


def shuffle_to_shards(rows: DataFrame, shards: int, seed: int = 0, block_rows: int = BLOCK_ROWS,
                      cell_rows: int = CELL_ROWS, cell_bytes: int = CELL_BYTES) -> DataFrame:
    """``rows`` with ``shard`` (int, from 0) and ``slot`` (long, the place in
    the shard, gapless from 0).  Sizes of shards differ by one row at most.

    Works on any table: NULLs, equal rows and empty texts are rows like any
    other, and an empty table stays empty.  Columns named ``shard`` or
    ``slot`` are replaced.  The same seed gives the same result for the same
    stored table read in the same way.
    """
    rows = rows.drop("shard", "slot")
    names = rows.columns
    stored = materialize(rows.withColumn("_row", F.monotonically_increasing_id()), "numbered-rows")
    # monotonically_increasing_id holds the partition above 33 bits for the place within it.
    counts = stored.groupBy(F.shiftright("_row", 33).alias("part")).agg(
        F.count("*").alias("rows"), F.sum(_row_bytes(stored.schema)).alias("bytes")).orderBy("part").collect()
    parts, sizes = np.array([r["part"] for r in counts], np.int64), np.array([r["rows"] for r in counts], np.int64)
    before, total = np.cumsum(sizes) - sizes, int(sizes.sum())
    per_shard = _sizes(total, shards)
    split = max(int(per_shard.max()) // cell_rows, sum(r["bytes"] for r in counts) // shards // cell_bytes) + 1
    cells = np.concatenate([_sizes(int(n), split) for n in per_shard])
    starts = np.concatenate([np.cumsum(c) - c for c in cells.reshape(shards, split)])

    def dealt(block: int) -> np.ndarray:
        counts = draw_counts(block, total, block_rows, cells, seed)
        return np.random.default_rng([seed, 1, block]).permutation(np.repeat(np.arange(len(cells)), counts))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dealt_once = lru_cache(maxsize=4)(dealt)
        for batch in batches:
            row = batch.column(batch.num_columns - 1).to_numpy()
            place = before[np.searchsorted(parts, row >> 33)] + (row & ((1 << 33) - 1))
            cell = np.zeros(len(row), np.int64)
            for block in np.unique(place // block_rows):
                own = place // block_rows == block
                cell[own] = dealt_once(int(block))[place[own] - block * block_rows]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell)], [*batch.schema.names, "_cell"])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, slots = -1, np.zeros(0, np.int64)
        for batch in batches:
            cell = batch.column(batch.num_columns - 1).to_numpy()
            slot = np.zeros(len(cell), np.int64)
            for value in np.unique(cell):
                if value != current:
                    current, slots = value, starts[value] + np.random.default_rng([seed, 2, int(value)]).permutation(cells[value])
                own = np.flatnonzero(cell == value)
                slot[own], slots = slots[:len(own)], slots[len(own):]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(names)], pa.array((cell // split).astype(np.int32)), pa.array(slot)], [*names, "shard", "slot"])

    dealing = T.StructType([*stored.schema.fields, T.StructField("_cell", T.LongType())])
    settled = T.StructType([*rows.schema.fields, T.StructField("shard", T.IntegerType()), T.StructField("slot", T.LongType())])
    # One task per cell.
    return (stored.mapInArrow(deal, dealing).repartitionById(max(len(cells), 1), F.col("_cell").cast("int"))
            .sortWithinPartitions("_cell", "_row").mapInArrow(settle, settled))
