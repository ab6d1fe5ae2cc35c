"""Exact search for the vectors with the largest inner products.

Vectors are taken by descending length.  A query and a vector are first
compared on the leading coordinates of a rotation that gathers as much of the
vectors' length there as possible; by the Cauchy-Schwarz inequality the rest
adds at most the product of the two remaining lengths.  Only pairs that can
still reach the query's best scores are computed in full.

The longest vectors give every query a first bound, and with it the least length
a vector needs to be of use to it.  Vectors are stored in blocks by length and
queries in blocks by that need.  A task compares one block with another; blocks
that are too short for a block of queries are never sent to it.  Blocks hold a
bounded number of values, so memory does not grow with the tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cablake.runtime import materialize

# Numbers in a block of vectors or queries, on average.
BLOCK_VALUES = 1 << 22
HEAD_ROWS = 4096
CHUNK_ROWS = 2048
# From this share of pairs left open by the bounds, all pairs of a chunk are multiplied at once.
DENSE_SHARE = 0.02
# Relative room for rounding in bounds; scores themselves are computed without a rotation.
SLACK = 1e-9
FOUND = "query_id long, id long, score double"


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """A column of arrays as rows of ``width`` numbers, zero where an array ends early."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    size = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    out[np.arange(width) < size[:, None]] = column.flatten().to_numpy()
    return out


def _best(query: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores of each query; ties go to the smaller id."""
    order = np.lexsort((ids, -score, query))
    ordered = query[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < k]


class Search:
    """Finds the ``k`` best vectors of queries, given the longest vectors of all."""

    def __init__(self, longest: np.ndarray, ids: np.ndarray, k: int) -> None:
        self.longest, self.ids, self.k, self.width = longest, ids, k, longest.shape[1]
        self.rotation = np.linalg.svd(longest, full_matrices=True)[2].T if len(longest) else np.eye(self.width)
        self.lead = max(self.width // 2, 1)

    def floors(self, ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """The score that a vector must reach to be among the best of each query."""
        floor = np.full(len(ids), -np.inf)
        for i in range(0, len(ids) if len(self.ids) > self.k else 0, 1024):
            scores = vectors[i:i + 1024] @ self.longest.T
            scores[ids[i:i + 1024, None] == self.ids] = -np.inf
            floor[i:i + 1024] = np.partition(scores, len(self.ids) - self.k, axis=1)[:, len(self.ids) - self.k]
        return floor

    def aim(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Queries with their floors and the least length of a vector that can reach them."""
        for batch in batches:
            ids, vectors = batch.column(0).to_numpy(), matrix(batch.column(1), self.width)
            floor, length = self.floors(ids, vectors), np.linalg.norm(vectors, axis=1)
            need = np.full(len(ids), -np.inf)
            np.divide(floor - SLACK, length * (1 + SLACK), out=need, where=length > 0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(floor), pa.array(need)], ["id", "vector", "floor", "need"])

    def compare(self, queries: pa.Table, vectors: pa.Table) -> pa.Table:
        """The best of ``vectors`` for each of ``queries``."""
        asked, own, floor = queries.column("id").to_numpy(), matrix(queries.column("vector"), self.width), queries.column("floor").to_numpy().copy()
        ids, rows = vectors.column("id").to_numpy(), matrix(vectors.column("vector"), self.width)
        turned, length, size = own @ self.rotation, np.linalg.norm(own, axis=1), np.linalg.norm(rows, axis=1)
        lead, rest = turned[:, :self.lead], np.linalg.norm(turned[:, self.lead:], axis=1)
        kept = [np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)]
        order = np.argsort(-size, kind="stable")
        for i in range(0, len(order), CHUNK_ROWS):
            part = order[i:i + CHUNK_ROWS]
            room = SLACK * (1 + length * size[part[0]])
            live = np.flatnonzero(length * size[part[0]] + room >= floor)
            if not len(live):
                # All further vectors are shorter still.
                break
            found, turned_part = [], rows[part] @ self.rotation
            rest_part = np.linalg.norm(turned_part[:, self.lead:], axis=1)
            for j in range(0, len(live), CHUNK_ROWS):
                q = live[j:j + CHUNK_ROWS]
                bound = lead[q] @ turned_part[:, :self.lead].T
                bound += rest[q, None] * rest_part
                open_pairs = bound >= (floor - room)[q, None]
                if open_pairs.mean() > DENSE_SHARE:
                    scores = own[q] @ rows[part].T
                    x, y = np.nonzero(open_pairs & (scores >= floor[q, None]))
                    x, y, score = q[x], part[y], scores[x, y]
                else:
                    x, y = np.nonzero(open_pairs)
                    x, y = q[x], part[y]
                    score = np.einsum("ij,ij->i", own[x], rows[y])
                good = (score >= floor[x]) & (asked[x] != ids[y])
                found.append((x[good], score[good], ids[y][good]))
            kept = [np.concatenate([old, *new]) for old, new in zip(kept, zip(*found))]
            best = _best(*kept, self.k)
            kept = [x[best] for x in kept]
            full = np.flatnonzero(np.bincount(kept[0], minlength=len(floor)) == self.k)
            last = np.searchsorted(kept[0], full, "right") - 1
            floor[full] = np.maximum(floor[full], kept[1][last])
        return pa.table({"query_id": asked[kept[0]], "id": kept[2], "score": kept[1]})


def _store(rows: DataFrame, order: Column, width: int, name: str) -> DataFrame:
    """``rows`` stored in ``order`` from ``part`` to ``part``.  Equal rows can fall
    into several parts."""
    parts = rows.count() * width // BLOCK_VALUES + 1
    ranged = rows.withColumn("_row", F.monotonically_increasing_id()).repartitionByRange(parts, order, "_row").drop("_row")
    return materialize(ranged.withColumn("part", F.spark_partition_id()), name)


def _blocks(stored: DataFrame, edge: Column, width: int) -> tuple[dict[int, int], dict[int, float]]:
    """The block of every part, and the least ``edge`` of every block.  Small
    parts that follow each other share a block; only one row per part is fetched."""
    block_of, edges, before = {}, {}, 0
    for part in stored.groupBy("part").agg(F.count("*").alias("rows"), F.min(edge).alias("edge")).orderBy("part").collect():
        block = block_of[part["part"]] = before * width // BLOCK_VALUES
        edges[block] = min(edges.get(block, np.inf), part["edge"])
        before += part["rows"]
    return block_of, edges


def _partners(own: dict[int, float], other: dict[int, float]) -> dict[int, int]:
    """How many blocks of the other side, whose edges ascend, each own block
    meets: those up to the last edge that its own edge reaches."""
    blocks = np.array(sorted(other), np.int64)
    reached = np.searchsorted([other[b] for b in blocks], list(own.values()), "right")
    return {b: int(blocks[n - 1]) + 1 if n else 0 for b, n in zip(own, reached)}


def _meet(rows: DataFrame, block_of: dict[int, int], partners: dict[int, int], own: str, other: str) -> DataFrame:
    """A copy of each row for every block of the other side that its block meets:
    the first ``partners[block]`` of them."""
    meeting = [(part, block, partners[block]) for part, block in block_of.items() if partners[block]]
    counts = rows.sparkSession.createDataFrame(meeting, f"part int, {own} int, partners int")
    return rows.join(counts, "part").withColumn(other, F.explode(F.sequence(F.lit(0), F.col("partners") - 1)))


def top_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``(query_id, rank, id, score)``: for each of ``queries(id, vector)`` the
    ``k`` rows of ``vectors(id, vector)`` with the largest inner product, ranks
    from 1; ties go to the smaller id.

    A row with the query's own id is left out.  Rows whose id or vector is
    NULL, or whose vector holds a NULL or a number that is not finite, take no
    part.  A query id is answered once, however often it is repeated; of several
    vectors the first in order is asked.  Repeated rows of ``vectors`` each count.
    A shorter vector counts as ending in zeros.  With fewer than ``k``
    rows all are returned.  Scores are exact for whole numbers up to 2**53.
    """
    finite = "id IS NOT NULL AND vector IS NOT NULL AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    vectors, queries = (d.select(F.col("id").cast("long"), F.col("vector").cast("array<double>")).where(finite) for d in (vectors, queries))
    queries = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    width = max(d.agg(F.max(F.size("vector"))).first()[0] or 1 for d in (vectors, queries))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    vectors = _store(vectors.withColumn("length", length), F.desc("length"), width, "vectors-by-length")
    longest = vectors.orderBy(F.desc("length"), "id").limit(max(HEAD_ROWS, k + 1)).select("id", "vector").toArrow()
    search = Search(matrix(longest.column("vector"), width), longest.column("id").to_numpy(), k)
    aimed = queries.mapInArrow(search.aim, "id long, vector array<double>, floor double, need double")
    queries = _store(aimed, F.asc("need"), width, "queries-by-need")

    # Edges ascend from block to block: lengths fall, needs rise.
    length_blocks, shortness = _blocks(vectors, -F.col("length") * (1 + SLACK), width)
    need_blocks, needs = _blocks(queries, F.col("need"), width)
    reach = _partners({b: -x for b, x in shortness.items()}, needs), _partners({b: -x for b, x in needs.items()}, shortness)
    vectors = _meet(vectors.select("id", "vector", "part"), length_blocks, reach[0], "vector_block", "query_block")
    queries = _meet(queries.drop("need"), need_blocks, reach[1], "query_block", "vector_block")
    found = queries.groupBy("query_block", "vector_block").cogroup(vectors.groupBy("query_block", "vector_block")).applyInArrow(
        lambda asked, block: search.compare(asked, block), FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
