"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; each is the majority of that bit over the hashes
of the document's word shingles, so similar texts differ in few bits.
Documents are linked when their fingerprints differ in at most a given number
of bits, and groups are the connected components of these links.

Search: copies share a fingerprint and are folded first.  Two fingerprints
within ``d`` bits agree in at least ``k`` of ``d + k`` blocks of the 64 bits,
so every such choice of blocks is a key under which close fingerprints meet.
Under a key, a table of distances to reference fingerprints (pivots) discards
pairs: by the triangle inequality two fingerprints within ``d`` bits differ by
at most ``d`` in their distance to every pivot.  What survives is compared bit
by bit.  Only links that join two groups leave a task, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cablake.llm.text import whole_groups
from cablake.operators.components import connected_components
from cablake.operators.skew import spread_join
from cablake.runtime import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
PIVOTS = np.random.default_rng(64).integers(0, 2**64, 24, dtype=np.uint64)
# Fingerprints that share a key, on average, when keys are chosen.
KEY_ROWS = 64


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit fingerprint of one text; 0 without words.  With
    fewer words than a shingle the whole sequence is the only shingle."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), len(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, n) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(n - shingle_words + 1, 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], HASH_SEED) for a, b in zip(starts[:last].tolist(), ends[min(shingle_words, n) - 1:].tolist())),
        np.uint64, last)
    ones = np.zeros(64, np.int64)
    for i in range(0, last, 1 << 16):
        part = hashes[i:i + (1 << 16)]
        ones += np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a signed long of the same bits."""

    @F.arrow_udf("long")
    def simhash(column: pa.Array) -> pa.Array:
        values = np.fromiter((fingerprint(x.as_py(), shingle_words) for x in column), np.uint64, len(column))
        return pa.array(values.view(np.int64), pa.int64())

    return simhash(text)


def _block_masks(rows: int, max_bits: int) -> list[int]:
    """Bit masks of which two fingerprints within ``max_bits`` agree on at
    least one.  More fingerprints get longer keys, so that a key keeps few."""
    same = 1
    while same < 8 and rows >> (64 * same // (max_bits + same)) > KEY_ROWS:
        same += 1
    blocks = max_bits + same
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    masks = [sum(c) for c in combinations(parts, same)]
    assert len(masks) == comb(blocks, same)
    return masks


def _pivot_table(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values[:, None] ^ PIVOTS).astype(np.int8)


def links_within(values: np.ndarray, ids: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect what is within ``max_bits``: a spanning forest.

    Each group grows from one member; only rows outside all groups so far are
    compared, so a dense group costs little more than one pass per member."""
    table = _pivot_table(values)
    left = np.argsort(table[:, 0], kind="stable")
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            i = queue.pop()
            first = table[left, 0]
            a, b = np.searchsorted(first, [table[i, 0] - max_bits, table[i, 0] + max_bits + 1])
            near = np.arange(a, b)
            for p in range(1, table.shape[1], 6):
                gap = np.abs(table[left[near], p:p + 6] - table[i, p:p + 6]).max(1, initial=0)
                near = near[gap <= max_bits]
            near = near[np.bitwise_count(values[left[near]] ^ values[i]) <= max_bits]
            found = left[near]
            queue.extend(found.tolist())
            yield from ((int(ids[i]), int(ids[j])) for j in found)
            left = np.delete(left, near)


def _small_keys(key: np.ndarray, values: np.ndarray, table: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """All close pairs of rows that share a key, for keys with few rows."""
    left, right = [], []
    step = 1
    while True:
        same = np.flatnonzero(key[step:] == key[:-step])
        if not len(same):
            break
        for p in range(0, table.shape[1], 6):
            gap = np.abs(table[same, p:p + 6] - table[same + step, p:p + 6]).max(1, initial=0)
            same = same[gap <= max_bits]
        same = same[np.bitwise_count(values[same] ^ values[same + step]) <= max_bits]
        left.append(same)
        right.append(same + step)
        step += 1
    return np.concatenate(left or [[]]).astype(int), np.concatenate(right or [[]]).astype(int)


def spanning_forest(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Positions of those links that join two groups not yet joined."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    kept = []
    for i, (x, y) in enumerate(zip(a.tolist(), b.tolist())):
        x, y = root(x), root(y)
        if x != y:
            parent[max(x, y)] = min(x, y)
            kept.append(i)
    return np.array(kept, int)


def close_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` between the ids of distinct ``fingerprints(id,
    fingerprint)`` whose components are those of all pairs within
    ``max_bits``."""
    masks = _block_masks(fingerprints.count(), max_bits)
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)))
                     for i, m in enumerate(masks)])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "key"):
            key, ids, values = (rows.column(c).to_numpy() for c in ("key", "id", "fingerprint"))
            values = values.view(np.uint64)
            cuts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1], [True]]))
            size = np.diff(cuts)
            few = np.repeat(size <= 4 * KEY_ROWS, size)
            a, b = _small_keys(key[few], values[few], _pivot_table(values[few]), max_bits)
            joined = spanning_forest(a, b)
            found = [(ids[few][a[joined]], ids[few][b[joined]])]
            for i in np.flatnonzero(size > 4 * KEY_ROWS):
                part = slice(cuts[i], cuts[i + 1])
                pairs = np.array(list(links_within(values[part], ids[part], max_bits)), np.int64).reshape(-1, 2)
                found.append((pairs[:, 0], pairs[:, 1]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([f[i] for f in found]), pa.int64()) for i in (0, 1)], ["a", "b"])

    return (
        fingerprints.select("id", "fingerprint", F.explode(keys).alias("key"))
        .repartition("key").sortWithinPartitions("key").mapInArrow(search, "a long, b long")
    )


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    carry: Sequence[str] = ()) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every row of ``documents``:
    the fingerprint as 16 hex digits and the smallest ``doc_id`` reachable
    over links of at most ``max_bits`` bits.

    Texts without words have the fingerprint zero and are linked like others.
    A row without ``doc_id`` takes part in no group: its component is NULL.
    Repeated rows stay repeated.  Of extra columns, those named in ``carry``
    are returned too.
    """
    marked = materialize(
        documents.select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("fingerprint"), *carry), "fingerprints")
    distinct = materialize(
        marked.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    groups = connected_components(close_links(distinct, max_bits))
    named = distinct.join(groups, distinct["id"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id"))
    return spread_join(marked, named, ["fingerprint"], "left").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"), *carry)
