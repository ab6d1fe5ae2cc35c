"""Finds benchmark passages in documents, also with a few words changed.

A passage matches an item when at most a fifth of the item's words have to be
inserted, removed or replaced.  Three steps lead to the exact comparison:

1. Any match keeps some run of the item's words whole, so only item-sized
   windows around such a run, aligned as the item has it, can match.
2. A random walk (CGK embedding) turns each window and each item into a longer
   sequence in which few edits change few positions.  Samples of positions are
   looked up in tables of the items; enough samples are taken that a match is
   missed in none of them only rarely.
3. The edit distance between the item and the best part of the text around the
   window is computed in full.

Words are lower-cased runs of characters other than white space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cablake.llm.text import mix, slices, split_words, text_buffer
from cablake.runtime import materialize

MIN_SIMILARITY = 0.8
# Shorter items name no passage and match nothing.
MIN_WORDS = 5
# Random walks, and for each the samples of two positions that are looked up.
WALKS, SAMPLES = 6, 8
# Text of the items that is shipped to the tasks at once.
BLOCK_BYTES = 8 << 20
MATCH = pa.struct([("item_id", pa.int64()), ("start_word", pa.int64()), ("edits", pa.int64()), ("similarity", pa.float64())])
MATCH_TYPE = "array<struct<item_id: long, start_word: long, edits: long, similarity: double>>"


def walk_keys(padded: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Keys of every row of ``padded`` (hashes of words, 0 after its ``size``),
    one column per walk and sample.  Equal keys mean equal length and equal
    symbols at the sampled positions of the walk."""
    rows = len(size)
    # A walk moves on at every other step, so it leaves a text after about twice its words.
    position = np.random.default_rng(11).random(WALKS * SAMPLES * 2) * 1.7
    steps = (position[None, :] * size[:, None]).astype(np.int64)
    chosen = np.zeros((rows, WALKS * SAMPLES * 2), np.uint64)
    at = np.zeros((rows, WALKS), np.int64)
    seeds = np.random.default_rng(12).integers(0, 2**63, WALKS).astype(np.uint64)
    index = np.arange(rows)[:, None]
    for step in range(int(steps.max(initial=-1)) + 1):
        symbol = padded[index, at]
        for k in np.flatnonzero((steps == step).any(0)):
            hit = steps[:, k] == step
            chosen[hit, k] = symbol[hit, k // (SAMPLES * 2)]
        move = (mix(symbol ^ (seeds + np.uint64(step * 0x9E3779B9))) & np.uint64(1)).astype(np.int64)
        at = np.minimum(at + move, size[:, None])
    pairs = chosen.reshape(rows, WALKS * SAMPLES, 2)
    table = np.arange(WALKS * SAMPLES, dtype=np.uint64) + size[:, None].astype(np.uint64) * np.uint64(1 << 16)
    return mix(pairs[..., 0] * np.uint64(3) + mix(pairs[..., 1] + table))


def edits_within(items: np.ndarray, size: np.ndarray, around: np.ndarray) -> np.ndarray:
    """Fewest edits that turn each item (a padded row) into some part of its
    row of ``around``; zeros in ``around`` match nothing."""
    width = around.shape[1]
    column = np.arange(width + 1, dtype=np.int32)
    row = np.zeros((len(items), width + 1), np.int32)
    best = np.zeros(len(items), np.int32)
    for i in range(int(size.max(initial=0))):
        below = row + 1
        np.minimum(below[:, 1:], row[:, :-1] + (around != items[:, i:i + 1]), out=below[:, 1:])
        row = np.minimum.accumulate(below - column, axis=1) + column
        done = size == i + 1
        best[done] = row[done].min(1)
    return best


@dataclass
class ItemIndex:
    """Items as rows of word hashes, with what the steps look up."""

    ids: np.ndarray
    texts: list[str]
    similarity: float = MIN_SIMILARITY
    runs: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = field(init=False)

    def __post_init__(self) -> None:
        words = split_words(*text_buffer(pa.array(self.texts, pa.string())))
        size = np.diff(words.first)
        kept = np.flatnonzero(size >= MIN_WORDS)
        self.ids, self.size = self.ids[kept], size[kept]
        self.edits = np.floor((1 - self.similarity) * self.size + 1e-9).astype(int)
        self.words = np.zeros((len(kept), int(self.size.max(initial=0)) + 1), np.uint64)
        for row, i in enumerate(kept):
            self.words[row, :size[i]] = words.hash[words.first[i]:words.first[i + 1]]
        # Edits cut the words that stay into at most one more piece than there are edits; the longest has this many words.
        run = np.array([ceil((n - e) / (e + 1)) for n, e in zip(self.size, self.edits)], int)
        self.runs = {}
        for n in np.unique(run):
            own = kept[run == n]
            shingle, whole = words.shingles(int(n))
            doc = words.doc[:len(shingle)]
            place = np.flatnonzero(whole & np.isin(doc, own))
            place = place[np.argsort(shingle[place], kind="stable")]
            row = np.searchsorted(kept, doc[place])
            self.runs[int(n)] = shingle[place], row, place - words.first[doc[place]]
        keys = walk_keys(self.words, self.size)
        self.key_order = np.argsort(keys.reshape(-1), kind="stable")
        self.keys = keys.reshape(-1)[self.key_order]

    def column(self, text: Column) -> Column:
        """The matches of a text column."""
        index = self

        @F.arrow_udf(MATCH_TYPE)
        def benchmark_items(column: pa.Array) -> pa.Array:
            return index.matches(column)

        return benchmark_items(text)

    def matches(self, column: pa.Array) -> pa.Array:
        """The matches of every text of ``column``, one per item: that with
        the fewest edits, then the earliest."""
        buffer, offsets = text_buffer(column)
        found = [np.zeros((0, 4), np.int64)]
        for a, b in slices(offsets) if len(self.size) else ():
            part = self._matches(buffer[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
            found.append(part + np.array([a, 0, 0, 0]))
        rows = np.concatenate(found)
        item = rows[:, 1]
        values = pa.StructArray.from_arrays(
            [pa.array(self.ids[item], pa.int64()), pa.array(rows[:, 2]), pa.array(rows[:, 3]),
             pa.array(1 - rows[:, 3] / np.maximum(self.size[item], 1), pa.float64())], fields=list(MATCH))
        cuts = np.searchsorted(rows[:, 0], np.arange(len(column) + 1))
        return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), values)

    def _windows(self, words) -> tuple[np.ndarray, np.ndarray]:
        """First word and size of each window that shares a run with an item of its size."""
        found = [np.zeros((0, 2), np.int64)]
        for n, (shingles, item, offset) in self.runs.items():
            own, whole = words.shingles(n)
            mask = np.zeros(1 << 20, bool)
            mask[(shingles >> np.uint64(44)).astype(np.int64)] = True
            near = np.flatnonzero(mask[(own >> np.uint64(44)).astype(np.int64)] & whole)
            a, b = np.searchsorted(shingles, own[near], "left"), np.searchsorted(shingles, own[near], "right")
            near, a, b = near[b > a], a[b > a], b[b > a]
            hit = np.repeat(a - np.concatenate([[0], np.cumsum(b - a)[:-1]]), b - a) + np.arange((b - a).sum()) if len(near) else near
            place = np.repeat(near, b - a)
            start = np.maximum(place - offset[hit], words.first[words.doc[place]])
            found.append(np.column_stack([start, self.size[item[hit]]]))
        both = np.unique(np.concatenate(found), axis=0)
        return both[:, 0], both[:, 1]

    def _matches(self, buffer: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        words = split_words(buffer, offsets)
        start, size = self._windows(words)
        out = [np.zeros((0, 4), np.int64)]
        hashes = np.concatenate([words.hash, [np.uint64(0)]])
        for i in range(0, len(start), 4096):
            s, n = start[i:i + 4096], size[i:i + 4096]
            end = words.first[words.doc[s] + 1]
            place = s[:, None] + np.arange(n.max() + 1)
            inside = (place < np.minimum(end, s + n)[:, None])
            keys = walk_keys(np.where(inside, hashes[np.where(inside, place, -1)], 0).astype(np.uint64), n)
            a, b = np.searchsorted(self.keys, keys, "left"), np.searchsorted(self.keys, keys, "right")
            window, table = np.nonzero(b > a)
            count = (b - a)[window, table]
            first = np.repeat(a[window, table] - (np.cumsum(count) - count), count) + np.arange(count.sum())
            pairs = np.unique(np.column_stack([np.repeat(window, count), self.key_order[first] // (WALKS * SAMPLES)]), axis=0)
            for j in range(0, len(pairs), 4096):
                window, item = pairs[j:j + 4096].T
                slack = self.edits[item]
                low = np.maximum(s[window] - slack, words.first[words.doc[s[window]]])
                place = low[:, None] + np.arange((self.size[item] + 2 * slack).max())
                inside = place < np.minimum(end[window], s[window] + self.size[item] + slack)[:, None]
                around = np.where(inside, hashes[np.where(inside, place, -1)], 0).astype(np.uint64)
                edits = edits_within(self.words[item], self.size[item], around)
                good = edits <= slack
                doc = words.doc[s[window]]
                out.append(np.column_stack([doc, item, s[window] - words.first[doc], edits])[good])
        rows = np.concatenate(out)
        rows = rows[np.lexsort((rows[:, 2], rows[:, 3], rows[:, 1], rows[:, 0]))]
        new = np.ones(len(rows), bool)
        new[1:] = (rows[1:, :2] != rows[:-1, :2]).any(1)
        return rows[new]


def item_indexes(benchmark: DataFrame, similarity: float = MIN_SIMILARITY) -> Iterator[tuple[ItemIndex, bool]]:
    """Indexes of the items of ``benchmark(item_id, text)``, which may have any size,
    in blocks of about ``BLOCK_BYTES``, and whether a block is the only one."""
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        yield ItemIndex(np.array([r.item_id for r in rows], np.int64), [r.text for r in rows], similarity), blocks == 1


def find_contamination(documents: DataFrame, benchmark: DataFrame, similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``(doc_id, item_id, start_word, edits, similarity)`` for every document
    row and benchmark item found in it.  Documents without a match are absent;
    a NULL ``doc_id`` stays NULL; extra columns are ignored.

    Items without id or with fewer than five words match nothing, nor does a
    NULL or empty text.  A passage that is repeated in a text counts once.  What a
    block of a large benchmark matches is stored before the next block is fetched."""
    parts = []
    for index, alone in item_indexes(benchmark, similarity):
        found = documents.select("doc_id", F.explode(index.column(F.col("text"))).alias("match")).select("doc_id", "match.*")
        parts.append(found if alone else materialize(found, "benchmark-matches"))
    return reduce(DataFrame.unionByName, parts)


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, similarity: float = MIN_SIMILARITY) -> DataFrame:
    """The rows of ``documents`` in which no benchmark item is found."""
    for index, alone in item_indexes(benchmark, similarity):
        documents = documents.where(F.size(index.column(F.col("text"))) == 0)
        documents = documents if alone else materialize(documents, "clean-documents")
    return documents
