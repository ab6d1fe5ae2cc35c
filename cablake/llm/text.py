"""Whole columns of text as NumPy arrays.

A column of strings becomes one byte buffer with document offsets, and its
words become arrays of starts, ends and 64-bit hashes, so that per-word work
runs over arrays instead of Python strings.  Words are runs of bytes other
than ASCII white space; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Text handled at once; a longer document is handled alone.
SLICE_BYTES = 1 << 18

FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = np.random.default_rng(20240101).integers(1, 2**63, 256).astype(np.uint64)
_BASE = 0x9E3779B97F4A7C15


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the ``len(column) + 1`` offsets
    of its rows; NULL is empty."""
    column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at.astype(np.int64) - at[0]


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows holding about ``size`` bytes each, at least one row."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, min(last, n)
        first = last


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    base, inverse = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 2**64), np.uint64)
    base[:1] = inverse[:1] = 1
    return np.multiply.accumulate(base), np.multiply.accumulate(inverse)


def distinct(x: np.ndarray) -> np.ndarray:
    """Different values in order."""
    x = np.sort(x)
    new = np.ones(len(x), bool)
    np.not_equal(x[1:], x[:-1], out=new[1:])
    return x[new]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all of them."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


@dataclass
class Words:
    """Words of several documents in order: ``doc`` is the row each word is
    of, and row ``r`` holds the words ``first[r]`` to ``first[r + 1]``."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    doc: np.ndarray
    first: np.ndarray

    def shingles(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``n`` words, by their first word, and
        whether the run stays within one document."""
        size = max(len(self.hash) - n + 1, 0)
        out = np.zeros(size, np.uint64)
        for i in range(n):
            out = out * np.uint64(_BASE) + self.hash[i:i + size]
        return mix(out), self.doc[:size] == self.doc[n - 1:n - 1 + size]


def split_words(buffer: np.ndarray, offsets: np.ndarray) -> Words:
    """Words of the documents whose bytes are ``buffer``, cut at ``offsets``."""
    n = len(buffer)
    gap = np.ones(n + 1, bool)
    np.take(SPACE, buffer, out=gap[:n])
    starts = ~gap[:n]
    starts[1:] &= gap[:n - 1]
    cuts = offsets[:-1][offsets[:-1] < n]
    starts[cuts] = ~gap[cuts]
    ends = ~gap[:n]
    ends[:-1] &= gap[1:n]
    lasts = offsets[1:][offsets[1:] > 0] - 1
    ends[lasts] = ~gap[lasts]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    power, inverse = _powers(max(SLICE_BYTES, 1 << (n - 1).bit_length()))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE[FOLD[buffer]] * power[:n], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * inverse[start])
    first = np.searchsorted(start, offsets)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return Words(start, end, hashes, doc, first)


def hash_words(words: list[str]) -> np.ndarray:
    """The hash that ``split_words`` gives each of ``words``."""
    column = pa.array(words, pa.string())
    buffer, offsets = text_buffer(column)
    return split_words(buffer, offsets).hash


def split_sliced(column: pa.Array) -> Words:
    """The words of all texts of a column, split slice by slice; starts and
    ends count from the beginning of each slice."""
    buffer, offsets = text_buffer(column)
    parts = [split_words(buffer[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]) for a, b in slices(offsets)]
    if len(parts) < 2:
        return parts[0] if parts else split_words(buffer, offsets)
    docs, words = np.cumsum([0, *(len(p.first) - 1 for p in parts)]), np.cumsum([0, *(len(p.doc) for p in parts)])
    return Words(*(np.concatenate([getattr(p, name) for p in parts]) for name in ("start", "end", "hash")),
                 np.concatenate([p.doc + d for p, d in zip(parts, docs)]),
                 np.concatenate([*(p.first[:-1] + w for p, w in zip(parts, words)), words[-1:]]))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by ``key`` so that no key is cut: each
    table yielded holds all rows of its keys."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(batch.schema.get_field_index(key)).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1], "left"))
        if held and (cut or held[-1].column(batch.schema.get_field_index(key))[-1].as_py() != keys[0]):
            if cut:
                held.append(batch.slice(0, cut))
            yield pa.Table.from_batches(held)
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)
