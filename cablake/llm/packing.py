"""Packs tokenised documents into sequences, similar documents side by side.

A document becomes a vector: the mean of fixed random vectors of its tokens, in
a few dimensions.  A Hilbert curve through these dimensions puts neighbours in
space next to each other on a line; the documents are range-sorted by their
place on it and laid end to end in sequences of a fixed number of tokens.
What is left at the end of each range goes to shorter sequences whose lengths
are powers of two, so no sequence needs padding.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cablake.runtime import materialize

SEQUENCE_TOKENS = 2048
END_ID = 1
DIMENSIONS, LEVELS = 4, 8
# Tokens of a range of the curve, which one task packs.
RANGE_TOKENS = 4_000_000
# The split pattern that belongs to the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Tokens added to that vocabulary, which texts name as a whole.
ADDED_TOKENS = {"<|endoftext|>": 50256}
# A single space within other white space, or at its end: a text with one cannot be cut at spaces.
_WIDE_GAP = re.compile(r"\s (?:\s|$)")


class PieceIds(dict):
    """Token ids, as bytes of numbers of type ``width``, of pieces of text
    that follow a space.  They are kept for pieces that return; the store
    starts anew when it holds too many."""

    def __init__(self, encode: Callable[[str], list[int]], width: str, most: int = 400_000) -> None:
        self.encode, self.width, self.most = encode, width, most

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.encode(" " + piece), self.width).tobytes()
        if len(piece) < 40:
            if len(self) >= self.most:
                self.clear()
            self[piece] = ids
        return ids

    def text(self, text: str) -> bytes:
        """The ids of a text.  A token never spans the place before a space
        that follows another character, so the text is cut there."""
        if _WIDE_GAP.search(text):
            return np.array(self.encode(text), self.width).tobytes()
        first, *rest = text.split(" ")
        return np.array(self.encode(first), self.width).tobytes() + b"".join(map(self.__getitem__, rest))


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file with a base64 token and its id per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _width(ranks: dict[bytes, int], added: dict[str, int]) -> tuple[int, str]:
    """The number of ids up to the largest, and the type that holds them."""
    size = max([*ranks.values(), *added.values()]) + 1
    return size, "<u2" if size <= 1 << 16 else "<u4"


def tokenize(documents: DataFrame, ranks: dict[bytes, int], added: dict[str, int] = ADDED_TOKENS) -> DataFrame:
    """``(doc_id, ids, tokens, x0, x1, ...)``: each document's token ids with
    the end id (unsigned 16-bit if the vocabulary allows, else 32-bit), their
    number and the document's vector."""
    size, width = _width(ranks, added)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)
        pieces = PieceIds(encoding.encode_ordinary, width)
        vectors = np.random.default_rng(5).standard_normal((size, DIMENSIONS)).astype(np.float32)
        end = np.array([END_ID], width).tobytes()

        def ids_of(text: str) -> bytes:
            # White space before an added token is split as at the end of a text.
            if any(token in text for token in added):
                return np.array(encoding.encode(text, allowed_special="all"), width).tobytes()
            return pieces.text(text)

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [ids_of(text or "") + end for text in part.column(1).to_pylist()]
                ids = [np.frombuffer(text, width) for text in texts]
                means = np.array([np.full(len(x), 1 / len(x), np.float32) @ vectors[x] for x in ids], np.float64).reshape(-1, DIMENSIONS)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(texts, pa.binary()),
                     pa.array([len(x) for x in ids], pa.int64()), *map(pa.array, means.T)], names)

    names = ["doc_id", "ids", "tokens", *(f"x{i}" for i in range(DIMENSIONS))]
    kinds = ["long", "binary", "long", *["double"] * DIMENSIONS]
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, ", ".join(f"{n} {k}" for n, k in zip(names, kinds)))


def hilbert_key(cells: np.ndarray, levels: int = LEVELS) -> np.ndarray:
    """Place on the Hilbert curve of integer coordinates below ``2**levels``,
    one point per row.  Points next to each other on the curve differ by one
    in one coordinate."""
    x = cells.astype(np.int64).T.copy()
    bit = 1 << (levels - 1)
    while bit > 1:
        low = bit - 1
        for i in range(len(x)):
            high = (x[i] & bit) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
        bit >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn, bit = np.zeros_like(x[0]), 1 << (levels - 1)
    while bit > 1:
        turn ^= np.where(x[-1] & bit, bit - 1, 0)
        bit >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(levels - 1, -1, -1):
        for row in x:
            key = key << 1 | (row >> level & 1)
    return key


def _add_key(tokenized: DataFrame) -> DataFrame:
    """Add ``key``, the place on the curve.  Coordinates are ranks: each
    dimension is cut at approximate quantiles, so documents fill the space."""
    names = [f"x{i}" for i in range(DIMENSIONS)]
    shares = [i / 2**LEVELS for i in range(1, 2**LEVELS)]
    cuts = [np.array(c) for c in tokenized.approxQuantile(names, shares, 0.001)]

    @F.arrow_udf("long")
    def curve(a: pa.Array, b: pa.Array, c: pa.Array, d: pa.Array) -> pa.Array:
        cells = [np.searchsorted(cut, x.to_numpy(zero_copy_only=False), "right") for cut, x in zip(cuts, (a, b, c, d))]
        return pa.array(hilbert_key(np.column_stack(cells)), pa.int64())

    return tokenized.withColumn("key", curve(*names)).drop(*names)


def cut_sequences(documents: Iterator[tuple[int | None, np.ndarray]], size: int) -> Iterator[list[tuple]]:
    """Lay documents end to end and cut them into sequences of ``size``
    tokens, then what is left into powers of two.  A sequence is a list of
    pieces (doc_id, start, ids, tokens of the document)."""

    def fill(pieces: list[tuple], room: int) -> tuple[list[tuple], list[tuple]]:
        taken = []
        while room:
            doc, start, ids, total = pieces.pop(0)
            taken.append((doc, start, ids[:room], total))
            if len(ids) > room:
                pieces.insert(0, (doc, start + room, ids[room:], total))
            room -= len(taken[-1][2])
        return taken, pieces

    held, count = [], 0
    for doc, ids in documents:
        held.append((doc, 0, ids, len(ids)))
        count += len(ids)
        while count >= size:
            sequence, held = fill(held, size)
            count -= size
            yield sequence
    while count:
        part = 1 << (count.bit_length() - 1)
        sequence, held = fill(held, part)
        count -= part
        yield sequence


def pack(documents: DataFrame, ranks: dict[bytes, int], size: int = SEQUENCE_TOKENS,
         added: dict[str, int] = ADDED_TOKENS) -> DataFrame:
    """One row per piece of a document in a sequence: ``(doc_id, start,
    length, ids, doc_tokens, sequence_id, offset)``.

    ``ids`` are the piece's token ids (binary, unsigned 32-bit, little-endian),
    ``start`` is their place in the document and ``offset`` that in the
    sequence.  Each document ends with the id 1, so a NULL or empty text has
    one token.  ``added`` tokens are recognised inside texts.  A NULL ``doc_id`` stays NULL, repeated rows are packed each,
    and extra columns are ignored.  ``size`` must be a power of two.
    """
    _, width = _width(ranks, added)
    tokenized = materialize(tokenize(documents, ranks, added), "tokens")
    total = tokenized.agg(F.sum("tokens")).first()[0] or 0

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = [0]

        def rows() -> Iterator[tuple[int | None, np.ndarray]]:
            for batch in batches:
                place[0] = batch.column(2)[0].as_py() if batch.num_rows else place[0]
                for doc, ids in zip(batch.column(0), batch.column(1)):
                    yield doc.as_py(), np.frombuffer(ids.as_buffer(), width)

        out: list[tuple] = []
        for number, sequence in enumerate(cut_sequences(rows(), size)):
            offset = 0
            for doc, start, ids, tokens in sequence:
                out.append((doc, start, len(ids), ids.astype("<u4").tobytes(), tokens, (place[0] << 32) + number, offset))
                offset += len(ids)
            if len(out) >= 2000:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*out), kinds)), names)
                out = []
        if out:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*out), kinds)), names)

    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kinds = [pa.binary() if n == "ids" else pa.int64() for n in names]
    ranges = total // RANGE_TOKENS + 1
    ordered = _add_key(tokenized).repartitionByRange(ranges, "key", "doc_id").sortWithinPartitions("key", "doc_id")
    return ordered.select("doc_id", "ids", F.spark_partition_id().alias("range")).mapInArrow(
        cut, ", ".join(f"{n} {'binary' if n == 'ids' else 'long'}" for n in names))
