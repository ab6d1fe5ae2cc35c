"""Fill-in-the-middle samples: documents cut into prefix, middle and suffix.

The two cuts of a document fall between its lines, so the lines have to be
counted and the chosen ones found.  Texts are split into chunks where a rolling
hash of their bytes says so, hence text that many documents share falls into the
same chunks wherever it stands.  Each task keeps a summary of the chunks it has
seen -- their line breaks and characters -- under the chunk's own bytes, so a
shared chunk is counted once.  Adding up the summaries finds the chunk that holds
a cut, and only that one is searched.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

# A chunk ends where these bits of the rolling hash are zero: every 2 KiB on average.
CUT_BITS = np.uint32(0x7FF << 21)
# The rolling hash covers the last 32 bytes.
WINDOW = 32
# Bytes of chunks whose summaries a task keeps; then it starts anew.
MEMO_BYTES = 64 << 20
_BYTE = np.random.default_rng(7).integers(0, 2**32, 256, np.uint32)


def chunk_ends(data: bytes) -> list[int]:
    """Ends of the chunks of a text, the last one included."""
    if len(data) <= WINDOW:
        return [len(data)] if data else []
    rolling = _BYTE[np.frombuffer(data, np.uint8)]
    width = 1
    while width < WINDOW:
        # The hash of twice as many bytes, from two neighbouring halves.
        rolling[width:] += rolling[:-width] << np.uint32(width)
        width *= 2
    ends = np.flatnonzero(rolling[WINDOW - 1:-1] & CUT_BITS == 0) + WINDOW
    return [*ends.tolist(), len(data)]


def _characters(data: bytes) -> int:
    """Code points that begin in ``data``: bytes that don't continue another."""
    return len(data) if data.isascii() else int(np.count_nonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80))


class ChunkMemo:
    """Line breaks and code points of chunks, by their content."""

    def __init__(self, limit: int = MEMO_BYTES) -> None:
        self.limit, self.held = limit, 0
        self.known: dict[bytes, tuple[int, int]] = {}

    def summary(self, chunk: bytes) -> tuple[int, int]:
        # A dictionary compares the bytes themselves whenever two hashes agree.
        found = self.known.get(chunk)
        if found is None:
            found = chunk.count(b"\n"), _characters(chunk)
            if self.held + len(chunk) > self.limit:
                self.known, self.held = {}, 0
            self.known[chunk] = found
            self.held += len(chunk)
        return found


def locate(data: bytes, first: int, second: int, memo: ChunkMemo) -> tuple[int, int, int]:
    """Number of lines of a text, and the code points before its two cuts.

    Of ``n`` lines, the cuts follow the lines numbered ``first % (n + 1)`` and
    ``second % (n + 1)``, the smaller one first; 0 is the start of the text."""
    ends = chunk_ends(data)
    starts = [0, *ends[:-1]]
    summaries = [memo.summary(data[a:b]) for a, b in zip(starts, ends)]
    lines = np.cumsum([0, *(breaks for breaks, _ in summaries)])
    characters = np.cumsum([0, *(n for _, n in summaries)])
    n = int(lines[-1]) + (not data.endswith(b"\n") if data else 0)

    def before(line: int) -> int:
        if line == 0:
            return 0
        if line > lines[-1]:
            return int(characters[-1])
        at = int(np.searchsorted(lines, line)) - 1
        chunk, end = data[starts[at]:ends[at]], 0
        for _ in range(line - int(lines[at])):
            end = chunk.index(b"\n", end) + 1
        return int(characters[at]) + _characters(chunk[:end])

    low, high = sorted((first % (n + 1), second % (n + 1)))
    return n, before(low), before(high)


@F.arrow_udf(StructType([StructField(name, LongType()) for name in ("lines", "first", "second")]))
def _locate(text: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    texts, memo = text.cast(pa.binary()), ChunkMemo()
    found = [locate(data.as_py(), a, b, memo) for data, a, b in zip(texts, first.to_pylist(), second.to_pylist())]
    columns = np.array(found, np.int64).reshape(-1, 3)
    return pa.StructArray.from_arrays([pa.array(c) for c in columns.T], ["lines", "first", "second"])


def restore(sample: Column, form: Column) -> Column:
    """The document a sample was made from."""
    part = F.split(sample, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(sample))


def fill_in_middle(documents: DataFrame, share: int = 100, suffix_first: int = 50, seed: int = 7) -> DataFrame:
    """Turn ``share`` percent of the documents into fill-in-the-middle samples,
    ``suffix_first`` percent of these with the suffix before the prefix.

    Returns ``doc_id``, ``lines`` (long), ``form`` (``psm``, ``spm`` or
    ``plain``), ``prefix_chars`` and ``middle_chars`` (long, NULL if plain) and
    ``sample``, one row per row of ``documents``; other columns are left out.
    Cuts and form follow from ``seed`` and ``doc_id`` alone, so repeated rows
    give equal samples; rows without ``doc_id`` share one choice.  A line
    includes its line feed; cuts may fall together or at either end.  NULL
    counts as an empty text.  Empty texts, and texts that hold one of the three
    markers, stay plain.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    cut = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text", _locate("text", chance[0], chance[1]).alias("at"))
    text, first, second = F.col("text"), F.col("at.first"), F.col("at.second")
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (F.when((text == "") | marked | (chance[2] % 100 >= share), "plain")
            .when(chance[3] % 100 < suffix_first, "spm").otherwise("psm"))
    prefix, middle = F.substring(text, F.lit(1), first), F.substring(text, first + 1, second - first)
    suffix = F.substring(text, second + 1, F.length(text))
    sample = (F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
              .otherwise(text))
    changed = F.col("form") != "plain"
    return cut.withColumn("form", form).select(
        "doc_id", F.col("at.lines").alias("lines"), "form", F.when(changed, first).alias("prefix_chars"),
        F.when(changed, second - first).alias("middle_chars"), sample.alias("sample"))
