"""Removes passages that occur in an earlier document, to the byte.

A byte goes if it lies in a string of ``length`` bytes that also starts in a
document with a smaller id.  This is what a suffix array over all texts shows:
suffixes that share their first bytes stand next to each other.  Sorting every
suffix would move each text many times over, so only heads of suffixes that can
have a partner are sorted, in three steps:

1. Every head has a least 24-byte piece by hash, which is the same wherever the
   string occurs and is shared by neighbouring heads.  Ranges of hashes are
   dealt to buckets, which tell the pieces found in more than one place.
2. Heads around such pieces are dealt to buckets by range of their 64-bit
   fingerprint and sorted there; the smallest id of each run of equal heads
   decides.
3. Documents mark the bytes under repeated heads.

Texts are handled in groups of bounded size.  A group asks each bucket about a
head once, however many of its documents hold it, so common passages crowd no
bucket; later copies of whole texts are found by digest and ask nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cablake.llm.text import distinct, mix, slices, text_buffer
from cablake.operators.skew import spread_join
from cablake.runtime import materialize

LENGTH, PIECE = 50, 24
GROUP_BYTES, BUCKET_BYTES = 4 << 20, 16 << 20
_FACTORS = np.random.default_rng(31).integers(0, 2**63, 16).astype(np.uint64) * np.uint64(2) + np.uint64(1)
ANSWER = "group long, step int, item long, bits binary"
SPAN = pa.struct([("start", pa.int64()), ("length", pa.int64())])


def _eights(buffer: np.ndarray) -> np.ndarray:
    """The scrambled eight bytes from every position on; zeros follow the end."""
    padded = np.concatenate([buffer, np.zeros(64, np.uint8)])
    return mix(np.ndarray((len(buffer) + 56,), "<u8", padded, 0, (1,)) + np.uint64(1))


def _combine(eights: np.ndarray, at: np.ndarray | slice, shifts: list[int]) -> np.ndarray:
    """Hashes of the bytes covered by eight bytes at each of ``shifts`` from ``at``."""
    total = np.uint64(0)
    for shift, factor in zip(shifts, _FACTORS):
        part = eights[at.start + shift:at.stop + shift] if isinstance(at, slice) else eights[at + shift]
        total = total + part * factor
    return mix(total)


def least_pieces(buffer: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of heads with the same least piece: first position, number of
    heads, piece hash and document; and the scrambled bytes."""
    eights = _eights(buffer)
    room = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(buffer))
    least = _combine(eights, slice(0, len(buffer)), [0, 8, 16])
    least[room < PIECE] = np.uint64(2**64 - 1)
    wide, span = length - PIECE + 1, 1
    while span < wide:
        step = min(span, wide - span)
        least = np.minimum(least, np.concatenate([least[step:], np.full(min(step, len(least)), 2**64 - 1, np.uint64)]))
        span += step
    heads = np.flatnonzero(room >= length)
    new = np.ones(len(heads), bool)
    new[1:] = (least[heads[1:]] != least[heads[:-1]]) | (np.diff(heads) != 1)
    first = np.flatnonzero(new)
    start = heads[first]
    # The least of many hashes is small; scrambled again they fill all ranges.
    return start, np.diff(np.append(first, len(heads))), mix(least[start]), eights


def _cuts(ordered: np.ndarray, buckets: int) -> np.ndarray:
    edges = np.array([(i << 64) // buckets for i in range(buckets)], np.uint64)
    return np.append(np.searchsorted(ordered, edges), len(ordered))


class Group:
    """Documents of one group, and what is known about their pieces."""

    def __init__(self, table: pa.Table, answers: pa.Table, length: int) -> None:
        self.length = length
        self.ids = table.column("doc_id").to_numpy()
        self.buffer, self.offsets = text_buffer(table.column("text").combine_chunks())
        step, item = answers.column("step").to_numpy(), answers.column("item").to_numpy()
        # One id may have several texts; only the one with the digest is a copy.
        copies = {(int(item[i]), answers.column("bits")[int(i)].as_py()) for i in np.flatnonzero(step == 0)}
        self.copy = np.isin(self.ids, item[step == 0])
        for i in np.flatnonzero(self.copy):
            text = self.buffer[self.offsets[i]:self.offsets[i + 1]].tobytes()
            self.copy[i] = (int(self.ids[i]), sha256(text).digest()) in copies
        self.bits = {}
        for n in (1, 2):
            rows = np.flatnonzero(step == n)
            rows = rows[np.argsort(item[rows])]
            self.bits[n] = np.concatenate([np.zeros(0, bool), *(np.frombuffer(answers.column("bits")[int(i)].as_buffer(), bool) for i in rows)])

    def runs(self) -> Iterator[tuple[np.ndarray, ...]]:
        """Runs of heads, slice by slice, without later copies: position,
        number, piece and document."""
        for a, b in slices(self.offsets):
            if self.copy[a:b].all():
                continue
            at = self.offsets[a:b + 1] - self.offsets[a]
            start, count, piece, eights = least_pieces(self.buffer[self.offsets[a]:self.offsets[b]], at, self.length)
            doc = np.searchsorted(at, start, "right") - 1
            kept = ~self.copy[a:b][doc]
            yield start[kept], count[kept], piece[kept], doc[kept] + a, eights, self.offsets[a]

    def pieces(self) -> np.ndarray:
        return distinct(np.concatenate([np.zeros(0, np.uint64), *(distinct(r[2]) for r in self.runs())]))

    def heads(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprint, document and position of every head whose piece is
        found in more than one document."""
        runs = list(self.runs())
        piece, doc = (np.concatenate([np.zeros(0, k), *(r[i] for r in runs)]) for i, k in ((2, np.uint64), (3, np.int64)))
        order = np.argsort(piece, kind="stable")
        twice = np.flatnonzero((piece[order][1:] == piece[order][:-1]) & (doc[order][1:] != doc[order][:-1]))
        known = distinct(piece)
        shared = self.bits[1].copy()
        shared[np.searchsorted(known, piece[order][twice])] = True
        out = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        shifts = [*range(0, self.length - 8, 8), self.length - 8]
        for start, count, piece, doc, eights, base in runs:
            own = shared[np.searchsorted(known, piece)]
            start, count, doc = start[own], count[own], doc[own]
            at = np.repeat(start - (np.cumsum(count) - count), count) + np.arange(count.sum())
            out.append((_combine(eights, at, shifts), np.repeat(doc, count), at + base))
        head, doc, at = map(np.concatenate, zip(*out))
        return head, doc, at

    def first_owners(self, head: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Different heads in order, the smallest id that holds each, and the
        place of every head among them."""
        order = np.argsort(head)
        ordered = head[order]
        new = np.ones(len(head), bool)
        np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
        place = np.empty(len(head), np.int64)
        place[order] = np.cumsum(new) - 1
        first = np.flatnonzero(new)
        owner = np.minimum.reduceat(self.ids[doc][order], first) if len(first) else np.zeros(0, np.int64)
        return ordered[first], owner, place


def _ask_pieces(group: Group, buckets: int) -> Iterator[tuple[int, bytes, bytes, bytes]]:
    """Pieces by bucket; 32 bits below those that name the bucket are enough
    for a first choice."""
    pieces = group.pieces()
    cuts = _cuts(pieces, buckets)
    short = (pieces * np.uint64(buckets) >> np.uint64(32)).astype(np.uint32)
    for i in np.flatnonzero(np.diff(cuts)):
        yield int(i), short[cuts[i]:cuts[i + 1]].tobytes(), b"", b""


def _ask_heads(group: Group, buckets: int) -> Iterator[tuple[int, bytes, bytes, bytes]]:
    """Heads by bucket, with the smallest id of the group that holds each."""
    known, owner, _ = group.first_owners(*group.heads()[:2])
    cuts = _cuts(known, buckets)
    for i in np.flatnonzero(np.diff(cuts)):
        ids, which = np.unique(owner[cuts[i]:cuts[i + 1]], return_inverse=True)
        width = np.uint16 if len(ids) <= 1 << 16 else np.uint32
        yield int(i), known[cuts[i]:cuts[i + 1]].tobytes(), which.astype(width).tobytes(), ids.tobytes()


def _answer(table: pa.Table) -> pa.Table:
    """For pieces: is it asked for more than once?  For heads: does a smaller id hold it?"""
    step = table.column("step")[0].as_py()
    kind = np.uint32 if step == 1 else np.uint64
    keys = [np.frombuffer(x.as_buffer(), kind) for x in table.column("keys")]
    every = np.concatenate(keys)
    if step == 1:
        ordered = np.sort(every)
        found = np.isin(every, ordered[1:][ordered[1:] == ordered[:-1]])
    else:
        owner = []
        for key, which, ids in zip(keys, table.column("which"), table.column("ids")):
            ids = np.frombuffer(ids.as_buffer(), np.int64)
            owner.append(ids[np.frombuffer(which.as_buffer(), np.uint16 if len(ids) <= 1 << 16 else np.uint32)])
        owner = np.concatenate(owner)
        order = np.lexsort((owner, every))
        ordered = every[order]
        found = np.zeros(len(every), bool)
        found[order] = owner[order[np.searchsorted(ordered, ordered)]] < owner[order]
    cuts = np.cumsum([0, *map(len, keys)])
    return pa.table({"group": table.column("group"), "step": table.column("step"), "item": table.column("bucket"),
                     "bits": pa.array([found[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())})


def remove_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``(doc_id, n_bytes, kept, removed)`` of every row of ``documents``:
    the UTF-8 size of its text, the bytes that are left (binary) and the runs
    that went, an array of (start, length) in bytes.

    A byte goes if a string of ``length`` bytes around it (at least 24) also
    starts in a document with a smaller ``doc_id``.  Strings are judged on the
    input and never cross documents.  A NULL text counts as empty.  Rows that
    share a ``doc_id`` do not remove each other's text; a row without
    ``doc_id`` keeps its text and removes none.  Extra columns are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups, buckets = size // GROUP_BYTES + 1, 1 << (size // BUCKET_BYTES).bit_length()
    group = F.pmod(F.xxhash64("doc_id"), F.lit(groups)).alias("group")
    texts = rows.where("doc_id IS NOT NULL").select("doc_id", "text", group)

    digests = materialize(rows.where("doc_id IS NOT NULL").select("doc_id", F.sha2("text", 256).alias("digest")), "digests")
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first"))
    copies = spread_join(digests, firsts, ["digest"]).where("doc_id > first").select(
        group, F.lit(0).alias("step"), F.col("doc_id").alias("item"), F.unhex("digest").alias("bits"))
    answers = materialize(copies, "copies")

    def asking(step: int, ask):
        def work(table: pa.Table, known: pa.Table) -> pa.Table:
            asked = list(ask(Group(table, known, length), buckets)) if table.num_rows else []
            bucket, keys, which, ids = zip(*asked) if asked else ((), (), (), ())
            number = table.column("group")[0].as_py() if asked else 0
            return pa.table([pa.array(bucket, pa.int64()), pa.array([number] * len(bucket), pa.int64()), pa.array([step] * len(bucket), pa.int32()),
                             *(pa.array(x, pa.binary()) for x in (keys, which, ids))], ["bucket", "group", "step", "keys", "which", "ids"])
        return work

    for step, ask in ((1, _ask_pieces), (2, _ask_heads)):
        asked = texts.groupBy("group").cogroup(answers.groupBy("group")).applyInArrow(
            asking(step, ask), "bucket long, group long, step int, keys binary, which binary, ids binary")
        answers = answers.unionByName(materialize(asked.groupBy("bucket").applyInArrow(_answer, ANSWER), "repeats"))

    def cut(table: pa.Table, known: pa.Table) -> pa.Table:
        own = Group(table, known, length)
        head, doc, at = own.heads()
        _, owner, place = own.first_owners(head, doc)
        gone = at[(own.ids[doc] > owner[place]) | own.bits[2][place]]
        edge = np.zeros(len(own.buffer) + 1, np.int32)
        edge[gone] += 1
        edge[gone + length] -= 1
        size = np.diff(own.offsets)
        lost = (np.cumsum(edge[:-1]) > 0) | np.repeat(own.copy & (size >= length), size)
        begins, ends = lost.copy(), lost.copy()
        begins[1:] &= ~lost[:-1]
        ends[:-1] &= ~lost[1:]
        inner = own.offsets[1:-1][(own.offsets[1:-1] > 0) & (own.offsets[1:-1] < len(lost))]
        begins[inner], ends[inner - 1] = lost[inner], lost[inner - 1]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        cuts = np.searchsorted(start, own.offsets)
        base = np.repeat(own.offsets[:-1], np.diff(cuts))
        spans = pa.StructArray.from_arrays([pa.array(start - base), pa.array(end - start)], fields=list(SPAN))
        kept = np.concatenate([[0], np.cumsum(~lost)])[own.offsets]
        return pa.table({
            "doc_id": table.column("doc_id"), "n_bytes": size,
            "kept": pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(kept.astype(np.int32)), pa.py_buffer(own.buffer[~lost])]),
            "removed": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), spans)})

    schema = "doc_id long, n_bytes long, kept binary, removed array<struct<start: long, length: long>>"
    cleaned = texts.groupBy("group").cogroup(answers.groupBy("group")).applyInArrow(
        lambda table, known: cut(table, known) if table.num_rows else table.schema.empty_table(), schema)
    nameless = rows.where("doc_id IS NULL").select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.col("text").cast("binary").alias("kept"),
        F.lit(None).cast("array<struct<start: long, length: long>>").alias("removed"))
    return cleaned.unionByName(nameless.withColumn("removed", F.coalesce("removed", F.expr("array()"))))
