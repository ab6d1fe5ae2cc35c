"""Removal of multi-line passages that repeat across documents.

Every two neighbouring lines that hold more than white space make a pair, with the blank
lines between them.  A passage of two lines or more repeats exactly if all its
pairs do, so the repeated pairs together cover every repeated passage from its
first line to its last, whatever stands around it.  Pairs that occur more than
once are removed but for the first occurrence, after their bytes were compared.

All work is in DataFrame expressions.  Only hashes and ids of pairs are
grouped; of the text, only repeated pairs are compared, each different pair
once per task that holds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cablake.operators.skew import spread_join
from cablake.runtime import materialize


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _pairs(text: Column) -> Column:
    """The pairs of a text: an array of (first line, number of lines, hash)."""
    hashes = F.transform(_lines(text), lambda line: F.when(line.rlike(r"\S"), F.xxhash64(line)).otherwise(F.lit(0)))

    # transform over an array of one array binds that array, so that it is computed once.
    def pair_up(hashes: Column) -> Column:
        filled = F.filter(F.transform(hashes, lambda h, i: F.when(h != 0, i)), lambda i: i.isNotNull())
        return F.flatten(F.transform(F.array(filled), lambda filled: F.transform(
            F.slice(filled, 2, F.size(filled)), lambda end, k: pair(hashes, F.get(filled, k), end))))

    def pair(hashes: Column, start: Column, end: Column) -> Column:
        lines = end - start + 1
        return F.struct(start.alias("line"), lines.alias("lines"), F.xxhash64(F.slice(hashes, start + 1, lines)).alias("hash"))

    return F.flatten(F.transform(F.array(hashes), pair_up))


def _with_pieces(text: Column, pairs: Column) -> Column:
    """``pairs`` of a text, each with its own lines as ``piece``."""

    def piece(lines: Column, pair: Column) -> Column:
        own = F.array_join(F.slice(lines, pair["line"] + 1, pair["lines"]), "\n")
        return F.struct(pair["line"].alias("line"), pair["lines"].alias("lines"), pair["hash"].alias("hash"), own.alias("piece"))

    return F.flatten(F.transform(F.array(_lines(text)), lambda lines: F.transform(pairs, lambda pair: piece(lines, pair))))


def _end_before(dropped: Column, k: Column) -> Column:
    """The line after the pair before the ``k``-th of ``dropped``."""
    before = F.get(dropped, k - 1)
    return F.coalesce(before["line"] + before["lines"], F.lit(0))


def _without(text: Column, dropped: Column) -> Column:
    """The text without the lines of ``dropped``, an ordered array of pairs,
    of which neighbours may share a line."""

    def between(lines: Column, k: Column) -> Column:
        start = _end_before(dropped, k)
        end = F.coalesce(F.get(dropped, k)["line"], F.size(lines))
        return F.slice(lines, start + 1, F.greatest(end - start, F.lit(0)))

    gaps = F.sequence(F.lit(0), F.size(dropped))
    kept = F.transform(F.array(_lines(text)), lambda lines: F.flatten(F.transform(gaps, lambda k: between(lines, k))))
    return F.array_join(F.flatten(kept), "\n")


def _count_lines(dropped: Column) -> Column:
    own = F.transform(dropped, lambda pair, k: pair["line"] + pair["lines"] - F.greatest(pair["line"], _end_before(dropped, k)))
    return F.aggregate(own, F.lit(0), lambda total, n: total + n)


def dedup_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with later copies of repeated multi-line passages removed.

    Adds ``removed_lines`` (int) to the columns of ``documents``, replacing a
    column of that name; ``text`` is what is left, its lines joined as before.
    The first occurrence of two neighbouring lines, in the smallest ``doc_id``
    and there the earliest, removes the later ones; copies that overlap it stay.
    Passages are judged on the input.  A document without repeated passages
    keeps its text unchanged.

    A NULL text stays NULL.  A row without ``doc_id`` stays unchanged and is
    no source of copies.  Rows that repeat a ``doc_id`` and its text count as
    one document; other rows of the same ``doc_id`` are told apart by their
    text.  Extra columns pass through, whatever their names.
    """
    texts = documents.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        "doc_id", "text", F.xxhash64("text").alias("text_hash"))
    found = texts.select("doc_id", "text_hash", F.explode(_pairs(F.col("text"))).alias("pair"))
    pairs = materialize(found.select("doc_id", "text_hash", "pair.*"), "line-pairs")
    frequent = pairs.groupBy("hash").count().where("count > 1").select("hash")
    repeated = materialize(spread_join(pairs, frequent, ["hash"]), "repeated-pairs")

    # Byte comparison: of each different text, the first place is kept.
    by_document = F.collect_list(F.struct("line", "lines", "hash"))
    pairs_of = repeated.groupBy("doc_id", "text_hash").agg(by_document.alias("pairs"))
    # A sort-merge join of the texts holds neither side in memory, however much repeats.
    pieces = texts.join(pairs_of.hint("merge"), ["doc_id", "text_hash"])
    pieces = pieces.select("doc_id", "text_hash", F.explode(_with_pieces(F.col("text"), F.col("pairs"))).alias("pair")).select(
        F.struct("doc_id", "text_hash", "pair.line", "pair.lines").alias("place"), "pair.hash", "pair.piece")
    first = pieces.groupBy("hash", "piece").agg(F.min("place").alias("place")).select("hash", "place.*")
    # Among equal lines, the next pair can be the same and begin within the first.
    kept = first.select("doc_id", "text_hash", "hash", F.explode(F.array("line", F.expr("line + lines - 1"))).alias("line"))
    later = repeated.join(kept, ["doc_id", "text_hash", "hash", "line"], "left_anti")
    dropped = later.groupBy("doc_id", "text_hash").agg(
        F.array_sort(F.collect_set(F.struct("line", "lines"))).alias("dropped"))

    same = (documents["doc_id"] == dropped["doc_id"]) & (F.xxhash64(documents["text"]) == dropped["text_hash"])
    spans = dropped["dropped"]
    text = F.when(spans.isNull(), documents["text"]).otherwise(_without(documents["text"], spans)).alias("text")
    removed = F.coalesce(_count_lines(spans), F.lit(0)).alias("removed_lines")
    columns = [text if c == "text" else documents[c] for c in documents.columns if c != "removed_lines"]
    return documents.join(dropped.hint("merge"), same, "left").select(*columns, removed)
