"""Repair of conversations whose turns are lost, repeated, cut off or mislabelled.

A sound conversation is an optional system turn and then one or more pairs of a
user and an assistant turn.  The cheapest edits that lead there are found by
aligning the turns to alternating target strings of every feasible length
(Wagner-Fischer), each within the band of the table that can still beat the best
cost so far (Ukkonen).

Conversations are cut into pieces of bounded length, aligned apart from each role
that may come before the piece to each it may end with.  What is left per piece is
a few costs and edit strings, from which the best way through the whole
conversation follows, so one very long conversation is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cablake.runtime import materialize

# Costs of the edits; a cut-off turn that stays adds CUT_OFF.
RENAME, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
# Turns aligned at once.
PIECE_TURNS = 64
WHITE_SPACE = " \t\n\v\f\r"

# A turn is one letter: the initial of its role (o for any that fits nowhere), a
# capital if the turn is cut off, or x if it must be deleted.
FORCED, NO_ROLE = "x", "o"


def align(turns: str, target: str, limit: int) -> tuple[int, str] | None:
    """The cheapest edits that turn ``turns`` into the roles of ``target``, as
    their cost and initials (Delete, Insert, Keep, Rerole); of equally cheap ones
    the first in alphabetical order.  None if they cost more than ``limit``.
    Inserted turns come before a given one, never at the end."""
    n, m = len(turns), len(target)
    deleted = max(n - m, turns.count(FORCED))
    spare = limit - DELETE * deleted - INSERT * (deleted - n + m)
    if spare < 0:
        return None
    # Each further deletion needs a further insertion.
    most_deleted = deleted + spare // (DELETE + INSERT)
    most_inserted = most_deleted - n + m
    never = limit + 1
    cost = [[never] * (m + 2) for _ in range(n + 1)]
    cost[n][m] = 0

    def match(i: int, j: int) -> tuple[int, str]:
        turn = turns[i]
        if j == m or turn == FORCED:
            return never, ""
        extra = CUT_OFF if turn.isupper() else 0
        if turn.lower() == target[j]:
            return extra, "K"
        return (never, "") if target[j] == "s" else (RENAME + extra, "R")

    for i in range(n - 1, -1, -1):
        row, below = cost[i], cost[i + 1]
        for j in range(min(m, i + most_inserted), max(0, i - most_deleted) - 1, -1):
            insert = INSERT + row[j + 1] if j < m and target[j] != "s" else never
            row[j] = min(DELETE + below[j], insert, match(i, j)[0] + below[j + 1])
    if cost[0][0] > limit:
        return None
    i = j = 0
    edits = []
    while i < n:
        if cost[i][j] == DELETE + cost[i + 1][j]:
            edits.append("D")
            i += 1
        elif j < m and target[j] != "s" and cost[i][j] == INSERT + cost[i][j + 1]:
            edits.append("I")
            j += 1
        else:
            edits.append(match(i, j)[1])
            i, j = i + 1, j + 1
    return cost[0][0], "".join(edits)


@lru_cache(maxsize=1 << 16)
def align_piece(turns: str) -> list[tuple[str, str, int, str]]:
    """The cheapest edits of a piece for every role before it ("" at the start
    of a conversation) and every role it can end with: (before, last, cost, edits)."""
    usable = len(turns) - turns.count(FORCED)
    # Deleting all turns and inserting two leads from any role to any other.
    worst = DELETE * len(turns) + 2 * INSERT
    lengths = sorted(range(usable + (worst - DELETE * (len(turns) - usable)) // INSERT + 1), key=lambda m: abs(m - usable))
    found = []
    for before in NEXT:
        best: dict[str, tuple[int, str]] = {}
        for length in lengths:
            for head in ("", "s") if not before and length else ("",):
                roles = NEXT[head or before]
                target = head + (roles + NEXT[roles]) * ((length + 1) // 2)
                target = target[:length]
                last = target[-1:] or before
                known = best.get(last, (worst, "~"))
                best[last] = min(known, align(turns, target, known[0]) or known)
        found += [(before, last, *plan) for last, plan in best.items() if plan[1] != "~"]
    return found


# A way through a piece, and a piece of a conversation with its place among all pieces.
WAYS = "ways array<struct<before: string, last: string, cost: long, edits: string>>"
PIECE = ("part long, number long, blank long, duplicate long, truncated long, illegal long, turn_ids long, "
         f"first_role string, last_role string, first_turn long, last_turn long, {WAYS}")
TURNS = "turns array<struct<turn: long, role: string, text: string>>"
STEPS = "steps array<struct<part: long, number: long, before: string, start: long, edits: string>>"
AUDIT = f"gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, {STEPS}"
REPAIRED = "position long, edit string, turn long, role string, text string"


def _legal(before: str, after: str) -> bool:
    return before + after in ("su", "ua", "au")


def _piece(turns: list[dict[str, Any]], same: list[bool]) -> dict[str, Any]:
    """Facts and ways of some successive turns; ``same`` marks those that repeat
    the turn before them."""
    letters = []
    facts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    for turn, copy in zip(turns, same):
        said = turn["text"].rstrip(WHITE_SPACE)
        fault = "blank" if not said else "duplicate" if copy or turn["said_before"] else "truncated" if said[-1] not in ".!?" else ""
        if fault:
            facts[fault] += 1
        letter = turn["role"][:1] if turn["role"][:1] in ("s", "u", "a") else NO_ROLE
        letters.append(FORCED if fault in ("blank", "duplicate") else letter.upper() if fault else letter)
    initials = [turn["role"][:1] for turn in turns]
    ids = [turn["turn"] for turn in turns if turn["turn"] is not None]
    ways = [dict(zip(("before", "last", "cost", "edits"), way)) for way in align_piece("".join(letters))]
    return facts | {
        "conv_id": turns[0]["conv_id"], "illegal": sum(not _legal(*pair) for pair in zip(initials, initials[1:])),
        "turn_ids": len(set(ids)), "first_role": initials[0], "last_role": initials[-1],
        "first_turn": min(ids, default=None), "last_turn": max(ids, default=None), "ways": ways, "turns": [{"turn": t["turn"], "role": t["role"], "text": t["text"]} for t in turns]}


def _cut(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Cut sorted turns into pieces.  Tasks hold ranges in order, so task and
    number order the pieces of all conversations."""
    part, number, last, held, same = TaskContext.get().partitionId(), 0, None, [], []
    for batch in batches:
        pieces = []
        for turn in batch.to_pylist():
            if held and (len(held) == PIECE_TURNS or held[0]["conv_id"] != turn["conv_id"]):
                pieces.append(_piece(held, same) | {"part": part, "number": number})
                number, held, same = number + 1, [], []
            same.append(turn == last)
            held.append(turn)
            last = turn
        yield pa.RecordBatch.from_pylist(pieces, schema)
    if held:
        yield pa.RecordBatch.from_pylist([_piece(held, same) | {"part": part, "number": number}], schema)


def _join_up(pieces: list[dict[str, Any]]) -> dict[str, Any]:
    """The facts of a whole conversation and the cheapest way through its pieces."""
    end = {"": (0, ""), "a": (0, ""), "u": (INSERT, "I"), "s": (2 * INSERT, "II")}
    onward = [{role: cost for role, (cost, _) in end.items()}]
    for piece in reversed(pieces):
        costs: dict[str, int] = {}
        for way in piece["ways"]:
            total = way["cost"] + onward[-1][way["last"]]
            costs[way["before"]] = min(total, costs.get(way["before"], total))
        onward.append(costs)
    onward.reverse()
    role, length, steps = "", 0, []
    for piece, here, after in zip(pieces, onward, onward[1:]):
        # No edits of a piece begin with all of another's, so the first in order is the first of the whole.
        best = min((way for way in piece["ways"] if way["before"] == role and way["cost"] + after[way["last"]] == here[role]),
                   key=lambda way: way["edits"])
        steps.append({"part": piece["part"], "number": piece["number"], "before": role, "start": length, "edits": best["edits"]})
        length += len(best["edits"]) - best["edits"].count("D")
        role = best["last"]
    steps[-1]["edits"] += end[role][1]
    neighbours = list(zip(pieces, pieces[1:]))
    ids = [t for piece in pieces for t in (piece["first_turn"], piece["last_turn"]) if t is not None]
    shared = sum(b["first_turn"] is not None and a["last_turn"] == b["first_turn"] for a, b in neighbours)
    distinct = sum(piece["turn_ids"] for piece in pieces) - shared
    return {name: sum(piece[name] for piece in pieces) for name in ("blank", "duplicate", "truncated")} | {
        "gaps": max(ids) - min(ids) + 1 - distinct if ids else 0,
        "illegal": sum(piece["illegal"] for piece in pieces) + sum(not _legal(a["last_role"], b["first_role"]) for a, b in neighbours),
        "cost": onward[0][""], "audit": "".join(step["edits"] for step in steps), "steps": steps}


def _apply(piece: dict[str, Any]) -> Iterator[dict[str, Any]]:
    """The turns that the edits of a piece leave."""
    given, role, position = iter(piece["turns"]), piece["before"], piece["start"]
    for edit in piece["edits"]:
        turn = {"turn": None, "role": "", "text": ""} if edit == "I" else next(given)
        if edit == "D":
            continue
        role = turn["role"][:1] if edit == "K" else NEXT[role]
        position += 1
        yield turn | {"conv_id": piece["conv_id"], "position": position, "edit": edit,
                      "role": turn["role"] if edit == "K" else ROLES[role]}


def _map_rows(df: DataFrame, make: Callable[[dict[str, Any]], Iterable[dict[str, Any]]], columns: str) -> DataFrame:
    """Turn each row of ``df`` into rows of ``conv_id`` and ``columns``."""
    schema = StructType([df.schema["conv_id"], *StructType.fromDDL(columns)])
    arrow = to_arrow_schema(schema)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([row for given in batch.to_pylist() for row in make(given)], arrow)

    return df.mapInArrow(convert, schema)


def repair(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find the faults of every conversation and the cheapest edits that mend it.

    Takes ``conv_id``, ``turn`` (a whole number), ``role`` and ``text``; other
    columns are left out.  Turns are taken in order of ``turn``, NULL first, then
    of role and text.  A turn is blank if it has only white space, else duplicate if
    its role and text came before, else truncated if it does not end in one of
    ``.!?``.  Blank and duplicate turns are deleted.

    Returns two tables.  The first has a row per conversation: ``gaps`` (turn
    numbers missing between the smallest and the largest), ``blank``,
    ``duplicate``, ``truncated``, ``illegal`` (neighbouring roles that may not
    follow each other), ``cost`` and ``audit``, the initials of the edits in order
    (of equally cheap ones the first in alphabetical order).  The second has the
    turns that are left or inserted: ``conv_id``, ``position`` from 1, ``edit``,
    ``turn``, ``role``, ``text``.

    NULL as role or text counts as one space.  Rows without ``conv_id`` belong to
    no conversation and are left out.  A conversation with nothing to keep has a
    row in the first table only.
    """
    given = conversations.where("conv_id IS NOT NULL").select(
        "conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    said = ["conv_id", "role", F.sha2("text", 256).alias("said")]
    order = F.coalesce("turn", F.lit(-2**63))
    # Stored, so that Spark knows its size and broadcasts it only if small.
    again = materialize(given.select(*said, order.alias("at")).groupBy("conv_id", "role", "said").agg(
        F.min("at").alias("first_at"), F.max("at").alias("last_at")).where("first_at < last_at").drop("last_at"), "said-again")
    marked = given.withColumn("said", said[2]).join(again, ["conv_id", "role", "said"], "left").select(
        "conv_id", "turn", "role", "text", F.coalesce(order > F.col("first_at"), F.lit(False)).alias("said_before"))
    keys = ["conv_id", "turn", "role", "text"]
    ordered = marked.repartitionByRange(*keys).sortWithinPartitions(*keys)
    schema = StructType([given.schema["conv_id"], *StructType.fromDDL(f"{PIECE}, {TURNS}")])
    arrow = to_arrow_schema(schema)
    pieces = materialize(ordered.mapInArrow(lambda batches: _cut(batches, arrow), schema), "conversation-pieces")

    facts = F.struct(*(c for c in pieces.columns if c not in ("conv_id", "turns")))
    whole = pieces.groupBy("conv_id").agg(F.array_sort(F.collect_list(facts)).alias("pieces"))
    audits = materialize(_map_rows(whole, lambda row: [{"conv_id": row["conv_id"]} | _join_up(row["pieces"])], AUDIT), "conversation-audits")
    steps = audits.select("conv_id", F.inline("steps"))
    turns = _map_rows(pieces.select("conv_id", "part", "number", "turns").join(steps, ["conv_id", "part", "number"]), _apply, REPAIRED)
    return audits.drop("steps"), turns
