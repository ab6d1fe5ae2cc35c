"""Conversation repair against all ways to edit short conversations.  The turns
are made up and damaged for the tests."""

from __future__ import annotations

import random
import re
from itertools import product

import pytest

from cablake.llm import conversations

LETTER = {"s": "system", "u": "user", "a": "assistant"}


def by_hand(turns):
    """Try every edit of every turn, with up to two turns inserted before each
    and at the end."""
    best = None
    options = []
    seen = set()
    for role, text in turns:
        said, last = text.strip(), text.strip()[-1:]
        forced = not said or (role, text) in seen
        seen.add((role, text))
        extra = 0 if last in ".!?" else 5
        options.append([("D", 2, None)] if forced else [("D", 2, None), ("K", extra, role[:1]), ("R", 1 + extra, "u"), ("R", 1 + extra, "a")])
    for inserted in product(range(2), repeat=len(turns) + 1):
        for chosen in product(*options):
            roles, audit, cost = "", "", 0
            for n, edit in zip(inserted, [*chosen, None]):
                for _ in range(n):
                    roles += "a" if roles[-1:] == "u" else "u"
                    audit, cost = audit + "I", cost + 5
                if edit:
                    roles, audit, cost = roles + (edit[2] or ""), audit + edit[0], cost + edit[1]
            if re.fullmatch("(s?(ua)+)?", roles) and (best is None or (cost, audit) < best):
                best = cost, audit
    return best


@pytest.mark.parametrize("piece_turns", [2, 64])
def test_cheapest_edits(spark, monkeypatch, piece_turns):
    monkeypatch.setattr(conversations, "PIECE_TURNS", piece_turns)
    rng = random.Random(5)
    texts = ["Yes.", "No!", "Why?", "cut off", " ", "Fine."]
    given = {c: [(rng.choice(["system", "user", "assistant", "user", "tool"]), rng.choice(texts)) for _ in range(rng.randint(1, 5))]
             for c in range(60)}
    rows = [(c, t, role, text, "x") for c, turns in given.items() for t, (role, text) in enumerate(turns)]
    audits, turns = conversations.repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edit string"))
    found = {r["conv_id"]: (r["cost"], r["audit"]) for r in audits.collect()}
    assert found == {c: by_hand(turns) for c, turns in given.items()}
    kept = {}
    for row in sorted(turns.collect(), key=lambda r: (r["conv_id"], r["position"])):
        kept.setdefault(row["conv_id"], []).append(row)
    for c, edits in found.items():
        left = kept.get(c, [])
        assert [r["position"] for r in left] == list(range(1, len(left) + 1))
        assert "".join(r["edit"] for r in left) == edits[1].replace("D", "")
        assert re.fullmatch("(s?(ua)+)?", "".join(r["role"][0] for r in left))


def test_faults_of_odd_rows(spark):
    rows = [(1, 5, "assistant", "Two."), (1, 2, "user", "One."), (1, None, None, None), (1, 5, "assistant", "Two."), (1, 7, "user", "Two"),
            (2, 1, "user", ""), (3, None, "user", "Alone."), (None, 1, "user", "Nobody's.")]
    audits, turns = conversations.repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {tuple(r) for r in audits.collect()} == {
        (1, 3, 1, 1, 1, 2, 6, "DKKDD"), (2, 0, 1, 0, 0, 0, 2, "D"), (3, 0, 0, 0, 0, 0, 2, "D")}
    assert {tuple(r) for r in turns.collect()} == {(1, 1, "K", 2, "user", "One."), (1, 2, "K", 5, "assistant", "Two.")}
    audits, turns = conversations.repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert audits.count() == turns.count() == 0


def test_a_very_long_conversation_is_spread(spark):
    rows = spark.range(30_000).selectExpr("1L AS conv_id", "id AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role",
                                          "concat('Turn ', id, IF(id % 1000 = 7, '', '.')) AS text")
    audits, turns = conversations.repair(rows)
    audit = audits.collect()[0]
    assert (audit["truncated"], audit["illegal"], audit["gaps"], len(audit["audit"])) == (30, 0, 0, 30_000)
    # Each cut-off turn goes with a neighbour.
    assert audit["cost"] == 30 * 4 and turns.count() == 30_000 - 60
