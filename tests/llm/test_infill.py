"""Fill-in-the-middle samples against a plain split into lines."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from cablake.llm import infill


def by_hand(doc_id, text):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    chance = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted(h % (len(lines) + 1) for h in chance[:2])
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    if chance[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_samples(spark):
    rng = random.Random(3)
    texts = ["", None, "one", "\n", "\n\n", "a\r\nb", "x <M> y\nz", "é\n😀\n"]
    texts += ["".join(rng.choices("ab é\n😀", k=rng.choice([5, 60, 9000]))) for _ in range(80)]
    texts += [("the same line\n" * 30 + "\n") * 900, "x" * 300_000]
    rows = [(i, text, "s", 1) for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows + rows[:9], "doc_id long, text string, sample string, lines int")
    samples = infill.fill_in_middle(documents).withColumn("back", infill.restore(F.col("sample"), F.col("form"))).collect()
    assert len(samples) == len(rows) + 9 and len({r["form"] for r in samples}) == 3
    for row in samples:
        text = texts[row["doc_id"]] or ""
        assert tuple(row)[1:] == (*by_hand(row["doc_id"], text), text)
    assert infill.fill_in_middle(documents.limit(0)).count() == 0
    assert {r["form"] for r in infill.fill_in_middle(documents, share=0).collect()} == {"plain"}


def test_shared_text_falls_into_shared_chunks():
    shared = random.Random(1).randbytes(50_000)

    def chunks(data):
        ends = infill.chunk_ends(data)
        return {data[a:b] for a, b in zip([0, *ends], ends)}

    one, other = chunks(b"abc" * 40 + shared), chunks(b"another beginning" + shared)
    assert len(one & other) >= len(one) - 2 > 10


def test_full_memo_starts_anew():
    memo = infill.ChunkMemo(limit=10)
    assert [memo.summary(c) for c in (b"a\nb\n", "é\n".encode() * 3, b"a\nb\n")] == [(2, 4), (3, 6), (2, 4)]
    assert memo.held == 4
