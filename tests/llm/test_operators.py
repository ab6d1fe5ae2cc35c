"""Operators on training text against brute force, on small made-up rows that
include NULLs, empty texts, repeated rows and columns with clashing names."""

from __future__ import annotations

import os
import random
import re
import uuid
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cablake.llm import decontaminate, jobs, language_model, licenses, line_dedup, packing, quality, sharding, simhash, substring_dedup, top_k
from cablake.llm.text import hash_words, split_words, text_buffer
from cablake.runtime import checkpoint_dir

COLUMNS = "doc_id long, text string, lang string, shard int, text_hash string, removed_lines string, _part string"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n))


def docs(spark, rows):
    """Documents with further columns whose names operators also use."""
    return spark.createDataFrame([(i, t, "en", 7, "x", "y", "z") for i, t in rows], COLUMNS)


ODD = [(None, words(1, 80)), (1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, words(2, 60)), (5, words(2, 60)), (6, words(2, 60)),
       (7, words(3, 4000)), (8, "Ünï ✓ \x00 " + words(4, 30)), (9, words(1, 80))]


def test_words_are_split_at_ascii_white_space():
    texts = ["The cat\tsat", None, "", " x the", "  THE  "]
    found = split_words(*text_buffer(pa.array(texts)))
    assert np.diff(found.first).tolist() == [3, 0, 0, 2, 1]
    the = hash_words(["the"])[0]
    assert [i for i, h in enumerate(found.hash) if h == the] == [0, 4, 5]


def test_line_dedup(spark):
    shared = "\n".join(words(i, 6) for i in range(100, 130))
    own = ["\n".join(words(1000 * d + i, 6) for i in range(12)) for d in range(4)]
    rows = [(1, own[0] + "\n" + shared), (2, shared + "\n" + own[1]), (3, own[2]), *[(i + 10, t) for i, t in enumerate([None, "", "a\n\nb"])], (None, shared)]
    found = {r["doc_id"]: r for r in line_dedup.dedup_lines(docs(spark, rows)).collect()}
    assert found[1]["text"] == rows[0][1] and found[3]["text"] == own[2] and found[None]["text"] == shared
    assert found[2]["text"].endswith(own[1]) and found[2]["removed_lines"] >= 20
    assert len(found[2]["text"].split("\n")) + found[2]["removed_lines"] == 42
    assert [found[i]["text"] for i in (10, 11, 12)] == [None, "", "a\n\nb"] and found[1]["lang"] == "en"
    assert line_dedup.dedup_lines(docs(spark, [])).count() == 0


def test_single_repeated_lines_stay(spark):
    texts = [f"same line{blank}y{i}" for blank in ("\r\n\r\n", "\n\t\n", "\n \x0b\n\n") for i in range(2)]
    found = line_dedup.dedup_lines(docs(spark, list(enumerate(texts)))).collect()
    assert sorted(r["text"] for r in found) == sorted(texts)


@pytest.mark.parametrize("gap", ["\n", "\n\n"])
def test_line_dedup_finds_short_passages_between_other_lines(spark, gap):
    passages = {n * 100 + i: gap.join(words(20_000 + n * 1000 + i * 10 + k, 9) for k in range(n)) for n in (2, 3, 4, 5) for i in range(20)}
    around = lambda seed, text: (words(seed, 9) + gap, text, gap + words(seed + 1, 9))
    first = [(i, "".join(around(40_000 + 2 * i, text))) for i, text in passages.items()]
    later = {i + 1000: around(50_000 + 2 * i, text) for i, text in passages.items()}
    found = {r["doc_id"]: r for r in line_dedup.dedup_lines(docs(spark, first + [(i, "".join(t)) for i, t in later.items()])).collect()}
    assert all(found[i]["text"] == text and found[i]["removed_lines"] == 0 for i, text in first)
    for i, (before, text, after) in later.items():
        assert found[i]["text"] == before + after[1:] and found[i]["removed_lines"] == text.count("\n") + 1


def test_line_dedup_keeps_the_first_of_equal_lines(spark):
    rows = [(1, "a\na\na"), (2, "b\nb\nb\nb\nc"), (3, "x\na\na\na")]
    found = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in line_dedup.dedup_lines(docs(spark, rows)).collect()}
    assert found == {1: ("a\na\na", 0), 2: ("b\nb\nc", 2), 3: ("x", 3)}


def test_substring_dedup_matches_brute_force(spark):
    passage = words(50, 30)
    rows = ODD + [(20, words(51, 20) + passage + words(52, 20)), (21, passage), (22, "q" * 300), (23, "q" * 200 + passage[:60]),
                  (24, passage), (24, words(53, 40)), (25, words(53, 40))]
    seen: dict[bytes, int] = {}
    for i, text in rows:
        raw = (text or "").encode()
        for at in range(len(raw) - 49 if i is not None else 0):
            seen[raw[at:at + 50]] = min(i, seen.get(raw[at:at + 50], i))
    wanted = []
    for i, text in rows:
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for at in range(len(raw) - 49 if i is not None else 0):
            if seen[raw[at:at + 50]] < i:
                gone[at:at + 50] = True
        wanted.append((str(i), len(raw), np.frombuffer(raw, np.uint8)[~gone].tobytes()))
    found = substring_dedup.remove_repeats(docs(spark, rows)).collect()
    assert sorted((str(r["doc_id"]), r["n_bytes"], bytes(r["kept"])) for r in found) == sorted(wanted)
    assert substring_dedup.remove_repeats(docs(spark, [])).count() == 0


def test_top_products_match_brute_force(spark):
    rng = np.random.default_rng(0)
    rows = [(i, rng.integers(-3, 4, 6).astype(float).tolist()) for i in range(300)]
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, [2.0]), (905, [])]
    vectors = spark.createDataFrame(rows + odd, "id long, vector array<double>")
    found = top_k.top_products(vectors, vectors.where("id % 20 = 0"), 7).collect()
    full = {i: np.pad(v, (0, 6 - len(v))) for i, v in rows + odd[4:]}
    for query in range(0, 300, 20):
        scores = sorted((-float(full[query] @ v), i) for i, v in full.items() if i != query)[:7]
        assert [(-r["score"], r["id"]) for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == query] == scores
    few = vectors.where("id in (0, 1, 2)")
    assert top_k.top_products(few, few.where("id = 0"), 7).count() == 2
    assert top_k.top_products(vectors.where("false"), vectors, 7).count() == 0


def test_a_repeated_query_is_answered_once(spark):
    rows = [(i, [float(i)]) for i in range(10)]
    vectors = spark.createDataFrame(rows, "id long, vector array<double>")
    queries = spark.createDataFrame([rows[1], rows[1], (1, [2.0])], "id long, vector array<double>")
    assert sorted((r["rank"], r["score"]) for r in top_k.top_products(vectors, queries, 3).collect()) == [(1, 9.0), (2, 8.0), (3, 7.0)]


def test_blocks_meet_only_where_lengths_can_reach(spark, monkeypatch):
    rng = np.random.default_rng(2)
    # A few long vectors win every query, so most blocks of short ones are of no use.
    rows = [(i, (rng.random(6) * (20 if i % 10 == 0 else 1)).tolist()) for i in range(200)]
    vectors = spark.createDataFrame(rows + [rows[7]] * 5, "id long, vector array<double>")
    whole = top_k.top_products(vectors, vectors.where("id % 5 = 0"), 3).collect()
    fetched, partners = [], []
    to_arrow, meet = type(vectors).toArrow, top_k._partners

    def fetch(df):
        table = to_arrow(df)
        fetched.append(table.num_rows)
        return table

    def note(*edges):
        partners.append(meet(*edges))
        return partners[-1]

    monkeypatch.setattr(type(vectors), "toArrow", fetch)
    monkeypatch.setattr(top_k, "_partners", note)
    monkeypatch.setattr(top_k, "BLOCK_VALUES", 60)
    monkeypatch.setattr(top_k, "HEAD_ROWS", 8)
    found = top_k.top_products(vectors, vectors.where("id % 5 = 0"), 3).collect()
    assert sorted(found) == sorted(whole) and len(whole) == 120
    # Only the longest vectors reach the driver, no query does.
    assert fetched == [8]
    met = partners[0].values()
    assert len(met) > 10 and sum(x == 0 for x in met) > len(met) / 2


def test_license_notices(spark):
    notice = "Permission is hereby granted, free of charge, to any person"
    rows = ODD + [(30, words(60, 50) + " Released under the MIT License. " + words(61, 9)), (31, dict(licenses.TEMPLATES)["CC-BY-SA-4.0"] + " " + licenses.TEMPLATES[0][1]), (32, notice)]
    found = {(r["doc_id"], r["license"]) for r in licenses.find_licenses(docs(spark, rows)).collect()}
    assert found == {(30, "MIT"), (31, "CC-BY-SA-4.0"), (31, "Apache-2.0")}
    changed = dict(licenses.TEMPLATES)["MIT"].replace("obtaining", "getting").replace("publish,", "print,")
    assert [r["license"] for r in licenses.find_licenses(docs(spark, [(1, words(62, 99) + " " + changed)])).collect()] == ["MIT"]


@pytest.mark.parametrize("mark", ["# ", " * ", "// ", ";; ", "-- "])
def test_license_headers_in_comments(spark, mark):
    headers = [(i, name, text) for i, (name, text) in enumerate(licenses.TEMPLATES) if len(text) > 120]
    comment = lambda text: "\n".join(mark + " ".join(text.split()[i:i + 9]) for i in range(0, len(text.split()), 9))
    rows = [(i, "import os\n" + comment(text) + "\n" + words(i, 20)) for i, _, text in headers]
    found = {(r["doc_id"], r["license"]): r for r in licenses.find_licenses(docs(spark, rows)).collect()}
    assert set(found) == {(i, name) for i, name, _ in headers}
    assert {r["start_word"] for r in found.values()} == {3} and {r["containment"] for r in found.values()} == {1.0}


def test_edited_notices_are_found_as_often_as_an_exact_comparison_finds_them(spark):
    shingles = lambda text: {tuple(w[i:i + 5]) for w in [re.sub(r"[!-/:-@[-`{-~]", " ", text).lower().split()] for i in range(len(w) - 4)}
    rng, rows, wanted = random.Random(6), [], set()
    for i in range(30 * len(licenses.TEMPLATES)):
        text = licenses.TEMPLATES[i % len(licenses.TEMPLATES)][1].split()
        for _ in range(rng.randint(0, 3)):
            text[rng.randrange(len(text))] = "edited"
        rows.append((i, f"{words(i, 40)} {' '.join(text)} {words(i + 9999, 40)}"))
        own = shingles(rows[-1][1])
        wanted |= {(i, name) for name, notice in licenses.TEMPLATES if (s := shingles(notice)) and len(s & own) >= 0.8 * len(s)}
    found = {(r["doc_id"], r["license"]) for r in licenses.find_licenses(docs(spark, rows)).collect()}
    assert found <= wanted and len(found) >= 0.9 * len(wanted) and {name for _, name in wanted} == {name for name, _ in licenses.TEMPLATES}


def test_license_notices_with_other_punctuation(spark):
    rows = [(1, "Released under the MIT License"), (2, "(released under the \u201cMIT\u201d License)"), (3, "Licensed under the Apache License, Version 2.0;"),
            (4, "Licensed under the\u00a0Apache License \u2013 Version 2.0"), (5, "Released under the other License.")]
    found = {(r["doc_id"], r["license"], r["start_word"]) for r in licenses.find_licenses(docs(spark, rows)).collect()}
    assert found == {(1, "MIT", 0), (2, "MIT", 0), (3, "Apache-2.0", 0), (4, "Apache-2.0", 0)}


@pytest.mark.parametrize("sizes", [(1000, 1000), (7, 5)])
def test_shards_are_even_and_complete(spark, sizes):
    rows = docs(spark, ODD * 3)
    found = sharding.shuffle_to_shards(rows, 4, block_rows=sizes[0], cell_rows=sizes[1]).collect()
    assert sorted(str(r["doc_id"]) for r in found) == sorted(str(i) for i, _ in ODD * 3)
    for shard in range(4):
        slots = sorted(r["slot"] for r in found if r["shard"] == shard)
        assert slots == list(range(len(slots))) and len(slots) in (8, 9)
    assert sharding.shuffle_to_shards(docs(spark, []), 4).count() == 0


def test_cells_are_bounded_by_bytes(spark):
    rows = docs(spark, ODD * 3)
    found = sharding.shuffle_to_shards(rows, 2, cell_bytes=4000).withColumn("part", F.spark_partition_id()).collect()
    assert sorted(str(r["text"]) for r in found) == sorted(str(t) for _, t in ODD * 3)
    assert len({r["part"] for r in found}) > 4
    for shard in (0, 1):
        slots = sorted(r["slot"] for r in found if r["shard"] == shard)
        assert slots == list(range(len(slots))) and len(slots) in (16, 17)


def test_equal_shards_use_a_task_each(spark):
    found = sharding.shuffle_to_shards(docs(spark, [(i, "x") for i in range(480)]), 24)
    tasks = {(r["shard"], r["part"]) for r in found.select("shard", F.spark_partition_id().alias("part")).collect()}
    assert len(tasks) == len({part for _, part in tasks}) == 24


def test_whole_documents_are_sharded(spark, monkeypatch):
    folder, shuffle, given = f"{checkpoint_dir(spark)}/sharding-{uuid.uuid4().hex}", sharding.shuffle_to_shards, []
    docs(spark, ODD).write.parquet(f"{folder}/documents.parquet")
    monkeypatch.setattr(sharding, "shuffle_to_shards", lambda rows, *rest: given.append(rows.columns) or shuffle(rows, *rest))
    found = {(r["size"] - 8, r["text_crc32"]) for r in jobs.shard_documents(spark, folder).collect()}
    assert found == {(len((t or "").encode()), zlib.crc32((t or "").encode())) for _, t in ODD}
    assert given == [docs(spark, []).columns]


def test_communication_counts_follow_a_uniform_shuffle():
    cells = np.array([5, 5, 5])
    total = np.zeros((4, 3))
    for seed in range(400):
        matrix = np.array([sharding.draw_counts(b, 15, 4, cells, seed) for b in range(4)])
        assert matrix.sum(0).tolist() == [5, 5, 5] and matrix.sum(1).tolist() == [4, 4, 4, 3]
        total += matrix
    assert np.abs(total / 400 - np.array([[4, 4, 4, 3]]).T / 3).max() < 0.15


def test_language_model_counts_and_order(spark):
    training = [(i, " ".join(["alpha beta gamma delta"] * 12)) for i in range(40)]
    rows = [(100, "alpha beta gamma delta alpha beta"), (101, "delta alpha alpha gamma beta beta"), (102, None), (103, "never seen"), (None, "ALPHA")]
    found = {r["doc_id"]: r for r in language_model.score_documents(docs(spark, rows), docs(spark, training)).collect()}
    tokens = 40 * 49
    base = lambda c: np.log10((c + 0.5) / (tokens + 0.5 * 6))
    assert found[100]["n_tokens"] == 7 and found[103]["n_known"] == 1 and found[102]["train_tokens"] == tokens
    assert found[103]["base_score"] == pytest.approx(2 * base(0) + base(40)) and found[None]["base_score"] == pytest.approx(base(480) + base(40))
    assert found[100]["score"] > found[101]["score"] and all(np.isfinite(r["score"]) for r in found.values())


def test_invented_words_are_less_likely_than_real_ones(spark):
    rng = random.Random(8)
    known = [words(i, 1) for i in range(300)]
    text = lambda n: " ".join(rng.choice(known) for _ in range(n))
    rows = [(1000, text(60)), (1001, words(99, 60)), (1002, " ".join("".join(rng.choices("qxzvkw", k=8)) for _ in range(60)))]
    found = {r["doc_id"]: r["score"] for r in language_model.score_documents(docs(spark, rows), docs(spark, [(i, text(80)) for i in range(300)])).collect()}
    assert found[1000] > found[1001] > found[1002]


def test_spelling_is_that_of_a_plain_loop(spark):
    texts = ["The cat", None, "  a\tDOG\n", "é"]
    spelling = language_model.learn_spelling(docs(spark, [(1, "the dog sat"), (2, None), (3, "a cat")]))
    found = language_model.spell(pa.array(texts), split_words(*text_buffer(pa.array(texts))), spelling)
    wanted = []
    for word in " ".join(t or "" for t in texts).lower().split():
        letters = f" {word} ".encode()
        wanted.append(sum(spelling[a, b] for a, b in zip(letters, letters[1:])))
    assert np.allclose(found, wanted) and np.allclose((10**spelling).sum(1), 1)


def test_network_learns_from_every_training_document(spark, monkeypatch):
    training, read = [(i, words(i, i % 7)) for i in range(2500)], []
    monkeypatch.setattr(language_model, "train_on_all", lambda runs: read.extend(runs.collect()) or language_model.Network(
        *language_model.new_weights(np.ones(language_model.CLASSES))))
    language_model.score_documents(docs(spark, training[:5]), docs(spark, training)).collect()
    classes = np.frombuffer(b"".join(r["classes"] for r in read), np.uint8)
    assert (classes == language_model.END).sum() == 2500 and len(classes) == 2500 + sum(len(t.split()) for _, t in training)


def test_averaged_weights_learn_the_order_of_each_task(spark):
    runs = [np.tile([a, a + 1, a + 2, language_model.END], 100_000) for a in (1, 11)]
    rows = [(bytearray(r.astype(np.uint8).tobytes()), np.bincount(r, minlength=language_model.CLASSES).tolist()) for r in runs]
    net = language_model.train_on_all(spark.createDataFrame(rows, "classes binary, totals array<long>").repartition(2))
    right, wrong = (net.score(np.array(x), np.array([0, 4, 8])) for x in ([1, 2, 3, 73, 11, 12, 13, 73], [2, 1, 3, 73, 12, 11, 13, 73]))
    assert (right > wrong + 1).all()


def test_runs_read_side_by_side_teach_the_same_as_alone():
    rng, weights = np.random.default_rng(4), language_model.new_weights(np.ones(language_model.CLASSES))
    runs = [rng.integers(0, language_model.CLASSES, n) for n in (9000, 0, 21_000, 100)]
    for run, taught in zip(runs, language_model.read_runs(weights, runs, 0, 1 / 3)):
        alone, = language_model.read_runs(weights, [run], 0, 1 / 3)
        assert all(np.allclose(a, b, atol=1e-4) for a, b in zip(alone, taught))
        assert len(run) == 0 or not np.allclose(taught[3], weights[3], atol=1e-3)


def test_texts_scored_in_sets_score_the_same_as_alone(monkeypatch):
    monkeypatch.setattr(language_model, "TEXTS", 3)
    rng = np.random.default_rng(6)
    net = language_model.Network(*(w + rng.normal(0, 0.3, w.shape) for w in language_model.new_weights(np.ones(language_model.CLASSES))))
    texts = [rng.integers(0, language_model.CLASSES, n) for n in (5, 70, 1, 33, 32, 5, 64)]
    together = net.score(np.concatenate(texts), np.cumsum([0, *map(len, texts)]))
    assert np.allclose(together, [net.score(t, np.array([0, len(t)]))[0] for t in texts])


def test_ranks_of_hashes_are_those_of_their_order():
    rng = np.random.default_rng(7)
    # Hashes that differ only in their lowest bits, others, and none.
    for hashes in (rng.integers(0, 9, 500), rng.integers(0, 2**63, 500).repeat(2), rng.integers(0, 9, 0)):
        hashes = rng.permutation(hashes.astype(np.uint64))
        ranks, repeats = language_model._ranks(hashes)
        _, wanted, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        assert ranks.tolist() == wanted.tolist() and repeats.tolist() == counts.tolist()


def test_slopes_are_those_of_the_loss():
    end, rng = language_model.END, np.random.default_rng(5)
    weights = [w + rng.normal(0, 0.3, w.shape) for w in language_model.new_weights(np.ones(language_model.CLASSES))]
    text = np.array([3, 9, 3, 40, 9, end])
    loss = lambda: -language_model.Network(*weights).score(text, np.array([0, len(text)]))[0] / len(text)
    seen = np.concatenate([[end], text])[:, None, None]
    start = np.zeros((1, language_model.UNITS, 1))
    _, slopes = language_model._slopes(language_model.Network(*(w[None] for w in weights)), seen[:-1], seen[1:], start, end)
    for weight, slope in zip(weights, slopes):
        at = np.unravel_index(np.abs(slope[0]).argmax(), weight.shape)
        weight[at] += 1e-4
        more = loss()
        weight[at] -= 2e-4
        assert (more - loss()) / 2e-4 == pytest.approx(slope[0][at], rel=1e-3)
        weight[at] += 1e-4


def test_network_probabilities_sum_to_one():
    net = language_model.train_network(np.tile([1, 2, 3, language_model.END], 2000))
    one = np.array([net.score(np.array([c]), np.array([0, 1]))[0] for c in range(language_model.CLASSES)])
    assert np.exp(one).sum() == pytest.approx(1, abs=1e-4) and one.argmax() == 1


def test_fingerprints_are_those_of_the_shingle_hashes(spark):
    texts = {i: t for i, t in ODD if i is not None} | {70: "A b\tC d e", 71: "a b c d E", 72: "x " * 200_000}
    found = {r["doc_id"]: r["fingerprint"] for r in jobs.simhash.near_duplicates(docs(spark, list(texts.items()))).collect()}
    for i, text in texts.items():
        own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(own[k:k + 4]) for k in range(len(own) - 3)] or [" ".join(own)] * bool(own)
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        bits = sum((sum(h >> b & 1 for h in hashes) * 2 > len(hashes)) << b for b in range(64))
        assert found[i] == f"{bits:016x}", i


def test_quality_ranking_on_held_out_rows(spark):
    good = [(i, words(i, 40 + i % 50)) for i in range(200)]
    bad = [(i + 200, " ".join(w + "$$" for w in words(i, 30).split())) for i in range(60)]
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(260) if i % 4] + [(None, 1), (999, None)], "doc_id long, quality int")
    documents = docs(spark, good + bad + [(300, None), (301, "")])
    model = quality.train(documents, labels)
    found = {r["doc_id"]: r["s"] for r in documents.select("doc_id", model.column(documents["text"]).alias("s")).collect()}
    held = [i for i in range(260) if i % 4 == 0]
    assert np.mean([(found[i] >= quality.ACCEPT) == (i < 200) for i in held]) > 0.95 and found[300] == found[301] and 0 <= found[300] <= 1
    assert quality.train(documents.where("false"), labels).score(np.zeros((1, len(model.weights))))[0] >= quality.ACCEPT


def test_every_labelled_document_is_compared(spark, monkeypatch):
    monkeypatch.setattr(quality, "GROUP", 20)
    # One kind is rare; every document has a feature of its own.
    rows = spark.createDataFrame([(i, i >= 5, [float(i == k) for k in range(120)]) for i in range(120)], "key long, good boolean, features array<double>")
    plain = quality.QualityModel(np.zeros(120), np.ones(120), np.zeros(120), 0.0)
    pairs = quality.compare(rows, 115, 5, plain).collect()
    ordered = np.array([r.difference for r in pairs]) * np.where([r.label for r in pairs], 1, -1)[:, None]
    assert (ordered[:, 5:].sum(0) >= quality.COMPARISONS).all() and (ordered[:, :5].sum(0) <= -quality.COMPARISONS).all()
    assert 0.4 < np.mean([r.label for r in pairs]) < 0.6


def edited(text: str, edits: int, seed: int) -> str:
    rng, out = random.Random(seed), text.split()
    for _ in range(edits):
        at = rng.randrange(len(out))
        out[at:at + 1] = rng.choice([[], ["new"], ["new", out[at]]])
    return " ".join(out)


def test_benchmark_passages_reach_recall(spark):
    items = [(i, words(500 + i, 20 + i)) for i in range(30)]
    rows = [(1000 * e + i, words(i + 9000, 70) + " " + edited(t, int(e * len(t.split()) / 100), i) + " " + words(i + 9500, 70))
            for e in (0, 5, 10, 15) for i, t in items]
    benchmark = spark.createDataFrame(items + [(90, None), (None, "x"), (91, "too short")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_contamination(docs(spark, rows + ODD), benchmark).collect()}
    assert all(d % 1000 == i for d, i in found)
    for share in (0, 5, 10):
        assert sum(d // 1000 == share for d, _ in found) >= 29
    assert len(found) >= 114
    assert decontaminate.remove_contaminated(docs(spark, rows + ODD), benchmark).count() == len(rows + ODD) - len(found)


def test_a_large_benchmark_is_searched_in_blocks(spark, monkeypatch):
    items = [(i, words(500 + i, 20)) for i in range(12)]
    documents = docs(spark, [(i, words(i + 9000, 50_000) + " " + text) for i, text in items[::3]] + [(50, words(1, 50))] + ODD)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    whole = sorted(decontaminate.find_contamination(documents, benchmark).collect())
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 400)
    found = decontaminate.find_contamination(documents, benchmark)
    assert sorted(found.collect()) == whole and [r["doc_id"] for r in whole] == [0, 3, 6, 9]
    assert "ArrowEvalPython" not in found._jdf.queryExecution().toString()
    assert decontaminate.remove_contaminated(documents, benchmark).count() == 1 + len(ODD)


# Made-up texts that name the vocabulary's added token.
ADDED = ["<|endoftext|>", "one <|endoftext|> two", "a\n <|endoftext|>  b<|endoftext|><|endoftext|>c", "<|endoftext| >"]


def test_packing_is_a_round_trip(spark):
    rows = ODD + [(40 + i, text) for i, text in enumerate(ADDED)]
    found = packing.pack(docs(spark, rows), jobs.byte_ranks(), 64).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    sequences: dict[int, list] = {}
    pieces: dict[str, list] = {}
    for r in found:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        pieces.setdefault(str(r["doc_id"]), []).append((r["start"], np.frombuffer(r["ids"], "<u4").tolist()))
    for parts in sequences.values():
        ends = [sum(n for _, n in sorted(parts)[:i]) for i in range(len(parts) + 1)]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] & (ends[-1] - 1) == 0 and ends[-1] <= 64
    for i, text in rows:
        if i != 5:
            ids = [x for _, part in sorted(pieces[str(i)]) for x in part]
            assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]


@pytest.mark.parametrize("text", ["a  b", "a   b ", "x\n y", "x\n  y", " lead", "it's  we'll 12 34", "  a 　b", "a \n", "", " ", "é ñ 😀 z"])
def test_pieces_give_the_ids_of_the_whole_text(text):
    import tiktoken

    encoding = tiktoken.Encoding("test", pat_str=packing.PATTERN, mergeable_ranks=jobs.byte_ranks(), special_tokens={})
    assert np.frombuffer(packing.PieceIds(encoding.encode_ordinary, "<u2").text(text), "<u2").tolist() == encoding.encode_ordinary(text)


def test_hilbert_curve_moves_one_step_at_a_time():
    cells = np.array(np.meshgrid(*[range(4)] * 3)).reshape(3, -1).T
    order = np.argsort(packing.hilbert_key(cells, 2))
    assert (np.abs(np.diff(cells[order], axis=0)).sum(1) == 1).all()


def test_simhash_groups_match_brute_force(spark):
    base = words(70, 300).split()
    near = [(100 + i, " ".join(base[:i * 7] + ["changed"] + base[i * 7 + 1:])) for i in range(25)]
    rows = ODD + near
    prints = {i: simhash.fingerprint(t) for i, t in rows if i is not None}
    group = {i: i for i in prints}
    for _ in prints:
        for a, b in combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                group[a] = group[b] = min(group[a], group[b])
    found = simhash.near_duplicates(docs(spark, rows)).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r["component_id"] == group.get(r["doc_id"])
        assert r["doc_id"] is None or int(r["fingerprint"], 16) == prints[r["doc_id"]]
    assert simhash.near_duplicates(docs(spark, [])).count() == 0


def test_links_connect_dense_groups():
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2**64, 3, dtype=np.uint64)
    values = np.unique(np.concatenate([c ^ (np.uint64(1) << rng.integers(0, 64, 400).astype(np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 400).astype(np.uint64)) for c in centres]))
    links = list(simhash.links_within(values, np.arange(len(values)), 4))
    assert len(links) == len(values) - 3
