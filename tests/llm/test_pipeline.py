"""The corpus pipeline on small made-up tables with planted cases."""

from __future__ import annotations

import uuid

import pytest

import corpus_pipeline
from cablake.runtime import checkpoint_dir
from tests.llm.test_operators import ODD, docs, words

ITEM = words(700, 40)
PASSAGE = "\n".join(words(i, 9) for i in range(710, 730))


def lines(seed: int) -> str:
    return "\n".join(words(seed * 100 + i, 9) for i in range(12))


GOOD = [(i, lines(i)) for i in range(1000, 1040)]
JUNK = [(i, " ".join(w + "$$#" for w in words(i, 90).split())) for i in range(2000, 2020)]
PLANTED = [
    (3000, GOOD[0][1]), (3001, GOOD[0][1].replace(GOOD[0][1].split()[5], "changed", 1)),
    (3002, lines(3002) + "\n" + PASSAGE), (3003, PASSAGE + "\n" + lines(3003)),
    (3004, words(3004, 60) + " " + ITEM + " " + words(3005, 60)),
]


@pytest.fixture(scope="module")
def tables_dir(spark) -> str:
    folder = f"{checkpoint_dir(spark)}/pipeline-{uuid.uuid4().hex}"
    docs(spark, GOOD + JUNK + PLANTED + ODD).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1) for i, _ in GOOD[::2]] + [(i, 0) for i, _ in JUNK[::2]] + [(None, 0), (5, None)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_acts_and_leaves_clean_documents(spark, tables_dir):
    frame = spark.read.parquet(f"{tables_dir}/documents.parquet")
    columns, kept = frame.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        frame = stage(spark, frame, tables_dir)
        assert frame.columns == columns
        frame = spark.createDataFrame(frame.collect(), frame.schema)
        kept[name] = {r["doc_id"]: r["text"] for r in frame.collect()}
    good = {i for i, _ in GOOD}
    assert not {i for i, _ in JUNK} & set(kept["quality classifier"]) and good <= set(kept["quality classifier"])
    deduplicated = kept["line dedup"]
    assert 3000 not in deduplicated and PASSAGE in deduplicated[3002] and lines(3003) in deduplicated[3003]
    assert len(deduplicated[3003]) < len(PASSAGE)
    assert good <= set(kept["simhash near-dedup"])
    assert {3004} == set(kept["simhash near-dedup"]) - set(kept["benchmark decontamination"])


def test_a_copy_with_one_changed_line_leaves_no_fragment(spark):
    original = lines(77).split("\n")
    for changed in (0, 5, 11):
        copy = "\n".join(words(9, 9) if i == changed else line for i, line in enumerate(original))
        kept = corpus_pipeline.drop_repeated_lines(spark, docs(spark, [(1, lines(77)), (2, copy), (3, lines(78))]), "")
        assert {r["doc_id"]: r["text"] for r in kept.collect()} == {1: lines(77), 3: lines(78)}


def test_one_row_of_each_group_stays(spark):
    near = GOOD[0][1].replace(GOOD[0][1].split()[5], "changed", 1)
    rows = [GOOD[0], GOOD[0], GOOD[0], GOOD[1], (4000, near), (4000, lines(4000)), (4001, lines(4000)), (None, near), (None, near)]
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs(spark, rows), "")
    assert kept.columns == docs(spark, []).columns
    assert sorted((str(r["doc_id"]), r["text"]) for r in kept.collect()) == sorted(
        (str(i), t) for i, t in [GOOD[0], GOOD[1], (4000, lines(4000)), (None, near), (None, near)])


def test_result_is_packed_and_empty_tables_pass(spark, tables_dir):
    packed = corpus_pipeline.run(spark, tables_dir)
    assert packed.where("doc_id = 1001").count() > 0 and packed.where("doc_id = 3004").count() == 0
    nothing = spark.read.parquet(f"{tables_dir}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, tables_dir).count() == 0
