"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes the session, the documents
that the step before kept and the folder of input tables, and returns a
DataFrame; all but the last return the columns of the documents table.
``run`` applies them, writing what each step keeps to shared storage, so that
a lost executor costs at most the work of one step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cablake.llm import decontaminate, jobs, line_dedup, packing, quality, simhash
from cablake.runtime import materialize, read_table


# Share of repeated lines from which a document counts as a copy.
COPIED = 0.8


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality ranking, learned from ``labels``, rejects.
    A NULL text is judged as an empty one."""
    model = quality.train(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(model.column(docs["text"]) >= quality.ACCEPT)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove later copies of repeated multi-line passages.  A document that
    loses four fifths of its lines is a copy of others with small changes: it goes
    whole, so that no fragment of it stays.  NULL and empty texts stay."""
    kept = line_dedup.dedup_lines(docs)
    changed, left = F.col("removed_lines") > 0, F.size(F.split("text", "\n", -1))
    copied = F.col("removed_lines") >= COPIED * (F.col("removed_lines") + left)
    kept = kept.where(~changed | (F.col("text").rlike(r"\S") & ~copied))
    if "n_chars" in docs.columns:
        length = F.when(changed, F.length("text")).otherwise(F.col("n_chars"))
        kept = kept.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return kept.select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents with nearly the same fingerprint, keep one row: that with
    the smallest id.  Rows are told apart by id and text, so another text of
    the same id is judged by itself.  Documents without id are kept."""
    text_hash = F.xxhash64("text")
    rows = simhash.near_duplicates(docs.select("doc_id", "text", text_hash.alias("hash")), carry=["hash"])
    texts = materialize(rows.where("doc_id IS NOT NULL").groupBy("component_id", "doc_id", "hash").count(), "near-duplicates")
    first = texts.groupBy("component_id").agg(F.min(F.struct("doc_id", "hash", "count")).alias("first")).select("first.*")
    single, repeated = first.where("count = 1"), first.where("count > 1")

    def same(other: DataFrame) -> Column:
        return (docs["doc_id"] == other["doc_id"]) & (F.xxhash64(docs["text"]) == other["hash"])

    # Few rows go, so the texts of the others need not move.
    gone = texts.join(single, ["doc_id", "hash"], "left_anti")
    one_each = docs.join(repeated, same(repeated), "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(gone, same(gone), "left_anti").unionByName(one_each)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of ``benchmark``; NULL and empty texts
    hold none."""
    return decontaminate.remove_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of 2048 tokens; a NULL
    or empty text gives its closing token only."""
    return packing.pack(docs, jobs.byte_ranks())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("simhash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, tables_dir), f"stage-{number}")
    return docs
