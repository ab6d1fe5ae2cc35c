"""Thin jobs over a folder of input tables (``documents``, ``labels``, ...).

Each job applies one operator to a whole table and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cablake.llm import (
    decontaminate, infill, language_model, licenses, line_dedup, main_text, packing, quality, sharding, simhash, substring_dedup, top_k)
from cablake.runtime import read_table


def _fold(doc_id: str = "doc_id") -> Column:
    """One of five folds of a document, by its id."""
    return F.crc32(F.col(doc_id).cast("string")) % 5


def dedup_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without later copies of repeated multi-line passages."""
    return line_dedup.dedup_lines(read_table(spark, tables_dir, "documents"))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of four folds
    of five; the fifth is held out."""
    documents = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels")
    model = quality.train(documents, labels.where(_fold() != 0))
    scored = documents.select("doc_id", (_fold() == 0).alias("held_out"), model.column(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.ACCEPT).cast("int"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontaminate.find_contamination(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def byte_ranks(folder: str | None = None) -> dict[bytes, int]:
    """The byte-level vocabulary in ``folder``, by default that which the
    environment variable TOKENIZER_DIR names."""
    return packing.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens; a checksum stands for the
    ids of each piece."""
    packed = packing.pack(read_table(spark, tables_dir, "documents"), byte_ranks())
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices found in documents."""
    return licenses.find_licenses(read_table(spark, tables_dir, "documents"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A uniform shuffle of all documents into 24 shards whose row counts
    differ by one at most; a size and a checksum stand for the text."""
    text = F.coalesce("text", F.lit(""))
    return sharding.shuffle_to_shards(read_table(spark, tables_dir, "documents"), 24).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every twentieth embedding the 20 others with the largest inner
    product, over components in whole 64ths."""
    whole = "transform(embedding, x -> floor(64 * double(x)))"
    finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < float('Infinity'))"
    vectors = read_table(spark, tables_dir, "embeddings").where(finite).select(F.col("vec_id").alias("id"), F.expr(whole).alias("vector"))
    best = top_k.top_products(vectors, vectors.where("id % 20 = 0"), 20)
    return best.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))


def score_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-likelihood of every document under a language model of four folds
    of five; the fifth is held out."""
    documents = read_table(spark, tables_dir, "documents")
    scores = language_model.score_documents(documents, documents.where(_fold() != 1))
    return scores.select("doc_id", (_fold() == 1).alias("held_out"), *scores.columns[1:])


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier documents;
    a checksum stands for the bytes."""
    cleaned = substring_dedup.remove_repeats(read_table(spark, tables_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(read_table(spark, tables_dir, "pages")).select("page_id", "url", "text", "n_chars")


def fill_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill-in-the-middle samples of all documents; checksums stand for the
    sample and for the document restored from it."""
    samples = infill.fill_in_middle(read_table(spark, tables_dir, "documents"))
    return samples.select(
        "doc_id", F.col("lines").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("sample", 256).alias("output_sha256"),
        F.sha2(infill.restore(F.col("sample"), F.col("form")), 256).alias("restored_sha256"))
