"""Trip CSV files on storage (plain or gzip).

Files are read as text so that headers that differ between files, short or
long lines and error pages saved under a data file's name are all seen and
judged line by line (see ``csv_lines``).  Line numbers are exact without
collecting a file into one task: within one input split the rows keep their
order, so a line's number is the number of lines in the file's earlier
splits plus its place in its own split.  Splits are few per file, so the
per-split counts form a small table.  Spark may split a file otherwise each
time it is read, so the text is read once and stored with its splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cablake.runtime import broadcast_if_small, materialize
from cablake.schemas import SOURCED_TRIP_SCHEMA, conform
from cablake.sources.csv_lines import STANDARD_HEADER, header_columns, header_kind, judge_lines, parse_csv_lines, trip_values

CSV_SUFFIXES = (".csv", ".csv.gz")


def split_off_false_gzip(spark: SparkSession, *paths: str) -> tuple[list[str], list[str]]:
    """The files and folders that ``paths`` name (globs allowed), without files
    named ``.gz`` that do not start like gzip data, and the names of those.
    Spark cannot open them, and they would stop the whole load.  Only the first
    two bytes of each file are read."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    good, false = [], []
    for pattern in map(hadoop.Path, paths):
        files = pattern.getFileSystem(spark._jsc.hadoopConfiguration())
        for status in files.globStatus(pattern) or []:
            path = status.getPath()
            if status.isFile() and path.getName().lower().endswith(".gz"):
                stream = files.open(path)
                magic = stream.read(), stream.read()
                stream.close()
                if magic != (0x1F, 0x8B):
                    false.append(path.getName())
                    continue
            good.append(path.toString())
    return good, false


def read_csv_lines(spark: SparkSession, *paths: str, without: Sequence[str] = ()) -> DataFrame:
    """One row per text line of the given files: file_name, 1-based line_no, line.
    Files named in ``without`` are not read."""
    raw = materialize(spark.read.text(list(paths)).where(~F.col("_metadata.file_name").isin(*without)).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    ), "csv-text")
    splits = raw.groupBy("_path", "_split").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    before = F.coalesce(
        F.sum("_n").over(Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    # One row per input split: written once, so sizing and broadcasting it
    # do not count the lines again.
    splits = broadcast_if_small(materialize(splits.select("_path", "_split", "_first", before.alias("_before")),
                                            "csv-splits"))
    return raw.join(splits, ["_path", "_split"]).select(
        "file_name",
        (F.col("_before") + F.col("_id") - F.col("_first") + 1).cast("long").alias("line_no"),
        "line",
    )


def read_trip_csv(spark: SparkSession, *paths: str):
    """Typed trip rows of the valid trip CSV files among ``paths``, the rejected
    files with their reasons, and the lines that cannot be loaded."""
    return parse_csv_lines(read_csv_lines(spark, *paths))


def clean_trips(spark: SparkSession, *paths: str) -> tuple[DataFrame, list[str]]:
    """Typed rows of those trip files whose first line is the header and whose
    other lines are all valid data, and the names of these files.  One pass over
    the text checks the files and stores nothing; any other file, also one with
    an empty last line, is left to ``read_trip_csv``."""
    line = F.col("line")
    text = spark.read.text(list(paths)).select(
        F.col("value").alias("line"), F.col("_metadata.file_name").alias("source_file"), F.col("_metadata.file_path").alias("_path"),
        F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("_place"))
    # Few lines look like a header, so few are compared with it.
    header = F.when(F.lower(F.ltrim(line)).startswith(STANDARD_HEADER[0]), header_kind(header_columns(line)) != "other").otherwise(False)
    kind = F.when(F.size(F.split(line, ",", -1)) == len(STANDARD_HEADER) + 1, "with_airport_fee").otherwise("standard")
    lines = judge_lines(text.withColumns({"_data": ~header, "_kind": kind}))
    clean = lines.groupBy("source_file").agg(
        F.count("reason").alias("bad"), F.count(F.when(~F.col("_data"), 1)).alias("headers"), F.min_by("_data", "_place").alias("headless"),
        (F.min("_kind") == F.max("_kind")).alias("even"), (F.min("_path") == F.max("_path")).alias("single"),
    ).where("bad = 0 AND headers = 1 AND NOT headless AND even AND single")
    # A name per file, as in the listing that Spark keeps of them.
    names = [row.source_file for row in clean.select("source_file").collect()]
    return lines.where(F.col("_data") & F.col("source_file").isin(names)).select(*trip_values(), "source_file"), names


def csv_to_parquet(spark: SparkSession, source: str | Sequence[str], target: str, rejected_to: str | None = None) -> DataFrame:
    """Rewrite trip CSV files (plain or gzip) as Parquet at the declared types
    and return them read back.  Many files are converted together, each into its
    own partition ``source_file`` of ``target``; a single path is written as it is.

    A path without a CSV suffix raises ``ValueError`` and writes nothing, and so
    does a file that is not a valid trip file.  With ``rejected_to`` such files are
    left out instead and listed there with their reasons."""
    paths = [source] if isinstance(source, str) else list(source)
    for path in paths:
        if not path.lower().endswith(CSV_SUFFIXES):
            raise ValueError(f"not a CSV file: {path}")
    trips, clean = clean_trips(spark, *paths)
    trips = conform(trips, SOURCED_TRIP_SCHEMA)
    if len(clean) < len(spark.read.text(paths).inputFiles()):
        # Line numbers tell an empty last line, which is allowed, from bad lines.
        others, rejected, _ = parse_csv_lines(read_csv_lines(spark, *paths, without=clean))
        trips = trips.unionByName(conform(others, SOURCED_TRIP_SCHEMA)) if clean else conform(others, SOURCED_TRIP_SCHEMA)
        if rejected_to is not None:
            rejected.write.mode("overwrite").parquet(rejected_to)
        elif (problem := rejected.first()) is not None:
            raise ValueError(f"{problem.file_name} rejected: {problem.reason} ({problem.bad_lines} bad lines)")
    trips.write.mode("overwrite").partitionBy(*([] if isinstance(source, str) else ["source_file"])).parquet(target)
    return spark.read.schema(SOURCED_TRIP_SCHEMA).parquet(target)
