"""Trip sources.

``read_trips`` reads trip Parquet and casts it to the declared schema.
``read_trip_files`` reads monthly files and names each row's month after its
file (a row dated outside its file's month stays in that month).
``scan_sample`` returns the first rows of a source in stored order.
"""

from __future__ import annotations

from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cablake.functions.timekeys import month_of_file
from cablake.schemas import conform_trips


def read_trips(spark: SparkSession, *paths: str) -> DataFrame:
    """Trip rows of one or more Parquet paths, at the declared types."""
    return conform_trips(spark.read.parquet(*paths))


def with_source_month(df: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Add ``source_month`` = the ``YYYY-MM`` named in the row's source file."""
    return df.withColumn("source_month", month_of_file(F.col(file_col)))


def _read_alike(spark: SparkSession, files: list[str]) -> list[DataFrame]:
    """``files`` in as few frames as their column types allow.

    Spark's tasks read and merge the schemas of all files at once.  If types
    differ, each half is tried alone; files of one publisher change their types
    rarely, so few tries are needed."""
    try:
        return [spark.read.option("mergeSchema", True).parquet(*files)]
    except Py4JJavaError as error:
        if len(files) == 1 or "CANNOT_MERGE_SCHEMAS" not in str(error.java_exception):
            raise
    half = len(files) // 2
    return _read_alike(spark, files[:half]) + _read_alike(spark, files[half:])


def read_trip_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Read monthly trip Parquet files (``..._YYYY-MM....parquet``) that carry
    no ``source_file`` column, naming each row's file from the scan metadata.

    Months may store a column at different types or lack it: files that agree
    are read together, and all are cast to the declared types."""
    months = [
        conform_trips(alike.withColumn("source_file", F.col("_metadata.file_name")))
        for alike in _read_alike(spark, sorted(spark.read.parquet(*paths).inputFiles()))
    ]
    return with_source_month(reduce(DataFrame.unionByName, months))


def scan_sample(spark: SparkSession, path: str, n: int = 100) -> DataFrame:
    """The first ``n`` rows of a Parquet source in stored order (files by
    path, rows by their place in the file), each with its 0-based position.

    Files are taken in order from the source's file listing (metadata only)
    and read one at a time until ``n`` rows are found, so a large table costs
    one file's scan rather than a scan of everything; within a file only rows
    whose index is below the rows still missing are kept."""
    files = sorted(spark.read.parquet(path).inputFiles())
    cols = spark.read.parquet(path).columns
    parts: list[DataFrame] = []
    found = 0
    for f in files:
        if found >= n:
            break
        need = n - found
        part = (
            spark.read.parquet(f)
            .select(*cols, F.col("_metadata.row_index").alias("_row"))
            .where(F.col("_row") < need)
            .select((F.col("_row") + found).cast("long").alias("position"), *cols)
        )
        got = part.count()
        parts.append(part)
        found += got
    if not parts:
        return spark.read.parquet(path).select(F.lit(None).cast("long").alias("position"), *cols).limit(0)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
