"""Loads into the month-partitioned Parquet lake.

``source_month`` comes from the source file's name, never from the pickup
time: rows dated outside their file's month stay in that month.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cablake.functions import month_of_file
from cablake.plans.core import ENRICH_TRIPS_SQL, enrich_trips
from cablake.plans.profiling import table_statistics
from cablake.schemas import LAKE_TRIP_SCHEMA, SOURCED_TRIP_SCHEMA, conform, conform_trips
from cablake.sinks.lake import LAKE_PARTITIONS, empty_files, read_lake, register_external_table, write_files
from cablake.sources.csv_files import clean_trips, read_csv_lines, split_off_false_gzip
from cablake.sources.csv_lines import parse_csv_lines


@dataclass
class CsvLoad:
    """Outcome of a CSV load: the lake table read back, the rejected files
    with their reasons, and the quarantined lines."""

    table: DataFrame
    rejected: DataFrame
    quarantine: DataFrame


def backfill_lake(spark: SparkSession, trips: DataFrame, lake_path: str, table_name: str,
                  first_month: str | None = None, last_month: str | None = None) -> DataFrame:
    """Load every month of ``trips`` from ``first_month`` to ``last_month``
    (inclusive, default: all months present) into the lake, replacing exactly
    those months, and register the lake as an external table.

    Loading a range twice gives the same table as loading it once.  A source
    file that a replaced month no longer has ends empty, and so does a month
    in range without input rows.
    """
    in_range = F.lit(True)
    if first_month is not None:
        in_range = in_range & (F.col("source_month") >= first_month)
    if last_month is not None:
        in_range = in_range & (F.col("source_month") <= last_month)
    rows = conform_trips(trips).withColumn("source_month", month_of_file("source_file")).where(in_range)
    write_files(conform(rows, LAKE_TRIP_SCHEMA), lake_path)
    register_external_table(spark, table_name, lake_path)
    # Lists of source files are short: a row per file of the lake, not per trip.
    loaded = rows.select(*LAKE_PARTITIONS).distinct()
    stale = read_lake(spark, lake_path).where(in_range).select(*LAKE_PARTITIONS).distinct().join(loaded, list(LAKE_PARTITIONS), "left_anti")
    if first_month is None and last_month is None:
        stale = stale.join(loaded.select("source_month").distinct(), "source_month", "left_semi")
    empty_files(spark, table_name, [tuple(r) for r in stale.where("source_month IS NOT NULL").select(*LAKE_PARTITIONS).collect()])
    return read_lake(spark, lake_path)


def load_csv_to_lake(spark: SparkSession, lines: DataFrame, lake_path: str, table_name: str) -> CsvLoad:
    """Parse raw CSV lines, load every fully valid trip file into the lake
    (replacing only that file's rows) and register the lake.  Files that are
    not trip files or hold an invalid line are rejected whole; what was loaded
    from them before stays."""
    trips, rejected, quarantine = parse_csv_lines(lines)
    loaded = conform(trips, LAKE_TRIP_SCHEMA)
    write_files(loaded, lake_path)
    register_external_table(spark, table_name, lake_path)
    return CsvLoad(read_lake(spark, lake_path), rejected, quarantine)


def csv_files_to_lake(spark: SparkSession, paths: list[str], lake_path: str, table_name: str) -> CsvLoad:
    """Load trip CSV files (plain or gzip; globs allowed) from storage into the
    lake, by the rules of ``load_csv_to_lake``.  A file named ``.gz`` that is no
    gzip file is rejected as ``not_gzip``.  Clean files go straight into the lake;
    only the lines of others are stored on the way, to be judged one by one."""
    readable, false = split_off_false_gzip(spark, *paths)
    trips, clean = clean_trips(spark, *readable)
    write_files(conform(trips.withColumn("source_month", month_of_file("source_file")), LAKE_TRIP_SCHEMA), lake_path)
    load = load_csv_to_lake(spark, read_csv_lines(spark, *readable, without=clean), lake_path, table_name)
    unread = spark.createDataFrame([(name, "not_gzip", None) for name in false], load.rejected.schema)
    load.rejected = load.rejected.unionByName(unread)
    return load


def store_statistics(spark: SparkSession, table_name: str) -> DataFrame:
    """Compute exact statistics of every column of a table and store them
    beside it, as the table ``<table_name>_statistics``.  The catalog gets the row
    count and size, which the optimizer reads and Parquet footers give."""
    spark.sql(f"ANALYZE TABLE {table_name} COMPUTE STATISTICS")
    stored = f"{table_name}_statistics"
    table_statistics(spark.table(table_name)).write.mode("overwrite").saveAsTable(stored)
    return spark.table(stored)


def refresh_consolidated_trips(spark: SparkSession, trips: DataFrame, zones: DataFrame, path: str,
                               table_name: str, partitions: int | None = None) -> DataFrame:
    """Store a snapshot of the enriched trips as a named table, laid out by
    pickup date then pickup location, with exact column statistics beside it.  A
    rerun replaces the snapshot whole; later loads into the inputs do not
    change it."""
    enriched = enrich_trips(trips, zones, view_name=None)
    laid_out = cluster_rows(enriched, partitions)
    laid_out.write.mode("overwrite").option("path", path).saveAsTable(table_name)
    store_statistics(spark, table_name)
    return spark.table(table_name)


# What a table can be laid out by, and the column expression behind each key.
LAYOUT_KEYS = {
    "pickup_date": "to_date(tpep_pickup_datetime)",
    "dropoff_date": "to_date(tpep_dropoff_datetime)",
    "pulocationid": "pulocationid",
    "dolocationid": "dolocationid",
    "PUBorough": "PUBorough",
    "DOBorough": "DOBorough",
}
PICKUP_LAYOUT = ("pickup_date", "pulocationid")
DROPOFF_LAYOUT = ("dropoff_date", "dolocationid")
# A task sorts the rows of a file in memory.
ROWS_PER_FILE = 1_000_000
LEAST_FILES = 8


def cluster_rows(df: DataFrame, partitions: int | None = None, layout: Sequence[str] = PICKUP_LAYOUT) -> DataFrame:
    """Range-partition rows by the keys of ``layout`` in their order and sort
    each partition the same way, NULL last.  The pickup time and a row hash
    follow as range keys so that rows with equal keys can still be split across
    files."""
    keys = [F.asc_nulls_last(F.expr(LAYOUT_KEYS[key])) for key in layout]
    keys += [F.asc_nulls_last("tpep_pickup_datetime"), F.asc(F.xxhash64(*df.columns))]
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    return ranged.sortWithinPartitions(*keys)


def cluster_table(spark: SparkSession, trips: DataFrame, path: str, table_name: str | None = None,
                  partitions: int | None = None) -> DataFrame:
    """Rewrite the trip table so that filters on pickup date and pickup
    location read few files: one file per range of (date, location), each
    sorted inside.  The rows are unchanged."""
    cluster_rows(conform_trips(trips), partitions).write.mode("overwrite").parquet(path)
    if table_name:
        register_external_table(spark, table_name, path, SOURCED_TRIP_SCHEMA, partition_cols=())
    return spark.read.schema(SOURCED_TRIP_SCHEMA).parquet(path)


def cluster_consolidated_trips(spark: SparkSession, trips: DataFrame, zones: DataFrame, path: str, table_name: str,
                               layout: Sequence[str] = DROPOFF_LAYOUT) -> DataFrame:
    """Store the enriched trips as a named table whose files are laid out by
    the keys of ``layout`` (see ``LAYOUT_KEYS``), so that filters on its first
    keys read few files.  Returns the table with ``stored_file``, the file that
    holds each row.  A rerun replaces the table."""
    # Parquet footers give the count without reading rows.
    files = max(LEAST_FILES, -(-trips.count() // ROWS_PER_FILE))
    laid_out = cluster_rows(enrich_trips(trips, zones, view_name=None), files, layout)
    laid_out.write.mode("overwrite").option("path", path).saveAsTable(table_name)
    return spark.table(table_name).select("*", F.col("_metadata.file_name").alias("stored_file"))


# Reference SQL over the raw tables, for the loads whose result SQL can state.
_TRIP_COLUMNS = ", ".join(SOURCED_TRIP_SCHEMA.fieldNames())

BACKFILL_LAKE_SQL = (
    f"SELECT {_TRIP_COLUMNS}, NULLIF(regexp_extract(source_file, '(\\d{{4}}-\\d{{2}})', 1), '') AS source_month "
    "FROM yellow_trips"
)

CLUSTER_TABLE_SQL = f"SELECT {_TRIP_COLUMNS} FROM yellow_trips"

REFRESH_CONSOLIDATED_TRIPS_SQL = ENRICH_TRIPS_SQL
