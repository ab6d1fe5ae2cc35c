"""Stored results that stay right when a trip file is delivered again.

Of each source file a small partial result is kept, in a partition of its own.
A file that arrives replaces its partial result and nothing else, and reports
merge the partial results, so no other trip file is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cablake.functions import calendar_date, month_of_file
from cablake.functions.money import exact_money, round_cents
from cablake.sources.trips import read_trip_files

# Sizes of the stored sketches.  Quantiles are then off by 0.2% of the rows at most in
# 99 of 100 cases, and counts of distinct routes by 0.8% in two of three.
QUANTILE_K = 2048
DISTINCT_LOG_K = 14


def replace_parts(spark: SparkSession, parts: DataFrame, path: str, table_name: str, files: list[str]) -> DataFrame:
    """Store the partial results ``parts`` of the source files ``files``,
    replacing earlier ones of these files, and return those of all files.  A file
    without rows in ``parts`` ends without any."""
    columns = [c for c in parts.columns if c != "source_file"]
    (parts.select(*columns, "source_file").hint("rebalance", "source_file").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("source_file").parquet(path))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in parts.select(*columns, "source_file").schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} ({fields}) USING parquet PARTITIONED BY (source_file) LOCATION '{path}'")
    spark.catalog.recoverPartitions(table_name)
    stored = spark.table(table_name)
    filled = {row[0] for row in parts.select("source_file").distinct().collect()}
    for file in sorted(set(files) - filled):
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in stored.schema if f.name != "source_file")
        spark.sql(f"INSERT OVERWRITE TABLE {table_name} PARTITION (source_file = :file) SELECT {nothing} WHERE false", {"file": file})
    spark.catalog.refreshTable(table_name)
    return spark.table(table_name)


def zone_day_parts(trips: DataFrame) -> DataFrame:
    """Per source file, pickup date and pickup zone: what the zone report adds up."""
    return trips.groupBy("source_file", calendar_date("tpep_pickup_datetime").alias("pickup_date"), "pulocationid").agg(
        F.count(F.lit(1)).alias("trips"), F.sum(exact_money("total_amount")).alias("revenue"),
        F.sum("trip_distance").alias("distance"), F.count("trip_distance").alias("distances"),
        F.max("total_amount").alias("highest_total"))


def merge_zone_days(parts: DataFrame) -> DataFrame:
    """Per pickup date and pickup zone: trips, revenue, mean distance and highest total."""
    return parts.groupBy("pickup_date", "pulocationid").agg(
        F.sum("trips").alias("trips"), round_cents(F.sum("revenue")).alias("revenue"),
        F.try_divide(F.sum("distance"), F.sum("distances")).alias("mean_distance"), F.max("highest_total").alias("highest_total"))


def refresh_zone_report(spark: SparkSession, files: list[str], path: str, table_name: str) -> DataFrame:
    """Bring the daily report per pickup zone up to date with the monthly trip
    ``files`` that arrived, and return it.

    A file that arrived before is replaced with all it held: only the given files
    are read.  The report is the table ``table_name``; the partial results behind
    it are ``<table_name>_parts``.
    """
    names = [file.rsplit("/", 1)[-1] for file in spark.read.parquet(*files).inputFiles()]
    parts = replace_parts(spark, zone_day_parts(read_trip_files(spark, *files)), f"{path}/parts", f"{table_name}_parts", names)
    merge_zone_days(parts).write.mode("overwrite").option("path", f"{path}/report").saveAsTable(table_name)
    return spark.table(table_name)


def summarise_files(trips: DataFrame) -> DataFrame:
    """A small summary per source file: trips, amounts, and sketches of the total
    amounts and of the routes driven.  Summaries of any files can be merged."""
    route = F.col("pulocationid").cast("long") * 2**32 + F.col("dolocationid")
    return trips.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("trips"), F.count("total_amount").alias("n"),
        F.kll_sketch_agg_double("total_amount", QUANTILE_K).alias("totals"),
        F.hll_sketch_agg(route, DISTINCT_LOG_K).alias("routes"))


def ranges_of_months(summaries: DataFrame) -> DataFrame:
    """Trips, distinct routes, and median and 95th percentile of the total amount
    for every range of months, from the summaries of their files alone.

    The months of each range are merged one after another, so a longer range costs
    one merge more than the next shorter one.  Windows run over months only."""
    months = summaries.groupBy(month_of_file("source_file").alias("last_month")).agg(
        F.sum("trips").alias("trips"), F.sum("n").alias("n"), F.kll_merge_agg_double("totals", QUANTILE_K).alias("totals"),
        F.hll_union_agg("routes").alias("routes")).where("last_month IS NOT NULL")
    earlier = F.collect_list("last_month").over(Window.orderBy("last_month"))
    ranges = months.withColumn("first_months", earlier).withColumn("first_month", F.explode("first_months"))
    so_far = Window.partitionBy("first_month").orderBy("last_month")
    merged = ranges.select(
        "first_month", "last_month", F.sum("trips").over(so_far).alias("trips"), F.sum("n").over(so_far).alias("n"),
        F.kll_merge_agg_double("totals", QUANTILE_K).over(so_far).alias("totals"), F.hll_union_agg("routes").over(so_far).alias("routes"))

    def quantile(q: float):
        return F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("totals", F.lit(q)))

    return merged.select("first_month", "last_month", "trips", F.hll_sketch_estimate("routes").cast("double").alias("routes_estimate"),
                         "n", quantile(0.5).alias("median_total"), quantile(0.95).alias("p95_total"))


def summarise_any_months(spark: SparkSession, trips: DataFrame, path: str, table_name: str) -> DataFrame:
    """Store a summary of every source file of ``trips``, replacing earlier ones
    of these files, and answer every range of months from the stored summaries."""
    files = [row[0] for row in trips.select("source_file").distinct().collect()]
    return ranges_of_months(replace_parts(spark, summarise_files(trips), path, table_name, files))


REFRESH_ZONE_REPORT_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, pulocationid, COUNT(*) AS trips,
       CAST(ROUND(SUM(CAST(total_amount AS DECIMAL(28,6))), 2) AS DECIMAL(38,2)) AS revenue,
       AVG(trip_distance) AS mean_distance, MAX(total_amount) AS highest_total
FROM yellow_trips GROUP BY ALL
"""
