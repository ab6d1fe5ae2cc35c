"""Streaming jobs over folders of arriving files.

Aggregations keep no watermark by default, so a late record is never dropped;
their state (one row per group: per date and location, per hour and zone) is
bounded by the calendar and the zone list, not by the number of trips.  A
caller who can bound lateness passes ``allowed_lateness`` to let Spark drop
old window state.

Aggregate results are written after every micro-batch in complete mode by
``foreachBatch``, which replaces the result table with the current totals;
replaying a batch after a failure writes the same result again.  Lake loads,
de-duplication, CSV ingestion and task outcomes write per batch in a way that a replayed batch
cannot add copies (see each function).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cablake.functions import calendar_date, exact_money, month_of_file, round_cents
from cablake.operators.enrich import attach_zones
from cablake.plans.logs import ATTEMPT, FAILURE_PREFIXES, SUCCESS_PREFIX, line_stamp
from cablake.schemas import LAKE_TRIP_SCHEMA, SOURCED_TRIP_SCHEMA, conform
from cablake.sinks.lake import write_files
from cablake.sources.csv_lines import parse_csv_lines

CSV_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

TASK_LOG_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("dag_id", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("task_id", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])


def read_stream(spark: SparkSession, source_dir: str, schema: T.StructType,
                files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving in ``source_dir``; each file is read whole."""
    r = spark.readStream.schema(schema)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(source_dir)


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _replace_result(path: str, finish: Callable[[DataFrame], DataFrame] | None = None):
    def write(batch: DataFrame, batch_id: int) -> None:
        (finish(batch) if finish else batch).write.mode("overwrite").parquet(path)
    return write


def _complete_aggregate(spark: SparkSession, agg: DataFrame, result_path: str, checkpoint: str,
                        finish: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    _run(agg.writeStream.outputMode("complete").foreachBatch(_replace_result(result_path, finish)), checkpoint)
    return _read_or_empty(spark, result_path, (finish(agg) if finish else agg).schema)


def stream_daily_dropoffs(spark: SparkSession, source_dir: str, zones: DataFrame, result_path: str,
                          checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Per drop-off date and location: trips, highest total and highest
    passenger count, kept current as trip files arrive."""
    trips = read_stream(spark, source_dir, SOURCED_TRIP_SCHEMA, files_per_batch)
    agg = attach_zones(trips, zones).groupBy(
        calendar_date("tpep_dropoff_datetime").alias("day_of_month"),
        F.col("dolocationid").alias("DOLocationID"),
    ).agg(
        F.count(F.lit(1)).alias("num_of_drops"),
        F.max("total_amount").alias("highest_fee_of_day"),
        F.max("passenger_count").alias("highest_passenger_count_of_day"),
    )
    out = _complete_aggregate(spark, agg, result_path, checkpoint)
    return out.orderBy(F.asc_nulls_last("day_of_month"), F.asc_nulls_last("DOLocationID"))


def stream_hourly_zone_pickups(spark: SparkSession, source_dir: str, result_path: str, checkpoint: str,
                               files_per_batch: int | None = None, allowed_lateness: str | None = None) -> DataFrame:
    """Trips and revenue per one-hour event-time window and pickup zone.

    Without ``allowed_lateness`` every record counts, however late, and the
    result holds all windows after each batch.  With it (e.g. "2 hours") a
    watermark lets Spark finalise a window once the watermark passes its end:
    the window is appended exactly once to the result, its state is dropped,
    and records later than that are ignored."""
    trips = read_stream(spark, source_dir, SOURCED_TRIP_SCHEMA, files_per_batch).where(
        F.col("tpep_pickup_datetime").isNotNull()
    )
    if allowed_lateness:
        return _hourly_with_watermark(spark, trips, result_path, checkpoint, allowed_lateness)
    agg = trips.groupBy(F.window("tpep_pickup_datetime", "1 hour").alias("w"), "pulocationid").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(exact_money("total_amount")).alias("_revenue"),
    )

    def finish(df: DataFrame) -> DataFrame:
        return df.select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
            "pulocationid", "trips", round_cents(F.col("_revenue")).alias("revenue"),
        )

    return _complete_aggregate(spark, agg, result_path, checkpoint, finish)


# Watermarks need zoned timestamps.  A wall-clock time is mapped to the instant
# that reads the same in UTC (microseconds since the wall-clock epoch), which no
# session time zone or daylight-saving change can move, and mapped back after.
def _wall_epoch():
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _as_instant(wall):
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _wall_epoch(), wall))


def _as_wall(instant):
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _wall_epoch())


def _hourly_with_watermark(spark: SparkSession, trips: DataFrame, result_path: str, checkpoint: str,
                           allowed_lateness: str) -> DataFrame:
    timed = trips.withColumn("_event", _as_instant(F.col("tpep_pickup_datetime"))).withWatermark(
        "_event", allowed_lateness
    )
    agg = timed.groupBy(F.window("_event", "1 hour").alias("w"), "pulocationid").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(exact_money("total_amount")).alias("_revenue"),
    )
    final = agg.select(
        _as_wall(F.col("w.start")).alias("window_start"), _as_wall(F.col("w.end")).alias("window_end"),
        "pulocationid", "trips", round_cents(F.col("_revenue")).alias("revenue"),
    )
    _run(final.writeStream.format("parquet").option("path", result_path).outputMode("append"), checkpoint)
    return _read_or_empty(spark, result_path, T.StructType([
        T.StructField("window_start", T.TimestampNTZType()), T.StructField("window_end", T.TimestampNTZType()),
        T.StructField("pulocationid", T.IntegerType()), T.StructField("trips", T.LongType()),
        T.StructField("revenue", T.DecimalType(38, 2)),
    ]))


def stream_borough_revenue(spark: SparkSession, source_dir: str, zones: DataFrame, result_path: str,
                           checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Revenue per pickup date and pickup borough, kept current.  Trips are
    enriched with both zones, so a repeated zone id at either end repeats the
    trip exactly as in the batch question."""
    trips = read_stream(spark, source_dir, SOURCED_TRIP_SCHEMA, files_per_batch)
    agg = attach_zones(trips, zones).groupBy(
        calendar_date("tpep_pickup_datetime").alias("date"), "PUBorough"
    ).agg(F.sum(exact_money("total_amount")).alias("_revenue"))

    def finish(df: DataFrame) -> DataFrame:
        return df.select("date", "PUBorough", round_cents(F.col("_revenue")).alias("total_revenue"))

    out = _complete_aggregate(spark, agg, result_path, checkpoint, finish)
    return out.orderBy(F.desc_nulls_first("total_revenue"))


def stream_dedupe_trips(spark: SparkSession, source_dir: str, output_path: str, checkpoint: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Append each distinct trip row once to ``output_path``.

    Copies of a row share their ``source_file`` (it is one of the columns),
    so the output, partitioned by source file, is itself the memory of what
    was passed on: each micro-batch drops its own copies (a hash aggregate that
    combines copies map-side, so a group of copies never lands in one task),
    removes rows already present in the output partitions of its own files,
    and appends the rest.  No state grows with the stream, and a batch replayed
    after a failure finds its rows already written and adds nothing."""
    trips = read_stream(spark, source_dir, SOURCED_TRIP_SCHEMA, files_per_batch)
    cols = SOURCED_TRIP_SCHEMA.fieldNames()

    def emit(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates()
        files = [r[0] for r in fresh.select("source_file").distinct().collect()]
        if not files:
            return
        seen = _read_partitions(batch.sparkSession, output_path, SOURCED_TRIP_SCHEMA, "source_file", files)
        if seen is not None:
            same = [fresh[c].eqNullSafe(seen[c]) for c in cols]
            cond = same[0]
            for c in same[1:]:
                cond = cond & c
            fresh = fresh.join(seen, cond, "left_anti")
        fresh.write.mode("append").partitionBy("source_file").parquet(output_path)

    _run(trips.writeStream.foreachBatch(emit), checkpoint)
    return _read_or_empty(spark, output_path, SOURCED_TRIP_SCHEMA)


def _read_partitions(spark: SparkSession, path: str, schema: T.StructType, column: str,
                     values: list[str]) -> DataFrame | None:
    """The rows of the named partitions of a partitioned Parquet folder (only
    those partitions are listed and read), or None before the first write."""
    try:
        return spark.read.schema(schema).parquet(path).where(F.col(column).isin(values))
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def load_new_months(spark: SparkSession, source_dir: str, lake_path: str, checkpoint: str,
                    files_per_batch: int | None = None) -> DataFrame:
    """Keep the month-partitioned lake current: load only trip files not loaded
    before.  The file source remembers loaded files in the checkpoint; a run
    that finds no new file writes nothing.  Each source file arrives whole, and
    its rows replace what the lake holds of it, so a replayed batch adds no
    copies and batch loads may write to the same lake."""
    trips = read_stream(spark, source_dir, SOURCED_TRIP_SCHEMA, files_per_batch)
    rows = trips.withColumn("source_month", month_of_file("source_file"))
    _run(rows.writeStream.foreachBatch(lambda batch, batch_id: write_files(batch, lake_path)), checkpoint)
    return _lake_so_far(spark, lake_path)


def stream_csv_ingest(spark: SparkSession, source_dir: str, lake_path: str, quarantine_path: str,
                      checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Parse raw CSV files as they arrive (each arriving Parquet file holds
    whole CSV files): valid files go to the lake, every line of a rejected file
    goes to the quarantine with its reason.

    Outputs are partitioned by file (below the month), and each batch replaces
    only the partitions of its own files, so replaying a batch after a failure
    rewrites the same files instead of adding copies.
    """
    lines = read_stream(spark, source_dir, CSV_LINE_SCHEMA, files_per_batch)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        trips, rejected, quarantine = parse_csv_lines(batch)
        write_files(conform(trips, LAKE_TRIP_SCHEMA), lake_path)
        file_reason = rejected.select("file_name", F.col("reason").alias("_file_reason"))
        q = batch.join(file_reason, "file_name").join(
            quarantine.select("file_name", "line_no", "reason"), ["file_name", "line_no"], "left"
        )
        (q.select("file_name", "line_no", F.coalesce("reason", "_file_reason").alias("reason"), "line")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("file_name").parquet(quarantine_path))

    _run(lines.writeStream.foreachBatch(ingest), checkpoint)
    return _lake_so_far(spark, lake_path)


def _lake_so_far(spark: SparkSession, lake_path: str) -> DataFrame:
    """The lake, empty before its first load."""
    return _read_or_empty(spark, lake_path, LAKE_TRIP_SCHEMA).select(*LAKE_TRIP_SCHEMA.fieldNames())


def stream_task_outcomes(spark: SparkSession, source_dir: str, result_path: str, checkpoint: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Per loader attempt: lines so far, the latest logged time and the
    outcome ('running' until a closing line arrives), kept current.

    Each batch stores what its own lines say about the attempts they belong
    to, in a folder of its own that a replay replaces; reading adds the batches
    up.  So a batch costs as much as its lines, however many attempts there
    have been, and the stream keeps no state."""
    logs = read_stream(spark, source_dir, TASK_LOG_SCHEMA, files_per_batch)
    failure = F.lit(False)
    for p in FAILURE_PREFIXES:
        failure = failure | F.col("line").contains(" - " + p)

    def facts(lines: DataFrame) -> DataFrame:
        return lines.groupBy(*ATTEMPT).agg(
            F.count(F.lit(1)).alias("lines"),
            F.max(line_stamp(F.col("line"))).alias("last_logged_at"),
            F.max(F.col("line").contains(" - " + SUCCESS_PREFIX)).alias("success"),
            F.max(failure).alias("failed"),
        )

    def store(batch: DataFrame, batch_id: int) -> None:
        facts(batch).write.mode("overwrite").parquet(f"{result_path}/batch={batch_id}")

    _run(logs.writeStream.foreachBatch(store), checkpoint)
    outcome = F.when(F.max("success"), "success").when(F.max("failed"), "failed").otherwise("running")
    return _read_or_empty(spark, result_path, facts(logs).schema).groupBy(*ATTEMPT).agg(
        F.sum("lines").alias("lines"), F.max("last_logged_at").alias("last_logged_at"), outcome.alias("outcome"))
