"""Jobs for data-quality reports, profiling and loader-log analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cablake.jobs.core import trips, zones
from cablake.loaders.lake import store_statistics
from cablake.plans import attempts
from cablake.plans import logs as lg
from cablake.plans import profiling as pf
from cablake.plans import quality as q
from cablake.plans import rides
from cablake.runtime import materialize, new_work_dir, read_table, table_path, unique_name


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trip_csv_lines").select("file_name", "line_no", "line")


def _logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "task_logs")


def validate_trip_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write rows that break a validity rule, with their codes, to a quarantine
    table and return it read back.  The trip table is only read."""
    out = out_dir or new_work_dir(spark, "trip_quarantine")
    q.validate_trip_records(trips(spark, tables_dir), zones(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def duplicate_trip_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.duplicate_trip_report(trips(spark, tables_dir))


def dedupe_trips(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the trip table without exact repeated rows and return it read back."""
    out = out_dir or new_work_dir(spark, "trips_deduplicated")
    q.dedupe_trips(trips(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def curate_trips(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the trips that stand as rides, each once, to one table and all
    other rows with the reason to a second; return the first read back."""
    out = out_dir or new_work_dir(spark, "curated_trips")
    judged = materialize(rides.judge_trips(trips(spark, tables_dir), zones(spark, tables_dir)), "judged-trips")
    judged.where("reason IS NULL").drop("copies", "reason").write.mode("overwrite").parquet(f"{out}/trips")
    rides.set_aside(judged).write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/trips")


def late_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.late_rows_report(trips(spark, tables_dir))


def zone_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.zone_key_conflicts(read_table(spark, tables_dir, "taxi_zones"))


def unmatched_zone_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.unmatched_zone_trips(trips(spark, tables_dir), zones(spark, tables_dir))


def csv_header_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.csv_header_drift(_lines(spark, tables_dir))


def source_file_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.source_file_check(read_table(spark, tables_dir, "source_files"))


def quarantine_csv_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every unloadable raw CSV line with its reason to a quarantine
    table and return it read back."""
    out = out_dir or new_work_dir(spark, "csv_quarantine")
    q.quarantine_csv_lines(_lines(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.profile_columns(read_table(spark, tables_dir, "yellow_trips"))


def table_statistics(spark: SparkSession, tables_dir: str, table_name: str | None = None) -> DataFrame:
    """Exact per-column statistics of the trip table.  The table is registered
    in the catalog over its files, and the statistics are stored beside it as
    ``<name>_statistics``."""
    name = table_name or unique_name("yellow_trips")
    source = read_table(spark, tables_dir, "yellow_trips")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
              f"LOCATION '{table_path(tables_dir, 'yellow_trips')}'")
    return store_statistics(spark, name)


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.load_audit(trips(spark, tables_dir))


def parse_task_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lg.parse_task_logs(_logs(spark, tables_dir))


def task_run_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lg.task_run_outcomes(_logs(spark, tables_dir))


def batch_insert_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lg.batch_insert_rates(_logs(spark, tables_dir))


def months_pending_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lg.months_pending_load(_logs(spark, tables_dir), read_table(spark, tables_dir, "source_files"))


def task_duration_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lg.task_duration_summary(_logs(spark, tables_dir))


def failure_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lg.failure_messages(_logs(spark, tables_dir))


def file_arrival_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.file_arrival_delay(read_table(spark, tables_dir, "source_files"))


def reconcile_loaded_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.reconcile_loaded_files(read_table(spark, tables_dir, "source_files"), trips(spark, tables_dir))


__all__ = [n for n in dir() if not n.startswith("_") and n != "annotations"]


def overlapping_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which load attempts ran side by side, and for how long."""
    return attempts.overlapping_loads(_logs(spark, tables_dir))


def load_failure_episodes(spark: SparkSession, tables_dir: str, gap_hours: int = 24) -> DataFrame:
    """Failed load attempts joined into episodes, with the tasks still waiting for a success."""
    return attempts.load_failure_episodes(_logs(spark, tables_dir), gap_hours)
