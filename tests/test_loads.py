"""Lake and database loads: reference SQL, reruns, stops and layout."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from cablake.jobs.core import trips as read_trips
from cablake.loaders import lake
from cablake.schemas import LAKE_TRIP_SCHEMA, SOURCED_TRIP_SCHEMA
from tests.builders import trip, trips_df, zones_df
from tests.compare import rows_of
from tests.conftest import tables


def fresh(scratch: str) -> str:
    return tempfile.mkdtemp(prefix="run-", dir=scratch)


def _month_rows(spark, month, n, **kw):
    rows = [trip(source_file=f"yellow_tripdata_{month}_p00-0.parquet", trip_distance=float(i), **kw) for i in range(n)]
    return trips_df(spark, rows)


def test_backfill_reruns_and_ranges(spark, scratch):
    path, name = f"{fresh(scratch)}/lake", "lake_probe"
    jan, feb, mar = (_month_rows(spark, m, n) for m, n in [("2024-01", 3), ("2024-02", 4), ("2024-03", 5)])
    everything = jan.unionByName(feb).unionByName(mar)
    first = rows_of(lake.backfill_lake(spark, everything, path, name))
    again = rows_of(lake.backfill_lake(spark, everything, path, name))
    assert sorted(first, key=str) == sorted(again, key=str) and len(first) == 12
    # Reload February with new content: January and March keep their rows.
    feb2 = _month_rows(spark, "2024-02", 2, vendorid=2)
    after = lake.backfill_lake(spark, feb2, path, name, "2024-02", "2024-02")
    counts = {r.source_month: r["count"] for r in after.groupBy("source_month").count().collect()}
    assert counts == {"2024-01": 3, "2024-02": 2, "2024-03": 5}
    # A month in range without input rows ends empty.
    after = lake.backfill_lake(spark, feb2, path, name, "2024-02", "2024-03")
    counts = {r.source_month: r["count"] for r in after.groupBy("source_month").count().collect()}
    assert counts == {"2024-01": 3, "2024-02": 2}
    assert spark.table(name).count() == 5


def test_backfill_casts_months_to_declared_schema(spark, scratch):
    odd = _month_rows(spark, "2024-04", 2).select(
        F.col("vendorid").cast("bigint").alias("VendorID"),
        *[F.col(c) for c in SOURCED_TRIP_SCHEMA.fieldNames()[1:] if c != "airport_fee"],
    )
    out = lake.backfill_lake(spark, odd, f"{fresh(scratch)}/lake", "lake_cast_probe")
    assert out.schema == LAKE_TRIP_SCHEMA
    assert {r.airport_fee for r in out.collect()} == {None}


def test_stream_and_backfill_share_a_lake(spark, scratch):
    from cablake.streaming import load_new_months

    old, new = _month_rows(spark, "2024-01", 5), _month_rows(spark, "2024-02", 3)
    for stream_first in (True, False):
        work = fresh(scratch)
        new.write.parquet(f"{work}/incoming")
        loads = [lambda: load_new_months(spark, f"{work}/incoming", f"{work}/lake", f"{work}/checkpoint"),
                 lambda: lake.backfill_lake(spark, old, f"{work}/lake", "shared_lake_probe")]
        for load in loads if stream_first else loads[::-1]:
            stored = load()
        assert {r.source_month: r["count"] for r in stored.groupBy("source_month").count().collect()} == {"2024-01": 5, "2024-02": 3}


def test_backfill_empties_files_that_a_month_no_longer_has(spark, scratch):
    path = f"{fresh(scratch)}/lake"
    first = _month_rows(spark, "2024-01", 3)
    other = first.withColumn("source_file", F.lit("yellow_tripdata_2024-01_p01-0.parquet"))
    assert lake.backfill_lake(spark, first.unionByName(other), path, "stale_probe").count() == 6
    assert lake.backfill_lake(spark, other, path, "stale_probe").count() == 3 == spark.table("stale_probe").count()


def test_csv_lake_keeps_earlier_rows_of_rejected_files(spark, scratch):
    header = ("vendorid,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,ratecodeid,"
              "store_and_fwd_flag,pulocationid,dolocationid,payment_type,fare_amount,extra,mta_tax,tip_amount,"
              "tolls_amount,improvement_surcharge,total_amount,congestion_surcharge")
    good = "1,2021-01-01 00:30:10,2021-01-01 00:36:12,1,2.1,1,N,142,43,2,8,3,0.5,0,0,0.3,11.8,2.5"
    schema = "file_name string, line_no bigint, line string"
    path = f"{fresh(scratch)}/lake"
    first = spark.createDataFrame([("yellow_tripdata_2021-01_p00-0.csv.gz", i + 1, t) for i, t in enumerate([header, good, good])], schema)
    assert lake.load_csv_to_lake(spark, first, path, "csv_lake_probe").table.count() == 2
    # A second file of the month arrives: the first keeps its rows.
    second = first.withColumn("file_name", F.lit("yellow_tripdata_2021-01_p01-0.csv.gz"))
    assert lake.load_csv_to_lake(spark, second.where("line_no < 3"), path, "csv_lake_probe").table.count() == 3
    # Made-up broken copy of the first file: an error page saved under its name.
    broken = spark.createDataFrame([("yellow_tripdata_2021-01_p00-0.csv.gz", 1, "<!DOCTYPE html>")], schema)
    result = lake.load_csv_to_lake(spark, broken.unionByName(second), path, "csv_lake_probe")
    assert result.table.count() == 4
    assert [(r.file_name, r.reason) for r in result.rejected.collect()] == [
        ("yellow_tripdata_2021-01_p00-0.csv.gz", "not_trip_file")]


def test_cluster_layout_law(spark, scratch):
    out = lake.cluster_table(spark, read_trips(spark, tables("sf0.01")), f"{fresh(scratch)}/trips", partitions=8)
    files = (
        out.select(F.col("_metadata.file_path").alias("f"), F.to_date("tpep_pickup_datetime").alias("d"),
                   "pulocationid", F.col("_metadata.row_index").alias("i"))
    )
    ranges = sorted(
        (r.lo, r.hi, r.f) for r in files.groupBy("f").agg(F.min("d").alias("lo"), F.max("d").alias("hi")).collect()
        if r.lo is not None
    )
    assert len(ranges) > 1
    for (lo1, hi1, _), (lo2, hi2, _), in zip(ranges, ranges[1:]):
        assert hi1 <= lo2
    # Inside each file: rows ordered by pickup date, then pickup location, NULL pickups last.
    by_file = {}
    for r in files.orderBy("f", "i").collect():
        by_file.setdefault(r.f, []).append((r.d is None, r.d or dt.date.min, r.pulocationid is None, r.pulocationid or 0))
    for keys in by_file.values():
        assert keys == sorted(keys)
    assert out.count() == read_trips(spark, tables("sf0.01")).count()


def test_a_task_can_sort_the_rows_of_a_file():
    # An enriched trip takes up to 500 bytes in memory.
    assert lake.ROWS_PER_FILE * 500 <= 500_000_000


def test_consolidated_snapshot_is_a_snapshot(spark, scratch):
    work = fresh(scratch)
    zones = zones_df(spark, [(1, "Eastvale", "Harbor", "Yellow Zone")])
    path = f"{work}/snapshot"
    first = lake.refresh_consolidated_trips(spark, trips_df(spark, [trip(), trip()]), zones, path, "snap_probe")
    assert first.count() == 2
    stats = {r[0]: r[1] for r in spark.sql("DESCRIBE TABLE EXTENDED snap_probe").collect()}
    assert "2 rows" in stats.get("Statistics", "")
    stored = {r.column_name: (r.row_count, r.min_value) for r in spark.table("snap_probe_statistics").collect()}
    assert stored["PUBorough"] == (2, "Eastvale")
    again = lake.refresh_consolidated_trips(spark, trips_df(spark, [trip()]), zones, path, "snap_probe")
    assert again.count() == 1
