"""Streaming jobs over hand-built arriving files: restarts, replays, late rows
and runs that find nothing new."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

from pyspark.sql import functions as F

from cablake import streaming
from cablake.plans import core as core_plans
from cablake.plans import quality
from tests.builders import BASIC_ZONES, trip, trips_df, zones_df
from tests.compare import rows_of
from cablake.sources.zones import clean_zones


def _folders(scratch):
    base = tempfile.mkdtemp(prefix="run-", dir=scratch)
    return f"{base}/incoming", f"{base}/out", f"{base}/checkpoint"


def _arrive(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def _files(path):
    found = []
    for root, _, names in os.walk(path):
        found += [n for n in names if n.endswith(".parquet")]
    return sorted(found)


def test_load_new_months_resumes_and_loads_each_file_once(spark, scratch):
    incoming, lake, ck = _folders(scratch)
    jan = trips_df(spark, [trip(source_file="yellow_tripdata_2024-01_p00-0.parquet") for _ in range(3)])
    feb = trips_df(spark, [trip(source_file="yellow_tripdata_2024-02_p00-0.parquet",
                                tpep_pickup_datetime=dt.datetime(2024, 1, 31, 23, 50))])
    _arrive(jan, incoming)
    assert streaming.load_new_months(spark, incoming, lake, ck).count() == 3
    before = _files(lake)
    # A run that finds no new file writes nothing.
    assert streaming.load_new_months(spark, incoming, lake, ck).count() == 3
    assert _files(lake) == before
    _arrive(feb, incoming)
    out = streaming.load_new_months(spark, incoming, lake, ck)
    months = {r.source_month: r["count"] for r in out.groupBy("source_month").count().collect()}
    assert months == {"2024-01": 3, "2024-02": 1}


def test_stream_dedupe_across_batches_and_restarts(spark, scratch):
    incoming, out, ck = _folders(scratch)
    a, b = trip(), trip(vendorid=2, passenger_count=None)
    _arrive(trips_df(spark, [a, a, b]), incoming)
    streaming.stream_dedupe_trips(spark, incoming, out, ck)
    _arrive(trips_df(spark, [a, b, b, trip(vendorid=None)]), incoming)
    result = streaming.stream_dedupe_trips(spark, incoming, out, ck)
    assert result.count() == 3
    assert result.exceptAll(quality.dedupe_trips(trips_df(spark, [a, b, trip(vendorid=None)]))).count() == 0


def test_stream_daily_dropoffs_keeps_late_rows(spark, scratch):
    incoming, out, ck = _folders(scratch)
    zones = clean_zones(zones_df(spark, BASIC_ZONES))
    early = [trip(tpep_dropoff_datetime=dt.datetime(2024, 3, 1, 10), total_amount=5.0)]
    late = [trip(tpep_dropoff_datetime=dt.datetime(2024, 1, 1, 10), total_amount=7.0),
            trip(tpep_dropoff_datetime=dt.datetime(2024, 3, 1, 11), total_amount=9.0, passenger_count=4)]
    _arrive(trips_df(spark, early), incoming)
    streaming.stream_daily_dropoffs(spark, incoming, zones, out, ck)
    _arrive(trips_df(spark, late), incoming)
    got = rows_of(streaming.stream_daily_dropoffs(spark, incoming, zones, out, ck))
    want = rows_of(core_plans.daily_dropoffs(core_plans.enrich_trips(trips_df(spark, early + late), zones, None)))
    assert got == want == [(dt.date(2024, 1, 1), 2, 1, 7.0, 1), (dt.date(2024, 3, 1), 2, 2, 9.0, 4)]


def test_stream_hourly_windows(spark, scratch):
    incoming, out, ck = _folders(scratch)
    rows = [trip(tpep_pickup_datetime=dt.datetime(2024, 5, 1, 9, 59, 59), total_amount=1.005),
            trip(tpep_pickup_datetime=dt.datetime(2024, 5, 1, 9, 0, 0), total_amount=2.0),
            trip(tpep_pickup_datetime=dt.datetime(2024, 5, 1, 10, 0, 0), total_amount=None),
            trip(tpep_pickup_datetime=None)]
    _arrive(trips_df(spark, rows[:2]), incoming)
    streaming.stream_hourly_zone_pickups(spark, incoming, out, ck)
    _arrive(trips_df(spark, rows[2:]), incoming)
    got = sorted(tuple(r) for r in streaming.stream_hourly_zone_pickups(spark, incoming, out, ck).collect())
    assert got == [
        (dt.datetime(2024, 5, 1, 9), dt.datetime(2024, 5, 1, 10), 1, 2, decimal.Decimal("3.01")),
        (dt.datetime(2024, 5, 1, 10), dt.datetime(2024, 5, 1, 11), 1, 1, None),
    ]


def test_stream_task_outcomes_span_batches(spark, scratch):
    incoming, out, ck = _folders(scratch)
    schema = "line_id bigint, dag_id string, run_id string, task_id string, attempt int, line_no int, line string"
    first = [(1, "d", "r", "t", 1, 1, "[2025-03-02T06:00:01.000+0000] {a} INFO - Starting attempt 1 of 2")]
    second = [(2, "d", "r", "t", 1, 2, "[2025-03-02T06:00:05.500+0000] {a} INFO - Marking task as SUCCESS. dag_id=d")]
    _arrive(spark.createDataFrame(first, schema), incoming)
    r1 = streaming.stream_task_outcomes(spark, incoming, out, ck).first()
    assert (r1.lines, r1.outcome) == (1, "running")
    _arrive(spark.createDataFrame(second, schema), incoming)
    r2 = streaming.stream_task_outcomes(spark, incoming, out, ck).first()
    assert (r2.lines, r2.outcome, r2.last_logged_at) == (2, "success", dt.datetime(2025, 3, 2, 6, 0, 5, 500000))


def test_stream_csv_ingest_quarantines_rejected_files(spark, scratch):
    incoming, out, ck = _folders(scratch)
    header = ("vendorid,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,ratecodeid,"
              "store_and_fwd_flag,pulocationid,dolocationid,payment_type,fare_amount,extra,mta_tax,tip_amount,"
              "tolls_amount,improvement_surcharge,total_amount,congestion_surcharge")
    good = "1,2021-01-01 00:30:10,2021-01-01 00:36:12,1,2.1,1,N,142,43,2,8,3,0.5,0,0,0.3,11.8,2.5"
    schema = "file_name string, line_no bigint, line string"
    ok = [("yellow_tripdata_2021-01_p00-0.csv.gz", i + 1, t) for i, t in enumerate([header, good, good, ""])]
    bad = [("yellow_tripdata_2021-02_p00-0.csv.gz", i + 1, t) for i, t in enumerate([header, good, "1,NaT"])]
    lake, quarantine = f"{out}/lake", f"{out}/quarantine"
    _arrive(spark.createDataFrame(ok, schema), incoming)
    streaming.stream_csv_ingest(spark, incoming, lake, quarantine, ck)
    _arrive(spark.createDataFrame(bad, schema), incoming)
    result = streaming.stream_csv_ingest(spark, incoming, lake, quarantine, ck)
    assert result.count() == 2 and {r.source_month for r in result.collect()} == {"2021-01"}
    q = sorted((r.line_no, r.reason) for r in spark.read.parquet(quarantine).collect())
    assert q == [(1, "field_count"), (2, "field_count"), (3, "field_count")]
    # Nothing new: a further run changes nothing.
    assert streaming.stream_csv_ingest(spark, incoming, lake, quarantine, ck).count() == 2


def test_stream_dedupe_replayed_batch_adds_nothing(spark, scratch):
    incoming, out, ck = _folders(scratch)
    rows = [trip(), trip(), trip(vendorid=2), trip(vendorid=2, source_file="yellow_tripdata_2024-02_p00-0.parquet")]
    _arrive(trips_df(spark, rows), incoming)
    assert streaming.stream_dedupe_trips(spark, incoming, out, ck).count() == 3
    # The batch is processed again from scratch (its progress record was lost after the write).
    again = streaming.stream_dedupe_trips(spark, incoming, out, ck + "_lost")
    assert again.count() == 3


def test_hourly_windows_with_allowed_lateness(spark, scratch):
    incoming, out, ck = _folders(scratch)
    first = [trip(tpep_pickup_datetime=dt.datetime(2024, 5, 1, 9, 10), total_amount=2.0),
             trip(tpep_pickup_datetime=dt.datetime(2024, 5, 1, 9, 40), total_amount=3.0)]
    later = [trip(tpep_pickup_datetime=dt.datetime(2024, 5, 1, 13, 5), total_amount=4.0)]
    too_late = [trip(tpep_pickup_datetime=dt.datetime(2024, 5, 1, 9, 50), total_amount=100.0)]
    _arrive(trips_df(spark, first), incoming)
    streaming.stream_hourly_zone_pickups(spark, incoming, out, ck, allowed_lateness="1 hour")
    _arrive(trips_df(spark, later), incoming)
    streaming.stream_hourly_zone_pickups(spark, incoming, out, ck, allowed_lateness="1 hour")
    _arrive(trips_df(spark, too_late), incoming)
    _arrive(trips_df(spark, [trip(tpep_pickup_datetime=dt.datetime(2024, 5, 1, 16, 0))]), incoming)
    got = sorted(tuple(r) for r in streaming.stream_hourly_zone_pickups(
        spark, incoming, out, ck, allowed_lateness="1 hour").collect())
    # The 09:00 window is final once the watermark passes 10:00 and is written once; the record
    # that arrives after that, more than an hour late, is the one the caller chose to drop.
    assert got[0] == (dt.datetime(2024, 5, 1, 9), dt.datetime(2024, 5, 1, 10), 1, 2, decimal.Decimal("5.00"))
    assert [g[0] for g in got].count(dt.datetime(2024, 5, 1, 9)) == 1


def test_empty_source_folders_give_empty_results(spark, scratch):
    incoming, out, ck = _folders(scratch)
    os.makedirs(incoming)
    zones = clean_zones(zones_df(spark, BASIC_ZONES))
    results = [
        streaming.stream_task_outcomes(spark, incoming, f"{out}/1", f"{ck}/1"),
        streaming.stream_daily_dropoffs(spark, incoming, zones, f"{out}/2", f"{ck}/2"),
        streaming.stream_hourly_zone_pickups(spark, incoming, f"{out}/3", f"{ck}/3"),
        streaming.stream_borough_revenue(spark, incoming, zones, f"{out}/4", f"{ck}/4"),
    ]
    assert [result.count() for result in results] == [0, 0, 0, 0] and all(result.columns for result in results)
