"""Data-quality reports, profiling and log analytics against reference SQL
and brute-force checks."""

from __future__ import annotations

import datetime as dt
import math

import pyarrow.parquet as pq
import pytest

from cablake.jobs import quality as jobs
from cablake.plans import profiling, quality, rides
from tests.builders import trip, trips_df, zones_df
from tests.conftest import tables


def test_trips_set_aside_with_their_reason(spark, monkeypatch):
    early, late = dt.datetime(2024, 2, 1, 9), dt.datetime(2024, 2, 1, 10)
    rows = [
        *[trip()] * 6,
        *[trip(fare_amount=-9.0, total_amount=-9.0, vendorid=2)] * 2,
        trip(fare_amount=9.0, total_amount=12.0, vendorid=2),
        trip(fare_amount=8.0, total_amount=12.0, vendorid=2),
        trip(tpep_pickup_datetime=late, tpep_dropoff_datetime=early),
        trip(tpep_pickup_datetime=None),
        trip(dolocationid=77), trip(pulocationid=None),
    ]
    # Copies are written in parts of two.
    monkeypatch.setattr(rides, "COPIES_PER_TASK", 2)
    zones = zones_df(spark, [(1, "Eastvale", "Harbor", "Yellow Zone"), (2, None, None, None), (2, "Eastvale", None, None)])
    judged = rides.judge_trips(trips_df(spark, rows), zones)
    assert judged.where("reason IS NULL").count() == 2
    reasons = {r.reason: r["count"] for r in rides.set_aside(judged).groupBy("reason").count().collect()}
    assert reasons == {"repeat": 6, "refund": 1, "refunded": 1, "bad_time": 2, "unknown_zone": 2}


def _as_value(text, kind):
    if text is None:
        return None
    if kind in ("int", "bigint"):
        return int(text)
    if kind == "double":
        return float(text)
    if kind == "timestamp_ntz":
        return dt.datetime.fromisoformat(text)
    return text


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_table_statistics_brute_force(spark, scale):
    table = pq.read_table(f"{tables(scale)}/yellow_trips.parquet").to_pylist()
    got = {r.column_name: r for r in jobs.table_statistics(spark, tables(scale)).collect()}
    kinds = {f.name: f.dataType.simpleString() for f in spark.read.parquet(f"{tables(scale)}/yellow_trips.parquet").schema}
    assert set(got) == set(kinds)
    for name, kind in kinds.items():
        values = [row[name] for row in table]
        present = [v for v in values if v is not None and not (isinstance(v, float) and math.isnan(v))]
        normal = {0.0 if v == 0 else v for v in present}
        r = got[name]
        assert r.row_count == len(values)
        assert r.null_count == len(values) - len([v for v in values if v is not None])
        assert r.distinct_count == len(normal), name
        assert _as_value(r.min_value, kind) == (min(present) if present else None), name
        assert _as_value(r.max_value, kind) == (max(present) if present else None), name


def test_table_statistics_stored_in_catalog(spark):
    jobs.table_statistics(spark, tables("sf0.001"), table_name="stats_probe")
    info = {r[0]: r[1] for r in spark.sql("DESCRIBE TABLE EXTENDED stats_probe").collect()}
    exact = {r.column_name: r for r in spark.table("stats_probe_statistics").collect()}
    assert f"{exact['vendorid'].row_count} rows" in info["Statistics"]
    assert exact["vendorid"].distinct_count > 1
    assert exact["store_and_fwd_flag"].max_value == "Y"


def test_validation_codes_in_rule_order(spark):
    zones = zones_df(spark, [(1, "Eastvale", "Harbor", "Yellow Zone"), (2, "Eastvale", "Dock", "Boro Zone")])
    rows = [
        trip(),
        trip(tpep_pickup_datetime=dt.datetime(2024, 2, 3, 10), tpep_dropoff_datetime=dt.datetime(2024, 2, 3, 9),
             dolocationid=77, total_amount=-13.5, fare_amount=-10.0, tip_amount=0.0, mta_tax=-0.5,
             improvement_surcharge=-1.0, extra=-2.0),
        trip(tpep_dropoff_datetime=None, total_amount=None),
        trip(total_amount=13.51),
        trip(total_amount=13.52),
    ]
    got = [r.violations for r in quality.validate_trip_records(trips_df(spark, rows), zones).collect()]
    assert sorted(got) == sorted([
        ["negative_duration", "outside_month", "unknown_zone", "negative_total"],
        ["null_time", "total_mismatch"],
        ["total_mismatch"],
    ])
