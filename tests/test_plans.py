"""Physical plans: enrichment never shuffles the trips, aggregates combine
map-side, scans read only the needed columns with filters pushed down, lake
reads prune months, and no Python runs per row."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from cablake.jobs import core, quality, reports
from cablake.loaders import lake
from tests.conftest import tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_broadcasts_the_zone_lookup(spark):
    p = plan(core.enrich_trips(spark, tables("sf0.01")))
    assert p.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in p


def test_aggregates_are_partial_before_the_shuffle(spark):
    p = plan(core.daily_dropoffs(spark, tables("sf0.01")))
    assert "partial_count" in p and "partial_max" in p


def test_scan_reads_only_needed_columns(spark):
    p = plan(core.daily_dropoffs(spark, tables("sf0.01")))
    scan = next(line for line in p.splitlines() if "FileScan parquet" in line and "yellow_trips" in line)
    assert "fare_amount" not in scan and "tip_amount" not in scan


def test_tip_filter_reaches_the_scan(spark):
    p = plan(core.tips_above_cost(spark, tables("sf0.01")))
    assert "GreaterThan(total_amount,0.0)" in p


def test_lake_month_filter_prunes_partitions(spark, scratch):
    path = f"{tempfile.mkdtemp(prefix='run-', dir=scratch)}/lake"
    t = core.trips(spark, tables("sf0.001"))
    table = lake.backfill_lake(spark, t, path, "plan_probe_lake")
    p = plan(table.where(F.col("source_month") == "2024-03"))
    assert "PartitionFilters: [isnotnull(source_month" in p and "2024-03" in p


@pytest.mark.parametrize("job", [
    core.daily_borough_revenue, core.daily_trip_share, reports.refund_pairs, reports.fare_outliers_by_route,
    reports.top_pickup_zones_per_day, quality.duplicate_trip_report, quality.quarantine_csv_lines,
    quality.task_run_outcomes,
])
def test_no_python_evaluation(spark, job):
    p = plan(job(spark, tables("sf0.01")))
    assert "EvalPython" not in p and "PythonUDF" not in p and "FlatMapGroupsInPandas" not in p


def test_oversized_lookup_falls_back_to_a_shuffle_join(spark):
    from cablake.operators import enrich
    from tests.compare import rows_of

    trips, zones = core.trips(spark, tables("odd")), core.zones(spark, tables("odd"))
    broadcast = enrich.attach_zones(trips, zones)
    shuffled = enrich.attach_zones(trips, zones, max_broadcast_rows=1)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    old_aqe = spark.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold", None)
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
        assert "SortMergeJoin" in plan(shuffled) or "ShuffledHashJoin" in plan(shuffled)
        assert sorted(rows_of(shuffled), key=str) == sorted(rows_of(broadcast), key=str)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        if old_aqe is None:
            spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
        else:
            spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", old_aqe)
