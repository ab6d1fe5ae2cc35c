"""Layouts, stored summaries, statistics and typed CSV tables.  Small inputs are
made up for the tests."""

from __future__ import annotations

import bisect
import glob
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cablake.jobs import core
from cablake.loaders import layout, summaries
from cablake.plans.profiling import column_bounds, table_statistics
from cablake.sources import any_csv
from tests.compare import  rows_of
from tests.conftest import tables

TRIP = "vendorid int, tpep_pickup_datetime timestamp_ntz, pulocationid int, dolocationid int, trip_distance double, total_amount double"


@pytest.fixture
def folder(scratch):
    return tempfile.mkdtemp(prefix="run-", dir=scratch)


def test_any_filter_reads_under_half_of_the_files(spark, folder):
    trips, zones = core.trips(spark, tables("sf0.01")), core.zones(spark, tables("sf0.01"))
    stored = layout.store_for_any_filter(spark, trips, zones, folder, "any_filter_probe")
    assert Counter(rows_of(stored.drop("stored_file"))) == Counter(rows_of(core.enrich_trips(spark, tables("sf0.01"))))
    rows, ranges = trips.count(), {key: [] for key in layout.FILTER_KEYS}
    files = glob.glob(f"{folder}/*.parquet")
    assert 128 < len(files) <= layout.MOST_FILES
    columns = dict(zip(layout.FILTER_KEYS, ("tpep_pickup_datetime", "tpep_dropoff_datetime", "pulocationid", "dolocationid")))
    for file in files:
        group = pq.read_metadata(file).row_group(0)
        found = {group.column(i).path_in_schema: group.column(i).statistics for i in range(group.num_columns)}
        for key, column in columns.items():
            if found[column].has_min_max:
                low, high = found[column].min, found[column].max
                ranges[key].append((low.date(), high.date()) if "date" in key else (low, high))
    for key, column in columns.items():
        value = F.to_date(column) if "date" in key else F.col(column)
        for row in trips.groupBy(value.alias("value")).count().where("value IS NOT NULL").collect():
            if row["count"] <= rows / 5:
                assert sum(low <= row["value"] <= high for low, high in ranges[key]) < len(files) / 2, (key, row)


def test_halving_keeps_equal_values_together(spark):
    import numpy as np

    rows = [(None, 1), (5, 1), (5, 1), (5, 2), (7, 1), (9, 1)]
    halving = layout.halve(np.array([(layout.LOWEST if a is None else a, b) for a, b in rows]), 2)
    placed = spark.createDataFrame(rows, "a int, b int").select("a", "b", halving.part([F.col("a"), F.col("b")]).alias("part")).collect()
    parts = {}
    for a, b, part in placed:
        assert 0 <= part < 4 and parts.setdefault((a, b), part) == part
    assert len(set(parts.values())) > 2
    same = layout.halve(np.ones((4, 2), np.int64), 3)
    assert {r[0] for r in spark.range(3).select(same.part([F.lit(1), F.lit(1)])).collect()} == {0}


def _deliver(spark, folder, name, rows):
    spark.createDataFrame(rows, TRIP).coalesce(1).write.parquet(f"{folder}/{name}-rows")
    return glob.glob(f"{folder}/{name}-rows/*.parquet")[0]


def test_a_file_delivered_again_leaves_no_trace(spark, folder):
    import datetime as dt
    import os

    day = dt.datetime(2024, 1, 5, 8)
    names = {"one": "yellow_tripdata_2024-01_0.parquet", "two": "yellow_tripdata_2024-02_0.parquet"}

    def deliver(version, name, rows):
        os.makedirs(f"{folder}/{version}")
        target = f"{folder}/{version}/{names[name]}"
        os.rename(_deliver(spark, folder, f"{version}-{name}", rows), target)
        return target

    first = [deliver("a", "one", [(1, day, 4, 5, 2.0, 90.0), (1, None, None, 5, None, None)]), deliver("b", "two", [(1, day, 4, 5, 4.0, 10.125)])]
    refresh = lambda files: {tuple(r) for r in summaries.refresh_zone_report(spark, files, f"{folder}/report", "zone_report_probe").collect()}
    assert {(r[1], r[2], float(r[3] or 0), r[4], r[5]) for r in refresh(first)} == {(4, 2, 100.13, 3.0, 90.0), (None, 1, 0.0, None, None)}
    # Only the new version is there to be read.
    os.rename(first[1], f"{folder}/moved")
    found = refresh([deliver("c", "one", [(1, day, 4, 5, 8.0, 1.0)])])
    assert {(r[1], r[2], float(r[3]), r[4], r[5]) for r in found} == {(4, 2, 11.13, 6.0, 10.125)}
    assert {(r[1], r[2]) for r in refresh([deliver("d", "one", [])])} == {(4, 1)}


def test_statistics_count_dense_whole_numbers_as_bits(spark):
    rows = spark.range(100_000).selectExpr(
        "id - 50000 AS dense", "id % 7 AS few", "xxhash64(id) AS sparse", "IF(id % 2 = 0, CAST(id AS INT), NULL) AS half",
        "date_add(DATE'1960-01-01', CAST(id % 900 AS INT)) AS day", "IF(id % 3 = 0, -0.0D, 0.0D) AS zero", "CAST(NULL AS INT) AS nothing")
    found = table_statistics(rows)
    counts = {r.column_name: (r.distinct_count, r.null_count) for r in found.collect()}
    assert counts == {"dense": (100_000, 0), "few": (7, 0), "sparse": (100_000, 0), "half": (50_000, 50_000), "day": (900, 0), "zero": (1, 0),
                      "nothing": (0, 100_000)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "bitmap_construct_agg" in plan


def test_any_csv_tables(spark, folder):
    files = {"a.csv": ["n,N,,when,day,yes", "1,1.5,x,2024-01-01 10:00:00,2024-02-29,true", "-2,3,NaN,,,FALSE", "7,8", "99,1.,y,,,true", ""],
             "b.csv": ["only"], "c.csv": ["v", "99999999999999999999", "", "1"], "d.csv": ["t", "2024-02-30", "2024-02-28"]}
    lines = spark.createDataFrame([(f, i, line) for f, ls in files.items() for i, line in enumerate(ls, 1)], "file_name string, line_no long, line string")
    loaded = any_csv.load_any_csv(spark, lines, folder)
    found = {(r.file_name, r.position): (r.column_name, r.data_type, r.filled, r.rows) for r in loaded.columns.collect()}
    assert found == {
        ("a.csv", 1): ("n", "bigint", 3, 3), ("a.csv", 2): ("N", "double", 3, 3), ("a.csv", 3): ("", "string", 2, 3),
        ("a.csv", 4): ("when", "timestamp_ntz", 1, 3), ("a.csv", 5): ("day", "date", 1, 3), ("a.csv", 6): ("yes", "boolean", 3, 3),
        ("b.csv", 1): ("only", "string", 0, 0), ("c.csv", 1): ("v", "double", 2, 3), ("d.csv", 1): ("t", "string", 2, 2)}
    assert [tuple(r) for r in loaded.quarantine.collect()] == [("a.csv", 4, "7,8")]
    table = spark.read.parquet(f"{folder}/tables/csv_file=a.csv")
    assert table.columns == ["n", "N_2", "column_3", "when", "day", "yes"] and sorted(r[0] for r in table.collect()) == [-2, 1, 99]


def test_text_columns_do_not_slow_down_the_bounds_of_others(spark):
    rows = spark.createDataFrame([(1, 2.5, "a"), (3, None, "b")], "n int, amount double, name string")
    others, text = column_bounds(rows, {})
    assert "SortAggregate" not in others._jdf.queryExecution().executedPlan().toString()
    assert others.first().asDict() == {"rows": 2, "filled0": 2, "min0": "1", "max0": "3", "filled1": 1, "min1": "2.5", "max1": "2.5"}
    assert text.first().asDict() == {"rows": 2, "filled2": 2, "min2": "a", "max2": "b"}
