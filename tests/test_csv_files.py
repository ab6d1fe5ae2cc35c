"""Reading trip CSV files from storage: exact line numbers across splits,
gzip files, conversion to Parquet and refusal of bad input."""

from __future__ import annotations

import gzip
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from cablake.loaders import lake
from cablake.sources import csv_files

HEADER = ("VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,RatecodeID,"
          "store_and_fwd_flag,PULocationID,DOLocationID,payment_type,fare_amount,extra,mta_tax,tip_amount,"
          "tolls_amount,improvement_surcharge,total_amount,congestion_surcharge")


def _line(i: int) -> str:
    return f"1,2021-01-01 00:{i % 60:02d}:10,2021-01-01 01:{i % 60:02d}:12,1.0,{i}.5,1,N,142,43,2,8,3,0.5,0,0,0.3,11.8,2.5"


def test_line_numbers_exact_across_splits(spark, scratch):
    folder = tempfile.mkdtemp(prefix="run-", dir=scratch)
    lines = [HEADER] + [_line(i) for i in range(2000)] + [""]
    with open(os.path.join(folder, "yellow_tripdata_2021-01_p00-0.csv"), "w") as f:
        f.write("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
        got = csv_files.read_csv_lines(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted((r.line_no, r.line) for r in got) == [(i + 1, t) for i, t in enumerate(lines)]


def test_lines_survive_another_split_size(spark, scratch):
    folder = tempfile.mkdtemp(prefix="run-", dir=scratch)
    lines = [HEADER] + [_line(i) for i in range(3000)]
    with open(os.path.join(folder, "yellow_tripdata_2021-01_p00-0.csv"), "w") as f:
        f.write("\n".join(lines) + "\n")
    with gzip.open(os.path.join(folder, "yellow_tripdata_2021-02_p00-0.csv.gz"), "wt") as f:
        f.write("\n".join(lines) + "\n")
    got = csv_files.read_csv_lines(spark, folder)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
        rows = got.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted((r.line_no, r.line) for r in rows) == sorted((i + 1, t) for i, t in enumerate(lines) for _ in range(2))


def test_gzip_file_and_conversion(spark, scratch):
    folder = tempfile.mkdtemp(prefix="run-", dir=scratch)
    path = os.path.join(folder, "yellow_tripdata_2021-02_p00-0.csv.gz")
    with gzip.open(path, "wt") as f:
        f.write("\n".join([HEADER, _line(1), _line(2)]) + "\n")
    out = csv_files.csv_to_parquet(spark, path, os.path.join(folder, "out"))
    assert sorted(r.trip_distance for r in out.collect()) == [1.5, 2.5]
    assert {r.source_file for r in out.collect()} == {"yellow_tripdata_2021-02_p00-0.csv.gz"}


def test_conversion_of_plain_files_in_many_splits(spark, scratch):
    folder = tempfile.mkdtemp(prefix="run-", dir=scratch)
    data = [_line(i) for i in range(1500)]
    # With an empty last line, a repeated header and a broken line (made up), each in its own file.
    cases = {"clean": data, "tail": data + [""], "header": data + [HEADER], "broken": data[:700] + ["1,2"] + data[700:]}
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
        for name, lines in cases.items():
            path = os.path.join(folder, f"{name}_2021-01.csv")
            with open(path, "w") as f:
                f.write("\n".join([HEADER, *lines]) + "\n")
            if name in ("clean", "tail"):
                out = csv_files.csv_to_parquet(spark, path, f"{folder}/{name}")
                assert sorted(r.trip_distance for r in out.select("trip_distance").collect()) == [i + 0.5 for i in range(1500)]
            else:
                with pytest.raises(ValueError, match="1 bad lines"):
                    csv_files.csv_to_parquet(spark, path, f"{folder}/{name}")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_many_files_are_converted_together(spark, scratch):
    folder = tempfile.mkdtemp(prefix="run-", dir=scratch)
    # Made-up faults: an empty last line (allowed) in the second file, a broken line in the third.
    for month, tail in enumerate(([], [""], ["1,2"]), 1):
        with gzip.open(os.path.join(folder, f"yellow_tripdata_2021-{month:02d}.csv.gz"), "wt") as f:
            f.write("\n".join([HEADER, *map(_line, range(month)), *tail]) + "\n")
    source = [f"{folder}/*.csv.gz"]
    with pytest.raises(ValueError, match="2021-03.csv.gz rejected"):
        csv_files.csv_to_parquet(spark, source, f"{folder}/refused")
    assert not os.path.exists(f"{folder}/refused")
    out = csv_files.csv_to_parquet(spark, source, f"{folder}/trips", f"{folder}/rejected")
    assert {r.source_file[-9:-7]: r["count"] for r in out.groupBy("source_file").count().collect()} == {"01": 1, "02": 2}
    assert [(r.file_name[-9:-7], r.reason) for r in spark.read.parquet(f"{folder}/rejected").collect()] == [("03", "field_count")]


def test_files_that_are_no_gzip_are_reported(spark, scratch):
    folder = tempfile.mkdtemp(prefix="run-", dir=scratch)
    # Made-up error page, saved unzipped under a data file's name.
    with open(os.path.join(folder, "yellow_tripdata_2021-05_p00-0.csv.gz"), "w") as f:
        f.write("<html>Not Found</html>\n")
    for n in (0, 2):
        if n:
            with gzip.open(os.path.join(folder, "yellow_tripdata_2021-06_p00-0.csv.gz"), "wt") as f:
                f.write("\n".join([HEADER, *map(_line, range(n))]) + "\n")
        load = lake.csv_files_to_lake(spark, [f"{folder}/*.csv.gz"], f"{folder}/lake{n}", f"no_gzip_{n}")
        assert load.table.count() == n
        assert [(r.file_name[16:23], r.reason) for r in load.rejected.collect()] == [("2021-05", "not_gzip")]


def test_conversion_refuses_bad_input(spark, scratch):
    folder = tempfile.mkdtemp(prefix="run-", dir=scratch)
    with pytest.raises(ValueError):
        csv_files.csv_to_parquet(spark, os.path.join(folder, "yellow_tripdata_2021-02.parquet"), os.path.join(folder, "x"))
    # Made-up error page saved under a data file's name.
    page = os.path.join(folder, "yellow_tripdata_2021-03_p00-0.csv.gz")
    with gzip.open(page, "wt") as f:
        f.write("<!DOCTYPE html>\n<html><body>Not Found</body></html>\n")
    with pytest.raises(ValueError, match="not_trip_file"):
        csv_files.csv_to_parquet(spark, page, os.path.join(folder, "y"))
    assert not os.path.exists(os.path.join(folder, "y"))


def test_only_lines_of_unclean_files_are_stored(spark, scratch, monkeypatch):
    folder = tempfile.mkdtemp(prefix="run-", dir=scratch)
    data = [_line(i) for i in range(5)]
    fee = [HEADER + ",airport_fee", *(line + ",1.25" for line in data)]
    # Made-up faults: an empty last line (allowed), no header, a header further down, lines of both kinds, a broken line.
    files = {"01": [HEADER, *data], "02": fee, "03": [HEADER, *data, ""], "04": data, "05": [data[0], HEADER, *data[1:]],
             "06": [*fee, data[0]], "07": [HEADER, *data, "1,2"], "08": [HEADER]}
    for month, lines in files.items():
        with gzip.open(os.path.join(folder, f"yellow tripdata_2021-{month}.csv.gz"), "wt") as f:
            f.write("\n".join(lines) + "\n")
    stored = []

    def read(*args, **kwargs):
        stored.append(csv_files.read_csv_lines(*args, **kwargs))
        return stored[-1]

    monkeypatch.setattr(lake, "read_csv_lines", read)
    load = lake.csv_files_to_lake(spark, [f"{folder}/*.csv.gz"], f"{folder}/lake", "mostly_clean")
    months = lambda df, name: sorted(r[0][-9:-7] for r in df.select(name).distinct().collect())
    assert months(stored[0], "file_name") == ["03", "04", "05", "06", "07"]
    assert {r.source_month[-2:]: (r["count"], r.fees) for r in load.table.groupBy("source_month").agg(
        F.count("*").alias("count"), F.sum("airport_fee").alias("fees")).collect()} == {"01": (5, None), "02": (5, 6.25), "03": (5, None)}
    assert months(load.rejected, "file_name") == ["04", "05", "06", "07"]
