"""Readers of the zone lookup and of monthly trip files on storage."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

from cablake.schemas import LAKE_TRIP_SCHEMA, ZONE_SCHEMA
from cablake.sources.trips import read_trip_files
from cablake.sources.zones import read_zones
from tests.builders import trip, trips_df


def test_zone_csv_tokens_become_null(spark, scratch):
    folder = tempfile.mkdtemp(prefix="run-", dir=scratch)
    path = os.path.join(folder, "taxi_zone_lookup.csv")
    with open(path, "w") as f:
        f.write('"LocationID","Borough","Zone","service_zone"\n')
        f.write('1,"Eastvale","Harbor","Yellow Zone"\n')
        f.write('264,"Unknown","N/A","N/A"\n')
        f.write('265,"N/A","Outside of Service Area",\n')
        f.write('56,"Westbridge","Garford South ","Boro zone"\n')
        f.write('56,"Westbridge","Garford South Annex","NA"\n')
    zones = read_zones(spark, path)
    assert zones.schema == ZONE_SCHEMA
    got = sorted(tuple(r) for r in zones.collect())
    assert got == [
        (1, "Eastvale", "Harbor", "Yellow Zone"),
        (56, "Westbridge", "Garford South ", "Boro zone"),
        (56, "Westbridge", "Garford South Annex", None),
        (264, "Unknown", None, None),
        (265, None, "Outside of Service Area", None),
    ]


def test_monthly_files_name_their_rows(spark, scratch):
    staging = tempfile.mkdtemp(prefix="run-", dir=scratch)
    folder = tempfile.mkdtemp(prefix="run-", dir=scratch)
    for name, n in [("yellow_tripdata_2024-01.parquet", 2), ("yellow_tripdata_2024-02.parquet", 3)]:
        # A row dated in January inside the February file stays in February.
        rows = [trip(source_file=None) for _ in range(n)]
        trips_df(spark, rows).drop("source_file").coalesce(1).write.parquet(f"{staging}/{name}")
        shutil.copy(glob.glob(f"{staging}/{name}/part-*.parquet")[0], os.path.join(folder, name))
    out = read_trip_files(spark, folder)
    assert out.schema.simpleString() == LAKE_TRIP_SCHEMA.simpleString()
    got = sorted((r.source_file, r.source_month) for r in out.collect())
    assert got == [("yellow_tripdata_2024-01.parquet", "2024-01")] * 2 + [("yellow_tripdata_2024-02.parquet", "2024-02")] * 3


def test_months_with_other_types_load_as_one_table(spark, scratch):
    import tempfile

    from cablake.schemas import SOURCED_TRIP_SCHEMA
    from cablake.sources.trips import read_trip_files

    folder = tempfile.mkdtemp(prefix="run-", dir=scratch)
    for month, column in (("01", "2L"), ("02", "2.0D"), ("03", None)):
        rows = spark.range(3).selectExpr("int(id) as VendorID", *([f"{column} as passenger_count"] if column else []))
        rows.coalesce(1).write.parquet(f"{folder}/{month}")
        part = next(f for f in os.listdir(f"{folder}/{month}") if f.startswith("part-"))
        os.link(f"{folder}/{month}/{part}", f"{folder}/yellow_tripdata_2024-{month}.parquet")
    got = read_trip_files(spark, *[f"{folder}/yellow_tripdata_2024-{m}.parquet" for m in ("01", "02", "03")])
    assert got.schema.names[:-1] == SOURCED_TRIP_SCHEMA.names
    assert sorted((r.source_month, r.passenger_count) for r in got.collect() if r.source_month < "2024-03") == [
        ("2024-01", 2)] * 3 + [("2024-02", 2)] * 3
    assert got.where("source_month = '2024-03' AND passenger_count IS NULL").count() == 3


def test_percentages_of_very_large_counts(spark):
    from decimal import ROUND_HALF_UP, Decimal

    from cablake.functions import exact_pct

    pairs = [(10**12 + 7919 * i * i, 3 * 10**12 + 104729 * i) for i in range(2000)] + [(1, 0)]
    got = spark.createDataFrame(pairs, "n long, d long").select("n", "d", exact_pct("n", "d").alias("p")).collect()
    for r in got:
        wanted = (Decimal(r.n) * 100 / r.d).quantize(Decimal("0.01"), ROUND_HALF_UP) if r.d else None
        assert r.p == wanted
