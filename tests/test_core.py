"""The enriched-trip questions against reference SQL and hand-built edge rows."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from cablake.jobs import core as jobs
from cablake.operators.enrich import ENRICH_COLUMNS
from cablake.plans import core
from cablake.sources.zones import clean_zones
from tests.builders import BASIC_ZONES, trip, trips_df, zones_df
from tests.compare import assert_matches_sql, rows_of
from tests.conftest import tables

SCALES = ["sf0.01", "odd"]

CASES = [
    ("enrich_trips", core.ENRICH_TRIPS_SQL),
    ("daily_dropoffs", core.DAILY_DROPOFFS_SQL),
    ("pickup_boroughs", core.PICKUP_BOROUGHS_SQL),
    ("daily_borough_revenue", core.DAILY_BOROUGH_REVENUE_SQL),
    ("daily_trip_share", core.DAILY_TRIP_SHARE_SQL),
    ("tips_above_cost", core.TIPS_ABOVE_COST_SQL),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, sql):
    df = getattr(jobs, name)(spark, tables(scale))
    assert_matches_sql(df, sql, tables(scale))


def _is_sorted(rows, key):
    keys = [key(r) for r in rows]
    return all(a <= b for a, b in zip(keys, keys[1:]))


def test_daily_dropoffs_sorted_nulls_last(spark):
    rows = jobs.daily_dropoffs(spark, tables("odd")).collect()
    far = dt.date.max
    assert _is_sorted(rows, lambda r: (r[0] is None, r[0] or far, r[1] is None, r[1] or 0))
    assert any(r[0] is None for r in rows) or any(r[1] is None for r in rows)


def test_daily_borough_revenue_sorted_desc_nulls_first(spark):
    rows = jobs.daily_borough_revenue(spark, tables("odd")).collect()
    assert _is_sorted(rows, lambda r: (r[2] is not None, -(r[2] or 0)))


def test_tips_above_cost_sorted(spark):
    rows = jobs.tips_above_cost(spark, tables("sf0.01")).collect()
    assert _is_sorted(rows, lambda r: (r[0] is None, r[0] or dt.date.max, -r[3]))


def test_enrichment_keeps_rows_when_zone_ids_unique(spark):
    t = jobs.trips(spark, tables("sf0.01"))
    z = jobs.zones(spark, tables("sf0.01")).dropDuplicates(["locationid"])
    assert core.enrich_trips(t, z, view_name=None).count() == t.count()


def test_counts_add_up(spark):
    enriched = jobs.enriched(spark, tables("odd"))
    n = enriched.count()
    assert core.daily_dropoffs(enriched).agg(F.sum("num_of_drops")).first()[0] == n
    assert core.daily_trip_share(enriched).agg(F.sum("trips_count")).first()[0] == n


def test_enrich_registers_view(spark):
    jobs.enrich_trips(spark, tables("sf0.001"))
    assert spark.table(core.ENRICHED_VIEW).count() > 0


def test_repeated_zone_id_repeats_trips(spark):
    zones = clean_zones(zones_df(spark, BASIC_ZONES + [(1, "Eastvale", "Harbor Annex", "Yellow Zone")]))
    one_end = trips_df(spark, [trip(pulocationid=1, dolocationid=2)])
    both_ends = trips_df(spark, [trip(pulocationid=1, dolocationid=1)])
    assert core.enrich_trips(one_end, zones, None).count() == 2
    assert core.enrich_trips(both_ends, zones, None).count() == 4


def test_unmatched_and_token_zones_give_null(spark):
    zones = clean_zones(zones_df(spark, [(1, "N/A", "", "Airports"), (2, "Unknown", "nan", "NA")]))
    rows = core.enrich_trips(
        trips_df(spark, [trip(pulocationid=1, dolocationid=2), trip(pulocationid=99, dolocationid=None)]),
        zones, None,
    ).select(*ENRICH_COLUMNS).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(
        [(None, None, "Unknown", None, "Airports"), (None, None, None, None, None)], key=str
    )


def test_rounding_of_trip_cost(spark):
    zones = clean_zones(zones_df(spark, BASIC_ZONES))
    t = trips_df(spark, [
        trip(total_amount=1.005, tip_amount=0.0),
        trip(total_amount=2.007, tip_amount=1.003),
        trip(total_amount=2.007, tip_amount=1.002),
    ])
    costs = sorted(r.trip_cost for r in
                   core.enrich_trips(t, zones, None).select(core.trip_cost().alias("trip_cost")).collect())
    assert costs == [decimal.Decimal("1.00"), decimal.Decimal("1.01"), decimal.Decimal("1.01")]
    kept = core.tips_above_cost(core.enrich_trips(t, zones, None)).collect()
    assert [(r.tip_amount, r.trip_cost) for r in kept] == [(1.003, decimal.Decimal("1.00"))]


def test_share_rounds_half_up_exactly(spark):
    zones = clean_zones(zones_df(spark, BASIC_ZONES))
    day1 = [trip(tpep_pickup_datetime=dt.datetime(2024, 1, 1, 8)) for _ in range(23)]
    day2 = [trip(tpep_pickup_datetime=dt.datetime(2024, 1, 2, 8)) for _ in range(137)]
    share = {r.date: r.perc_trips for r in core.daily_trip_share(
        core.enrich_trips(trips_df(spark, day1 + day2), zones, None)).collect()}
    assert share[dt.date(2024, 1, 1)] == decimal.Decimal("14.38")
    assert share[dt.date(2024, 1, 2)] == decimal.Decimal("85.63")


def test_null_groups(spark):
    zones = clean_zones(zones_df(spark, BASIC_ZONES))
    t = trips_df(spark, [
        trip(passenger_count=None, dolocationid=3, total_amount=None),
        trip(passenger_count=None, dolocationid=3, total_amount=None),
        trip(tpep_dropoff_datetime=None, dolocationid=None, pulocationid=50),
    ])
    e = core.enrich_trips(t, zones, None)
    dd = rows_of(core.daily_dropoffs(e))
    assert dd == [(dt.date(2024, 1, 5), 3, 2, None, None), (None, None, 1, 13.5, 1)]
    rev = core.daily_borough_revenue(e).collect()
    assert rev[0].total_revenue is None and rev[0].PUBorough == "Eastvale"
    assert rev[1].PUBorough is None and rev[1].total_revenue == decimal.Decimal("13.50")


def test_dates_ignore_session_time_zone(spark):
    zones = clean_zones(zones_df(spark, BASIC_ZONES))
    t = trips_df(spark, [trip(tpep_pickup_datetime=dt.datetime(2024, 1, 31, 23, 59, 59))])
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        r = core.daily_trip_share(core.enrich_trips(t, zones, None)).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert r.date == dt.date(2024, 1, 31)


def test_negative_duration_kept(spark):
    zones = clean_zones(zones_df(spark, BASIC_ZONES))
    t = trips_df(spark, [trip(
        tpep_pickup_datetime=dt.datetime(2024, 1, 5, 10, 0, 0),
        tpep_dropoff_datetime=dt.datetime(2024, 1, 5, 9, 59, 59, 800000),
        total_amount=1.0, tip_amount=5.0)])
    r = core.tips_above_cost(core.enrich_trips(t, zones, None)).first()
    assert r.time_taken == dt.timedelta(microseconds=-200000)


def test_preview_rows_is_sub_multiset(spark):
    from collections import Counter
    enriched = jobs.enriched(spark, tables("odd"))
    sample = Counter(map(tuple, core.preview_rows(enriched, 100).collect()))
    assert sum(sample.values()) == 100
    everything = Counter(map(tuple, enriched.collect()))
    assert all(everything[k] >= v for k, v in sample.items())


def test_scan_sample_positions(spark):
    import pyarrow.parquet as pq
    df = jobs.scan_sample(spark, tables("odd"), 37)
    got = df.orderBy("position").collect()
    first = pq.read_table(f"{tables('odd')}/yellow_trips.parquet").slice(0, 37).to_pylist()
    assert [r.position for r in got] == list(range(37))
    assert [r.vendorid for r in got] == [x["vendorid"] for x in first]
    assert [r.total_amount for r in got] == [x["total_amount"] for x in first]


def test_scan_sample_spans_files_in_order(spark, scratch):
    import tempfile
    from cablake.sources.trips import scan_sample
    from tests.builders import trip, trips_df
    folder = tempfile.mkdtemp(prefix="run-", dir=scratch)
    for name, count in [("a", 3), ("b", 5), ("c", 4)]:
        trips_df(spark, [trip(trip_distance=float(i), source_file=name) for i in range(count)]).coalesce(1).write.parquet(
            f"{folder}/{name}")
    import glob
    import shutil
    flat = tempfile.mkdtemp(prefix="run-", dir=scratch)
    for name in ["a", "b", "c"]:
        shutil.copy(glob.glob(f"{folder}/{name}/*.parquet")[0], f"{flat}/{name}.parquet")
    got = sorted((r.position, r.source_file, r.trip_distance) for r in scan_sample(spark, flat, 6).collect())
    assert got == [(0, "a", 0.0), (1, "a", 1.0), (2, "a", 2.0), (3, "b", 0.0), (4, "b", 1.0), (5, "b", 2.0)]
    assert scan_sample(spark, flat, 100).count() == 12
