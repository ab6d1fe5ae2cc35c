"""Aggregate reports against their reference SQL, plus hand-built edge rows."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest

from cablake.jobs import reports as jobs
from cablake.plans import reports, rides, trends
from tests.builders import trip, trips_df
from tests.compare import assert_matches_sql
from tests.conftest import tables

NAMES = [
    "hourly_pickups_by_zone", "monthly_borough_revenue", "borough_flow_matrix", "top_pickup_zones_per_day",
    "payment_type_mix", "fare_per_mile_by_borough", "tip_rate_by_hour", "airport_trip_summary",
    "surcharge_totals_by_month", "vendor_daily_stats", "rolling_7day_trips", "day_over_day_change",
    "busiest_hour_per_zone", "running_monthly_revenue", "speed_outliers", "fare_outliers_by_route",
    "refund_pairs", "store_and_forward_share", "weekday_hour_grid", "trip_distance_histogram",
    "refund_rate_by_vendor", "monthly_route_growth", "route_fare_drift", "zone_cab_balance",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, scale, name):
    df = getattr(jobs, name)(spark, tables(scale))
    assert_matches_sql(df, getattr(reports, name.upper() + "_SQL"), tables(scale), digits=6)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,plans", [
    ("fleet_in_use", rides), ("shareable_rides", rides), ("zone_pair_fare_drift", trends), ("compare_years_by_zone", trends),
])
def test_ride_and_trend_reports_match_reference_sql(spark, scale, name, plans):
    df = getattr(jobs, name)(spark, tables(scale))
    assert_matches_sql(df, getattr(plans, name.upper() + "_SQL"), tables(scale), digits=6)


def test_rides_carried_over_midnight_count_on_both_dates(spark):
    def ride(vendor, start, end):
        return trip(vendorid=vendor, tpep_pickup_datetime=start, tpep_dropoff_datetime=end)

    d = dt.datetime
    rows = [
        ride(1, d(2024, 3, 1, 23, 30), d(2024, 3, 2, 0, 30)),
        ride(2, d(2024, 3, 1, 23, 45), d(2024, 3, 2, 0, 15)),
        ride(2, d(2024, 3, 1, 23, 45), d(2024, 3, 2, 0, 15)),
        ride(3, d(2024, 3, 1, 23, 0), d(2024, 3, 2, 0, 0)),
        ride(4, d(2024, 3, 2, 0, 30), d(2024, 3, 2, 1, 0)),
        ride(5, d(2024, 3, 5, 1, 0), d(2024, 3, 5, 5, 0)),
        ride(6, d(2024, 3, 6, 1, 0), d(2024, 3, 6, 1, 0)),
    ]
    got = [tuple(r) for r in rides.fleet_in_use(trips_df(spark, rows)).orderBy("date").collect()]
    assert got == [
        (dt.date(2024, 3, 1), 3, d(2024, 3, 1, 23, 45), 1.75),
        (dt.date(2024, 3, 2), 2, d(2024, 3, 2), 1.25),
    ]


def test_rides_near_a_block_edge_are_shareable(spark):
    starts = [dt.datetime(2024, 3, 1, 23, 58), dt.datetime(2024, 3, 2, 0, 3), dt.datetime(2024, 3, 2, 0, 8, 1)]
    frame = trips_df(spark, [trip(tpep_pickup_datetime=t) for t in starts])
    counts = {w: rides.shareable_rides(frame, w).first().shareable_rides for w in (299, 300, 301, 20_000)}
    assert counts == {299: 0, 300: 2, 301: 3, 20_000: 3}


def test_rolling_window_counts_missing_days_as_zero(spark):
    days = [1, 2, 5, 9]
    rows = [trip(tpep_pickup_datetime=dt.datetime(2024, 3, d, 12)) for d in days for _ in range(d)]
    got = {r.pickup_date.day: (r.trips, r.trips_7d) for r in reports.rolling_7day_trips(trips_df(spark, rows)).collect()}
    assert got == {1: (1, 1), 2: (2, 3), 5: (5, 8), 9: (9, 14)}


def test_day_over_day_needs_the_calendar_day_before(spark):
    rows = [trip(tpep_pickup_datetime=dt.datetime(2024, 3, d, 12)) for d, n in [(1, 4), (2, 3), (4, 2)] for _ in range(n)]
    got = {r.pickup_date.day: (r.prev_trips, r.change_pct) for r in reports.day_over_day_change(trips_df(spark, rows)).collect()}
    assert got == {1: (None, None), 2: (4, decimal.Decimal("-25.00")), 4: (None, None)}


def test_refund_matching(spark):
    base = dict(tpep_pickup_datetime=dt.datetime(2024, 2, 1, 9), tpep_dropoff_datetime=dt.datetime(2024, 2, 1, 9, 30))
    rows = [
        trip(fare_amount=12.0, total_amount=15.0, **base),
        trip(fare_amount=12.0, total_amount=15.0, **base),
        trip(fare_amount=-12.0, total_amount=-15.0, **base),
        trip(fare_amount=-11.0, total_amount=-14.0, **base),
        trip(fare_amount=-12.0, total_amount=-15.0, vendorid=None),
    ]
    got = sorted((r.fare_amount, r.candidates, r.matched) for r in reports.refund_pairs(trips_df(spark, rows)).collect())
    assert got == [(-12.0, 0, False), (-12.0, 2, True), (-11.0, 0, False)]


def test_histogram_edges(spark):
    rows = [trip(trip_distance=d) for d in [-0.5, 0.0, 0.99, 1.0, 19.99, 20.0, 250.0, None]]
    got = sorted(((r.bucket, r.trips) for r in reports.trip_distance_histogram(trips_df(spark, rows)).collect()),
                 key=lambda x: (x[0] is None, x[0] or 0))
    assert got == [(-1, 1), (0, 2), (1, 1), (19, 1), (20, 2), (None, 1)]
