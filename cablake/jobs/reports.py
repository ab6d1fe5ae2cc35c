"""Jobs for the aggregate trip reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cablake.jobs.core import trips, zones
from cablake.plans import reports as r
from cablake.plans import rides, trends
from cablake.runtime import read_table


def hourly_pickups_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.hourly_pickups_by_zone(trips(spark, tables_dir))


def monthly_borough_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.monthly_borough_revenue(trips(spark, tables_dir), zones(spark, tables_dir))


def borough_flow_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.borough_flow_matrix(trips(spark, tables_dir), zones(spark, tables_dir))


def top_pickup_zones_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.top_pickup_zones_per_day(trips(spark, tables_dir))


def payment_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.payment_type_mix(trips(spark, tables_dir))


def fare_per_mile_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.fare_per_mile_by_borough(trips(spark, tables_dir), zones(spark, tables_dir))


def tip_rate_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.tip_rate_by_hour(trips(spark, tables_dir))


def airport_trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.airport_trip_summary(trips(spark, tables_dir), zones(spark, tables_dir))


def surcharge_totals_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.surcharge_totals_by_month(trips(spark, tables_dir))


def vendor_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.vendor_daily_stats(trips(spark, tables_dir))


def rolling_7day_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.rolling_7day_trips(trips(spark, tables_dir))


def day_over_day_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.day_over_day_change(trips(spark, tables_dir))


def busiest_hour_per_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.busiest_hour_per_zone(trips(spark, tables_dir))


def running_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.running_monthly_revenue(trips(spark, tables_dir))


def speed_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.speed_outliers(trips(spark, tables_dir))


def fare_outliers_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.fare_outliers_by_route(trips(spark, tables_dir))


def refund_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.refund_pairs(trips(spark, tables_dir))


def store_and_forward_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.store_and_forward_share(trips(spark, tables_dir))


def weekday_hour_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.weekday_hour_grid(trips(spark, tables_dir))


def trip_distance_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.trip_distance_histogram(trips(spark, tables_dir))


def refund_rate_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.refund_rate_by_vendor(trips(spark, tables_dir))


def monthly_route_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.monthly_route_growth(trips(spark, tables_dir))


def route_fare_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.route_fare_drift(trips(spark, tables_dir))


def zone_cab_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.zone_cab_balance(trips(spark, tables_dir))


def fleet_in_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rides.fleet_in_use(trips(spark, tables_dir))


def shareable_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rides.shareable_rides(trips(spark, tables_dir))


def zone_pair_fare_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.zone_pair_fare_drift(trips(spark, tables_dir))


def compare_years_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.compare_years_by_zone(read_table(spark, tables_dir, "trip_csv_lines"), trips(spark, tables_dir))
