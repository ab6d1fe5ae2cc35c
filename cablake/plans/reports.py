"""Aggregate reports over the trip table.

Each report is one or two hash aggregations: Spark combines rows map-side
before the shuffle, so even a pickup zone that holds a large share of all
trips reaches the reducers as one partial row per task.  Windows are only
applied to aggregated frames (per date, per zone, per bucket), whose size is
bounded by the calendar and the zone list rather than by the trip count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cablake.functions import (
    calendar_date,
    clock_hour,
    duration_seconds,
    exact_money,
    exact_pct,
    exact_ratio_pct,
    money_sum,
    month_label,
    month_of_file,
    round_cents,
)
from cablake.operators.enrich import attach_borough, attach_zones
from cablake.plans.reference_sql import ZONES_CTE
from cablake.plans.reference_sql import exact_pct as _pct
from cablake.plans.reference_sql import money_sum as _msum
from cablake.plans.reference_sql import source_month as _smonth
from cablake.runtime import broadcast_if_small, materialize

PICK = "tpep_pickup_datetime"
DROP = "tpep_dropoff_datetime"


def hourly_pickups_by_zone(trips: DataFrame) -> DataFrame:
    """Trips, passengers and revenue per pickup date, hour and pickup zone."""
    return trips.groupBy(
        calendar_date(PICK).alias("pickup_date"),
        clock_hour(PICK).alias("pickup_hour"),
        "pulocationid",
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("passenger_count").alias("passengers"),
        money_sum("total_amount").alias("revenue"),
    )


def monthly_borough_revenue(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, revenue, tips and mean total per pickup month and pickup borough."""
    return (
        attach_borough(trips, zones, "pickup")
        .groupBy(month_label(PICK).alias("pickup_month"), "PUBorough")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            money_sum("total_amount").alias("revenue"),
            money_sum("tip_amount").alias("tips"),
            F.avg("total_amount").alias("mean_total"),
        )
    )


def borough_flow_matrix(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, revenue and mean distance per pickup borough and drop-off borough."""
    return (
        attach_zones(trips, zones)
        .groupBy("PUBorough", "DOBorough")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            money_sum("total_amount").alias("revenue"),
            F.avg("trip_distance").alias("mean_distance"),
        )
    )


def top_pickup_zones_per_day(trips: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` busiest pickup zones of every pickup date, ties to the smaller
    zone id.  The ranking window runs over per-(date, zone) counts."""
    counts = (
        trips.where(F.col(PICK).isNotNull() & F.col("pulocationid").isNotNull())
        .groupBy(calendar_date(PICK).alias("pickup_date"), "pulocationid")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    w = Window.partitionBy("pickup_date").orderBy(F.desc("trips"), F.asc("pulocationid"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("pickup_date", "rank", "pulocationid", "trips")
    )


def payment_type_mix(trips: DataFrame) -> DataFrame:
    """Trips, share of the month's trips and revenue per source month and
    payment type."""
    per_type = trips.groupBy(month_of_file("source_file").alias("source_month"), "payment_type").agg(
        F.count(F.lit(1)).alias("trips"),
        money_sum("total_amount").alias("revenue"),
    )
    month_rows = F.sum("trips").over(Window.partitionBy("source_month"))
    return per_type.select(
        "source_month", "payment_type", "trips",
        exact_pct(F.col("trips"), month_rows).alias("share_pct"),
        "revenue",
    )


def fare_per_mile_by_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Average fare per mile of metered trips (distance and fare positive)."""
    metered = trips.where((F.col("trip_distance") > 0) & (F.col("fare_amount") > 0))
    return (
        attach_borough(metered, zones, "pickup")
        .groupBy("PUBorough")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("trip_distance").alias("miles"),
            F.sum("fare_amount").alias("fares"),
        )
        .withColumn("fare_per_mile", F.col("fares") / F.col("miles"))
    )


def tip_rate_by_hour(trips: DataFrame) -> DataFrame:
    """How often and how much card-paying riders tip, per pickup hour."""
    card = trips.where(
        (F.col("payment_type") == 1) & (F.col("fare_amount") > 0) & F.col(PICK).isNotNull()
    )
    return card.groupBy(clock_hour(PICK).alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(F.col("tip_amount") > 0, 1)).alias("tipped"),
        F.avg(F.col("tip_amount") / F.col("fare_amount") * 100).alias("mean_tip_pct"),
    )


def airport_trip_summary(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Monthly trips, flat-rate trips, mean distance and revenue of pickups at
    airport zones (ids having a lookup row whose service zone is 'Airports')."""
    airports = broadcast_if_small(
        zones.where(F.col("service_zone") == "Airports").select(F.col("locationid").alias("_airport"))
    )
    at_airport = trips.join(airports, F.col("pulocationid") == F.col("_airport"), "left_semi")
    return at_airport.groupBy("pulocationid", month_label(PICK).alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(F.col("ratecodeid") == 2, 1)).alias("flat_rate_trips"),
        F.avg("trip_distance").alias("mean_distance"),
        money_sum("total_amount").alias("revenue"),
    )


SURCHARGE_COLUMNS = ["extra", "mta_tax", "tolls_amount", "improvement_surcharge", "congestion_surcharge", "airport_fee"]


def surcharge_totals_by_month(trips: DataFrame) -> DataFrame:
    """Per source month, exact totals of every surcharge and fee, and rows
    lacking the congestion surcharge."""
    return trips.groupBy(month_of_file("source_file").alias("source_month")).agg(
        *[money_sum(c).alias(c) for c in SURCHARGE_COLUMNS],
        F.count(F.when(F.col("congestion_surcharge").isNull(), 1)).alias("missing_congestion"),
    )


def vendor_daily_stats(trips: DataFrame) -> DataFrame:
    """Per vendor and pickup date: trips, distance, revenue and records stored
    in the vehicle before sending."""
    return trips.groupBy("vendorid", calendar_date(PICK).alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("trip_distance").alias("distance"),
        money_sum("total_amount").alias("revenue"),
        F.count(F.when(F.col("store_and_fwd_flag") == "Y", 1)).alias("stored_first"),
    )


def _daily_counts(trips: DataFrame) -> DataFrame:
    return (
        trips.where(F.col(PICK).isNotNull())
        .groupBy(calendar_date(PICK).alias("pickup_date"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .withColumn("_day", F.unix_date("pickup_date"))
    )


def rolling_7day_trips(trips: DataFrame) -> DataFrame:
    """Trips per pickup date and over the seven calendar days ending on it.

    The range window runs over one row per calendar date; days without trips
    simply have no row, which is the same as counting 0."""
    w = Window.orderBy("_day").rangeBetween(-6, 0)
    return _daily_counts(trips).select("pickup_date", "trips", F.sum("trips").over(w).alias("trips_7d"))


def day_over_day_change(trips: DataFrame) -> DataFrame:
    """Trips per pickup date against the previous calendar day (NULL when that
    day has no trips)."""
    w = Window.orderBy("_day").rangeBetween(-1, -1)
    daily = _daily_counts(trips).withColumn("prev_trips", F.sum("trips").over(w))
    return daily.select(
        "pickup_date", "trips", "prev_trips",
        exact_ratio_pct(F.col("trips") - F.col("prev_trips"), F.col("prev_trips")).alias("change_pct"),
    )


def busiest_hour_per_zone(trips: DataFrame) -> DataFrame:
    """For every pickup zone, the hour of day with most pickups (ties to the
    smaller hour), its trips, the zone's trips and the hour's share."""
    per_hour = (
        trips.where(F.col(PICK).isNotNull() & F.col("pulocationid").isNotNull())
        .groupBy("pulocationid", clock_hour(PICK).alias("busiest_hour"))
        .agg(F.count(F.lit(1)).alias("hour_trips"))
    )
    by_zone = Window.partitionBy("pulocationid")
    ranked = per_hour.select(
        "*",
        F.sum("hour_trips").over(by_zone).alias("zone_trips"),
        F.row_number().over(by_zone.orderBy(F.desc("hour_trips"), F.asc("busiest_hour"))).alias("_r"),
    )
    return ranked.where(F.col("_r") == 1).select(
        "pulocationid", "busiest_hour", "hour_trips", "zone_trips",
        exact_pct(F.col("hour_trips"), F.col("zone_trips")).alias("hour_share_pct"),
    )


def running_monthly_revenue(trips: DataFrame) -> DataFrame:
    """Daily revenue and its month-to-date running total; both summed exactly
    and rounded to cents after summing."""
    daily = (
        trips.where(F.col(PICK).isNotNull())
        .groupBy(calendar_date(PICK).alias("pickup_date"))
        .agg(F.coalesce(F.sum(exact_money("total_amount")), F.lit(0).cast("decimal(38,6)")).alias("_rev"))
    )
    w = Window.partitionBy(F.trunc("pickup_date", "month")).orderBy("pickup_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.select(
        "pickup_date",
        round_cents(F.col("_rev")).alias("revenue"),
        round_cents(F.sum("_rev").over(w)).alias("month_to_date"),
    )


def speed_outliers(trips: DataFrame, limit_mph: float = 100.0) -> DataFrame:
    """Trips whose distance over their duration exceeds ``limit_mph``."""
    dur = duration_seconds(PICK, DROP)
    rows = trips.select(
        PICK, DROP, "pulocationid", "dolocationid", "trip_distance", "source_file",
        dur.alias("duration_seconds"),
    ).where((F.col("duration_seconds") > 0) & F.col("trip_distance").isNotNull())
    mph = F.col("trip_distance") / (F.col("duration_seconds") / 3600.0)
    return rows.withColumn("mph", mph).where(F.col("mph") > limit_mph)


def fare_outliers_by_route(trips: DataFrame, min_fares: int = 30, z_limit: float = 4.0) -> DataFrame:
    """Trips whose fare lies more than ``z_limit`` population standard
    deviations from the mean fare of their route (routes with at least
    ``min_fares`` positive fares).

    Route statistics are a hash aggregate (bounded by zones squared), stored
    once and joined back by broadcast after a check of their size, so the trips
    are not shuffled.  A window over the route would instead put a whole hot
    route into one task."""
    priced = trips.where(
        F.col("pulocationid").isNotNull() & F.col("dolocationid").isNotNull() & (F.col("fare_amount") > 0)
    ).select("pulocationid", "dolocationid", PICK, "fare_amount")
    stats = (
        priced.groupBy("pulocationid", "dolocationid")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.avg("fare_amount").alias("route_mean"),
            F.stddev_pop("fare_amount").alias("route_sd"),
        )
        .where((F.col("_n") >= min_fares) & (F.col("route_sd") > 0))
        .drop("_n")
    )
    z = (F.col("fare_amount") - F.col("route_mean")) / F.col("route_sd")
    return (
        priced.join(broadcast_if_small(materialize(stats, "route-fares")), ["pulocationid", "dolocationid"])
        .withColumn("z", z)
        .where(F.abs(F.col("z")) > z_limit)
        .select("pulocationid", "dolocationid", PICK, "fare_amount", "route_mean", "route_sd", "z")
    )


REFUND_KEY = ["vendorid", PICK, DROP, "pulocationid", "dolocationid"]


def refund_pairs(trips: DataFrame) -> DataFrame:
    """Each refund row (negative total) with the number of positive-total rows
    of the same meter record whose fare is the refund's fare negated.

    Refunds are few: trips are first reduced to the meter records that refunds
    name, then counted per record, so a record repeated many times reaches the
    join as one row."""
    refunded = trips.where("total_amount < 0").select(*REFUND_KEY, (-F.col("fare_amount")).alias("fare_amount"))
    refunded = broadcast_if_small(materialize(refunded.dropna().distinct(), "refunded-records"))
    candidates = (
        trips.where("total_amount > 0").join(refunded, [*REFUND_KEY, "fare_amount"], "left_semi")
        .groupBy(*REFUND_KEY, F.col("fare_amount").alias("_fare"))
        .agg(F.count(F.lit(1)).alias("_candidates"))
    )
    refunds = trips.where(F.col("total_amount") < 0).withColumn("_want", -F.col("fare_amount"))
    cond = [refunds[c] == candidates[c] for c in REFUND_KEY] + [refunds["_want"] == candidates["_fare"]]
    joined = refunds.join(candidates, cond, "left")
    n = F.coalesce(candidates["_candidates"], F.lit(0)).cast("long")
    return joined.select(
        refunds["vendorid"], refunds[PICK], refunds["pulocationid"], refunds["fare_amount"],
        refunds["total_amount"], refunds["source_file"],
        n.alias("candidates"), (n > 0).alias("matched"),
    )


def store_and_forward_share(trips: DataFrame) -> DataFrame:
    """Per vendor and source month: rows, rows stored before sending, rows
    without a flag and the stored share."""
    g = trips.groupBy("vendorid", month_of_file("source_file").alias("source_month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("store_and_fwd_flag") == "Y", 1)).alias("stored_first"),
        F.count(F.when(F.col("store_and_fwd_flag").isNull(), 1)).alias("flag_missing"),
    )
    return g.withColumn("stored_pct", exact_pct(F.col("stored_first"), F.col("rows")))


def refund_rate_by_vendor(trips: DataFrame) -> DataFrame:
    """Per vendor and source month: trips, refund rows (negative total), the
    refunds' share of trips and the refunded amount (a negative sum)."""
    refund = F.col("total_amount") < 0
    g = trips.groupBy("vendorid", month_of_file("source_file").alias("source_month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(refund, 1)).alias("refunds"),
        money_sum(F.when(refund, F.col("total_amount"))).alias("refunded_amount"),
    )
    return g.select("vendorid", "source_month", "trips", "refunds",
                    exact_pct(F.col("refunds"), F.col("trips")).alias("refund_pct"), "refunded_amount")


def monthly_route_growth(trips: DataFrame) -> DataFrame:
    """Trips per route (pickup zone to drop-off zone, both known) and pickup
    month, against the calendar month before (NULL when the route had no
    trips then), with the change in percent.  The comparison window runs over
    one row per route and month."""
    routed = trips.where(
        F.col("pulocationid").isNotNull() & F.col("dolocationid").isNotNull() & F.col(PICK).isNotNull()
    )
    g = routed.groupBy(
        "pulocationid", "dolocationid", month_label(PICK).alias("pickup_month"),
        (F.year(PICK) * 12 + F.month(PICK)).alias("_m"),
    ).agg(F.count(F.lit(1)).alias("trips"))
    prev = F.sum("trips").over(Window.partitionBy("pulocationid", "dolocationid").orderBy("_m").rangeBetween(-1, -1))
    return g.withColumn("prev_month_trips", prev).select(
        "pulocationid", "dolocationid", "pickup_month", "trips", "prev_month_trips",
        exact_ratio_pct(F.col("trips") - F.col("prev_month_trips"), F.col("prev_month_trips")).alias("change_pct"),
    )


def route_fare_drift(trips: DataFrame) -> DataFrame:
    """Fare per mile of metered trips (distance and fare positive) per route
    and pickup month -- total fare over total miles -- against the calendar
    month before, with the change in percent; a tariff change shows as a step
    on many routes at once."""
    metered = trips.where(
        F.col("pulocationid").isNotNull() & F.col("dolocationid").isNotNull() & F.col(PICK).isNotNull()
        & (F.col("trip_distance") > 0) & (F.col("fare_amount") > 0)
    )
    g = metered.groupBy(
        "pulocationid", "dolocationid", month_label(PICK).alias("pickup_month"),
        (F.year(PICK) * 12 + F.month(PICK)).alias("_m"),
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        (F.sum("fare_amount") / F.sum("trip_distance")).alias("fare_per_mile"),
    )
    w = Window.partitionBy("pulocationid", "dolocationid").orderBy("_m").rangeBetween(-1, -1)
    prev = F.max("fare_per_mile").over(w)
    return g.withColumn("prev_fare_per_mile", prev).select(
        "pulocationid", "dolocationid", "pickup_month", "trips", "fare_per_mile", "prev_fare_per_mile",
        ((F.col("fare_per_mile") - F.col("prev_fare_per_mile")) * 100 / F.col("prev_fare_per_mile")).alias("change_pct"),
    )


def weekday_hour_grid(trips: DataFrame) -> DataFrame:
    """Trips and mean distance per weekday (1 Monday .. 7 Sunday) and hour."""
    return (
        trips.where(F.col(PICK).isNotNull())
        .groupBy((F.weekday(PICK) + 1).alias("weekday"), clock_hour(PICK).alias("pickup_hour"))
        .agg(F.count(F.lit(1)).alias("trips"), F.avg("trip_distance").alias("mean_distance"))
    )


def trip_distance_histogram(trips: DataFrame) -> DataFrame:
    """Trips per one-mile distance bucket (-1 below zero, 20 for 20 and over)."""
    d = F.col("trip_distance")
    bucket = F.when(d < 0, -1).when(d >= 20, 20).otherwise(F.floor(d)).cast("int")
    g = trips.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("trips"))
    total = F.sum("trips").over(Window.partitionBy())
    return g.select("bucket", "trips", exact_pct(F.col("trips"), total).alias("share_pct"))


# Reference SQL for each report, over the raw tables.
HOURLY_PICKUPS_BY_ZONE_SQL = f"""
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
       pulocationid, COUNT(*) AS trips, SUM(passenger_count) AS passengers, {_msum('total_amount')} AS revenue
FROM yellow_trips GROUP BY 1, 2, 3
"""

MONTHLY_BOROUGH_REVENUE_SQL = f"""
WITH {ZONES_CTE}
SELECT strftime(t.tpep_pickup_datetime, '%Y-%m') AS pickup_month, z.borough AS PUBorough, COUNT(*) AS trips,
       {_msum('t.total_amount')} AS revenue, {_msum('t.tip_amount')} AS tips, AVG(t.total_amount) AS mean_total
FROM yellow_trips t LEFT JOIN zones_clean z ON t.pulocationid = z.locationid GROUP BY 1, 2
"""

BOROUGH_FLOW_MATRIX_SQL = f"""
WITH {ZONES_CTE}
SELECT pz.borough AS PUBorough, dz.borough AS DOBorough, COUNT(*) AS trips,
       {_msum('t.total_amount')} AS revenue, AVG(t.trip_distance) AS mean_distance
FROM yellow_trips t LEFT JOIN zones_clean pz ON t.pulocationid = pz.locationid
LEFT JOIN zones_clean dz ON t.dolocationid = dz.locationid GROUP BY 1, 2
"""

TOP_PICKUP_ZONES_PER_DAY_SQL = """
WITH c AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, pulocationid, COUNT(*) AS trips
           FROM yellow_trips WHERE tpep_pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY pickup_date ORDER BY trips DESC, pulocationid) AS INTEGER) AS rank FROM c)
SELECT pickup_date, rank, pulocationid, trips FROM r WHERE rank <= 5
"""

PAYMENT_TYPE_MIX_SQL = f"""
WITH g AS (SELECT {_smonth()} AS source_month, payment_type, COUNT(*) AS trips, {_msum('total_amount')} AS revenue
           FROM yellow_trips GROUP BY 1, 2)
SELECT source_month, payment_type, trips,
       {_pct('trips', 'SUM(trips) OVER (PARTITION BY source_month)')} AS share_pct, revenue FROM g
"""

FARE_PER_MILE_BY_BOROUGH_SQL = f"""
WITH {ZONES_CTE}
SELECT z.borough AS PUBorough, COUNT(*) AS trips, SUM(t.trip_distance) AS miles, SUM(t.fare_amount) AS fares,
       SUM(t.fare_amount) / SUM(t.trip_distance) AS fare_per_mile
FROM yellow_trips t LEFT JOIN zones_clean z ON t.pulocationid = z.locationid
WHERE t.trip_distance > 0 AND t.fare_amount > 0 GROUP BY 1
"""

TIP_RATE_BY_HOUR_SQL = """
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, COUNT(*) AS trips,
       COUNT(*) FILTER (WHERE tip_amount > 0) AS tipped, AVG(tip_amount / fare_amount * 100) AS mean_tip_pct
FROM yellow_trips WHERE payment_type = 1 AND fare_amount > 0 AND tpep_pickup_datetime IS NOT NULL GROUP BY 1
"""

AIRPORT_TRIP_SUMMARY_SQL = f"""
SELECT pulocationid, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, COUNT(*) AS trips,
       COUNT(*) FILTER (WHERE ratecodeid = 2) AS flat_rate_trips, AVG(trip_distance) AS mean_distance,
       {_msum('total_amount')} AS revenue
FROM yellow_trips WHERE pulocationid IN (SELECT locationid FROM taxi_zones WHERE service_zone = 'Airports')
GROUP BY 1, 2
"""

SURCHARGE_TOTALS_BY_MONTH_SQL = f"""
SELECT {_smonth()} AS source_month, {', '.join(_msum(c) + ' AS ' + c for c in SURCHARGE_COLUMNS)},
       COUNT(*) FILTER (WHERE congestion_surcharge IS NULL) AS missing_congestion
FROM yellow_trips GROUP BY 1
"""

VENDOR_DAILY_STATS_SQL = f"""
SELECT vendorid, CAST(tpep_pickup_datetime AS DATE) AS pickup_date, COUNT(*) AS trips,
       SUM(trip_distance) AS distance, {_msum('total_amount')} AS revenue,
       COUNT(*) FILTER (WHERE store_and_fwd_flag = 'Y') AS stored_first
FROM yellow_trips GROUP BY 1, 2
"""

_DAILY = """daily AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, COUNT(*) AS trips
            FROM yellow_trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1)"""

ROLLING_7DAY_TRIPS_SQL = f"""
WITH {_DAILY}
SELECT d.pickup_date, d.trips,
       (SELECT SUM(e.trips) FROM daily e WHERE e.pickup_date BETWEEN d.pickup_date - 6 AND d.pickup_date) AS trips_7d
FROM daily d
"""

DAY_OVER_DAY_CHANGE_SQL = f"""
WITH {_DAILY}, j AS (SELECT d.pickup_date, d.trips, p.trips AS prev_trips FROM daily d
                     LEFT JOIN daily p ON p.pickup_date = d.pickup_date - 1)
SELECT pickup_date, trips, prev_trips,
       CAST(sign(trips - prev_trips) * ((abs(trips - prev_trips) * 20000 + prev_trips) // (2 * prev_trips)) / 100
            AS DECIMAL(38,2)) AS change_pct
FROM j
"""

BUSIEST_HOUR_PER_ZONE_SQL = f"""
WITH h AS (SELECT pulocationid, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS busiest_hour, COUNT(*) AS hour_trips
           FROM yellow_trips WHERE tpep_pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, SUM(hour_trips) OVER (PARTITION BY pulocationid) AS zone_trips,
             row_number() OVER (PARTITION BY pulocationid ORDER BY hour_trips DESC, busiest_hour) AS rn FROM h)
SELECT pulocationid, busiest_hour, hour_trips, zone_trips, {_pct('hour_trips', 'zone_trips')} AS hour_share_pct
FROM r WHERE rn = 1
"""

RUNNING_MONTHLY_REVENUE_SQL = """
WITH d AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
                  COALESCE(SUM(CAST(total_amount AS DECIMAL(28,6))), 0) AS rev
           FROM yellow_trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1)
SELECT pickup_date, CAST(ROUND(rev, 2) AS DECIMAL(38,2)) AS revenue,
       CAST(ROUND(SUM(rev) OVER (PARTITION BY date_trunc('month', pickup_date) ORDER BY pickup_date
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS DECIMAL(38,2)) AS month_to_date
FROM d
"""

SPEED_OUTLIERS_SQL = """
WITH d AS (SELECT tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, trip_distance, source_file,
                  (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 1000000.0 AS duration_seconds
           FROM yellow_trips)
SELECT *, trip_distance / (duration_seconds / 3600.0) AS mph FROM d
WHERE duration_seconds > 0 AND trip_distance IS NOT NULL AND trip_distance / (duration_seconds / 3600.0) > 100
"""

FARE_OUTLIERS_BY_ROUTE_SQL = """
WITH p AS (SELECT pulocationid, dolocationid, tpep_pickup_datetime, fare_amount FROM yellow_trips
           WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL AND fare_amount > 0),
s AS (SELECT pulocationid, dolocationid, AVG(fare_amount) AS route_mean, STDDEV_POP(fare_amount) AS route_sd
      FROM p GROUP BY 1, 2 HAVING COUNT(*) >= 30 AND STDDEV_POP(fare_amount) > 0)
SELECT p.pulocationid, p.dolocationid, p.tpep_pickup_datetime, p.fare_amount, s.route_mean, s.route_sd,
       (p.fare_amount - s.route_mean) / s.route_sd AS z
FROM p JOIN s USING (pulocationid, dolocationid)
WHERE abs((p.fare_amount - s.route_mean) / s.route_sd) > 4
"""

REFUND_PAIRS_SQL = """
SELECT r.vendorid, r.tpep_pickup_datetime, r.pulocationid, r.fare_amount, r.total_amount, r.source_file,
       (SELECT COUNT(*) FROM yellow_trips c WHERE c.total_amount > 0 AND c.vendorid = r.vendorid
          AND c.tpep_pickup_datetime = r.tpep_pickup_datetime AND c.tpep_dropoff_datetime = r.tpep_dropoff_datetime
          AND c.pulocationid = r.pulocationid AND c.dolocationid = r.dolocationid
          AND c.fare_amount = -r.fare_amount) AS candidates,
       (SELECT COUNT(*) FROM yellow_trips c WHERE c.total_amount > 0 AND c.vendorid = r.vendorid
          AND c.tpep_pickup_datetime = r.tpep_pickup_datetime AND c.tpep_dropoff_datetime = r.tpep_dropoff_datetime
          AND c.pulocationid = r.pulocationid AND c.dolocationid = r.dolocationid
          AND c.fare_amount = -r.fare_amount) > 0 AS matched
FROM yellow_trips r WHERE r.total_amount < 0
"""

STORE_AND_FORWARD_SHARE_SQL = f"""
WITH g AS (SELECT vendorid, {_smonth()} AS source_month, COUNT(*) AS rows,
                  COUNT(*) FILTER (WHERE store_and_fwd_flag = 'Y') AS stored_first,
                  COUNT(*) FILTER (WHERE store_and_fwd_flag IS NULL) AS flag_missing
           FROM yellow_trips GROUP BY 1, 2)
SELECT *, {_pct('stored_first', 'rows')} AS stored_pct FROM g
"""

WEEKDAY_HOUR_GRID_SQL = """
SELECT CAST(isodow(tpep_pickup_datetime) AS INTEGER) AS weekday, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
       COUNT(*) AS trips, AVG(trip_distance) AS mean_distance
FROM yellow_trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2
"""

TRIP_DISTANCE_HISTOGRAM_SQL = f"""
WITH b AS (SELECT CAST(CASE WHEN trip_distance < 0 THEN -1 WHEN trip_distance >= 20 THEN 20
                       ELSE floor(trip_distance) END AS INTEGER) AS bucket FROM yellow_trips),
g AS (SELECT bucket, COUNT(*) AS trips FROM b GROUP BY 1)
SELECT bucket, trips, {_pct('trips', '(SELECT COUNT(*) FROM yellow_trips)')} AS share_pct FROM g
"""

REFUND_RATE_BY_VENDOR_SQL = f"""
WITH g AS (SELECT vendorid, {_smonth()} AS source_month, COUNT(*) AS trips,
                  COUNT(*) FILTER (WHERE total_amount < 0) AS refunds,
                  {_msum('CASE WHEN total_amount < 0 THEN total_amount END')} AS refunded_amount
           FROM yellow_trips GROUP BY 1, 2)
SELECT vendorid, source_month, trips, refunds, {_pct('refunds', 'trips')} AS refund_pct, refunded_amount FROM g
"""

MONTHLY_ROUTE_GROWTH_SQL = """
WITH g AS (SELECT pulocationid, dolocationid, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month,
                  year(tpep_pickup_datetime) * 12 + month(tpep_pickup_datetime) AS m, COUNT(*) AS trips
           FROM yellow_trips
           WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
           GROUP BY 1, 2, 3, 4)
SELECT g.pulocationid, g.dolocationid, g.pickup_month, g.trips, p.trips AS prev_month_trips,
       CAST(sign(g.trips - p.trips) * ((abs(g.trips - p.trips) * 20000 + p.trips) // (2 * p.trips)) / 100
            AS DECIMAL(38,2)) AS change_pct
FROM g LEFT JOIN g p ON p.pulocationid = g.pulocationid AND p.dolocationid = g.dolocationid AND p.m = g.m - 1
"""

ROUTE_FARE_DRIFT_SQL = """
WITH g AS (SELECT pulocationid, dolocationid, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month,
                  year(tpep_pickup_datetime) * 12 + month(tpep_pickup_datetime) AS m, COUNT(*) AS trips,
                  SUM(fare_amount) / SUM(trip_distance) AS fare_per_mile
           FROM yellow_trips
           WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
             AND trip_distance > 0 AND fare_amount > 0
           GROUP BY 1, 2, 3, 4)
SELECT g.pulocationid, g.dolocationid, g.pickup_month, g.trips, g.fare_per_mile, p.fare_per_mile AS prev_fare_per_mile,
       (g.fare_per_mile - p.fare_per_mile) * 100 / p.fare_per_mile AS change_pct
FROM g LEFT JOIN g p ON p.pulocationid = g.pulocationid AND p.dolocationid = g.dolocationid AND p.m = g.m - 1
"""


def zone_cab_balance(trips: DataFrame) -> DataFrame:
    """Per zone and clock hour: rides that end there, rides that start there,
    the difference, and its running sum over the day.  Where it grows, empty
    cabs gather; where it falls, they run short.

    Rows that repeat a meter record, such as refunds, are one ride.  An end of
    a ride without zone or time is left out; its other end still counts."""
    rides = trips.select(*REFUND_KEY).distinct()

    def end(zone: str, time: str, arrivals: int) -> Column:
        hour = F.timestamp_add("HOUR", F.hour(time), F.to_date(time).cast("timestamp_ntz"))
        return F.struct(F.col(zone).alias("location_id"), hour.alias("hour_start"),
                        F.lit(arrivals).alias("arrivals"), F.lit(1 - arrivals).alias("departures"))

    ends = rides.select(F.inline(F.array(end("dolocationid", DROP, 1), end("pulocationid", PICK, 0))))
    hours = ends.where("location_id IS NOT NULL AND hour_start IS NOT NULL").groupBy("location_id", "hour_start").agg(
        F.sum("arrivals").alias("arrivals"), F.sum("departures").alias("departures"))
    # At most 24 rows share a zone and a date.
    day = Window.partitionBy("location_id", F.to_date("hour_start")).orderBy("hour_start")
    net = F.col("arrivals") - F.col("departures")
    return hours.withColumn("net", net).withColumn("day_balance", F.sum("net").over(day))


ZONE_CAB_BALANCE_SQL = """
WITH rides AS (
    SELECT DISTINCT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid FROM yellow_trips
), ends AS (
    SELECT dolocationid AS location_id, date_trunc('hour', tpep_dropoff_datetime) AS hour_start, 1 AS a, 0 AS d FROM rides
    UNION ALL
    SELECT pulocationid, date_trunc('hour', tpep_pickup_datetime), 0, 1 FROM rides
), hours AS (
    SELECT location_id, hour_start, SUM(a) AS arrivals, SUM(d) AS departures FROM ends
    WHERE location_id IS NOT NULL AND hour_start IS NOT NULL GROUP BY 1, 2
)
SELECT location_id, hour_start, CAST(arrivals AS BIGINT) AS arrivals, CAST(departures AS BIGINT) AS departures,
       CAST(arrivals - departures AS BIGINT) AS net,
       CAST(SUM(arrivals - departures) OVER (
           PARTITION BY location_id, CAST(hour_start AS DATE) ORDER BY hour_start) AS BIGINT) AS day_balance
FROM hours
"""
