"""Jobs on rides rather than on trip records.

The trip table repeats records and books a refund as a further record of the
same ride, so a ride is one distinct meter record: vendor, both times and both
locations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cablake.functions import calendar_date, exact_pct
from cablake.plans.reference_sql import exact_pct as _pct
from cablake.runtime import broadcast_if_small, materialize

PICK = "tpep_pickup_datetime"
DROP = "tpep_dropoff_datetime"
METER_RECORD = ["vendorid", PICK, DROP, "pulocationid", "dolocationid"]
HOUR_MICROS = 3_600_000_000
# Copies of one row that a task writes at once.
COPIES_PER_TASK = 100_000


def distinct_rides(trips: DataFrame) -> DataFrame:
    return trips.select(*METER_RECORD).distinct()


def _micros(ts: str):
    """Wall-clock microseconds since 1970, free of any time zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(ts))


def _instant(micros: str):
    return F.expr(f"TIMESTAMP_NTZ'1970-01-01' + make_dt_interval(0, 0, 0, {micros} / CAST(1000000 AS DECIMAL(20,0)))")


def fleet_in_use(trips: DataFrame, max_seconds: int = 10_800) -> DataFrame:
    """Per date: the most rides under way at once, the first instant with that
    many, and the hours driven with riders.  Rides without a positive length
    of at most ``max_seconds`` do not count.

    Rides are cut at clock hours, so that each hour is counted on its own: a
    piece carried over starts with its hour.  Starts and ends are summed per
    instant before the running count, which then sees one hour's instants.
    """
    hour = F.lit(HOUR_MICROS)
    rides = distinct_rides(trips).select(_micros(PICK).alias("_from"), _micros(DROP).alias("_to")).where(
        (F.col("_to") > F.col("_from")) & (F.col("_to") - F.col("_from") <= max_seconds * 1_000_000))
    first, last = F.floor(F.col("_from") / hour), F.floor((F.col("_to") - 1) / hour)
    pieces = rides.select("_from", "_to", F.explode(F.sequence(first, last)).alias("_hour"))
    changes = pieces.select("_hour", F.explode(F.array(
        F.struct(F.greatest("_from", F.col("_hour") * hour).alias("_at"), F.lit(1).alias("_change")),
        F.struct(F.least("_to", (F.col("_hour") + 1) * hour).alias("_at"), F.lit(-1).alias("_change")),
    )).alias("_c")).select("_hour", "_c.*")
    instants = changes.groupBy("_hour", "_at").agg(F.sum("_change").alias("_change"))
    under_way = F.sum("_change").over(Window.partitionBy("_hour").orderBy("_at"))
    # Ends minus starts, each as time since its hour began, is the time under way.
    driven = -F.col("_change").cast("decimal(18,0)") * (F.col("_at") - F.col("_hour") * hour)
    hours = instants.withColumn("_rides", under_way).groupBy("_hour").agg(
        F.max("_rides").alias("_rides"), F.max_by("_at", F.struct("_rides", -F.col("_at"))).alias("_at"),
        F.sum(driven).alias("_driven"))
    return (
        hours.withColumn("date", calendar_date(_instant("_hour * 3600000000")))
        .groupBy("date")
        .agg(F.max("_rides").alias("peak_rides"),
             F.max_by("_at", F.struct("_rides", -F.col("_at"))).alias("_at"),
             (F.sum("_driven").cast("double") / HOUR_MICROS).alias("ride_hours"))
        .select("date", "peak_rides", _instant("_at").alias("peak_at"), "ride_hours")
    )


def shareable_rides(trips: DataFrame, window_seconds: int = 300) -> DataFrame:
    """Per route: rides, and rides that start at most ``window_seconds`` from
    another ride of the route.

    Each ride is compared with the ride before and after it.  A route's time is
    cut into blocks, so that a busy route spreads over many tasks; rides near
    the edge of a block are also shown to the neighbouring block."""
    route = ["pulocationid", "dolocationid"]
    width = window_seconds * 1_000_000
    block = F.lit(max(width, HOUR_MICROS))
    starts = (
        distinct_rides(trips.where(F.col(PICK).isNotNull() & F.col(route[0]).isNotNull() & F.col(route[1]).isNotNull()))
        .groupBy(*route, _micros(PICK).alias("_at"))
        .agg(F.count(F.lit(1)).alias("_rides"))
    )
    home = F.floor(F.col("_at") / block)
    seen_in = F.array_distinct(F.array(home, F.floor((F.col("_at") - width) / block), F.floor((F.col("_at") + width) / block)))
    shown = starts.select("*", home.alias("_home"), F.explode(seen_in).alias("_block"))
    order = Window.partitionBy(*route, "_block").orderBy("_at")
    near = (
        (F.col("_rides") > 1)
        | F.coalesce(F.col("_at") - F.lag("_at").over(order) <= width, F.lit(False))
        | F.coalesce(F.lead("_at").over(order) - F.col("_at") <= width, F.lit(False))
    )
    return (
        shown.withColumn("_near", near).where("_block = _home").groupBy(*route)
        .agg(F.sum("_rides").alias("rides"),
             F.coalesce(F.sum(F.when(F.col("_near"), F.col("_rides"))), F.lit(0)).alias("shareable_rides"))
        .withColumn("share_pct", exact_pct("shareable_rides", "rides"))
    )


def judge_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Each different trip row once, with ``copies`` (rows equal to it, itself
    included) and ``reason``: why it does not stand as a ride, NULL if it does.

    In this order: ``refund`` (negative total), ``refunded`` (a refund takes
    back the same meter record's fare), ``bad_time`` (a time is missing or the
    drop-off comes first), ``unknown_zone`` (a location that the lookup lacks).
    """
    rows = trips.groupBy(*trips.columns).agg(F.count(F.lit(1)).alias("copies"))
    refunds = materialize(
        trips.where("total_amount < 0").select(*METER_RECORD, (-F.col("fare_amount")).alias("fare_amount"))
        .dropna().distinct(), "refunds")
    refunds = broadcast_if_small(refunds.withColumn("_refunded", F.lit(True)))
    known = broadcast_if_small(zones.select("locationid").dropna().distinct())
    start = known.select(F.col("locationid").alias("_start"))
    end = known.select(F.col("locationid").alias("_end"))
    judged = (
        rows.join(refunds, [*METER_RECORD, "fare_amount"], "left")
        .join(start, F.col("pulocationid") == F.col("_start"), "left")
        .join(end, F.col("dolocationid") == F.col("_end"), "left")
    )
    reason = (
        F.when(F.col("total_amount") < 0, "refund")
        .when((F.col("total_amount") > 0) & F.col("_refunded"), "refunded")
        .when(F.col(PICK).isNull() | F.col(DROP).isNull() | (F.col(DROP) < F.col(PICK)), "bad_time")
        .when(F.col("_start").isNull() | F.col("_end").isNull(), "unknown_zone")
    )
    return judged.select(*trips.columns, "copies", reason.alias("reason"))


def set_aside(judged: DataFrame) -> DataFrame:
    """The rows of ``judge_trips`` that are not in the curated table: those
    with a reason, and every further copy of a row as ``repeat``."""
    columns = [c for c in judged.columns if c not in ("copies", "reason")]
    # Many copies of one row are dealt over tasks before they are written out.
    size = F.lit(COPIES_PER_TASK)
    parts = judged.where("copies > 1").select(
        *columns, (F.col("copies") - 1).alias("_left"),
        F.explode(F.sequence(F.lit(0), F.floor((F.col("copies") - 2) / size))).alias("_part")).hint("rebalance")
    count = F.least(size, F.col("_left") - F.col("_part") * size).cast("int")
    repeats = parts.select(*columns, F.explode(F.array_repeat(F.lit("repeat"), count)).alias("reason"))
    return judged.where("reason IS NOT NULL").select(*columns, "reason").unionByName(repeats)


_RIDES_CTE = f"rides AS (SELECT DISTINCT {', '.join(METER_RECORD)} FROM yellow_trips)"

FLEET_IN_USE_SQL = f"""
WITH {_RIDES_CTE},
timed AS (SELECT tpep_pickup_datetime AS s, tpep_dropoff_datetime AS e FROM rides
          WHERE date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) BETWEEN 1 AND 10800000000),
pieces AS (
    SELECT CAST(s AS DATE) AS date, s, LEAST(e, CAST(CAST(s AS DATE) + 1 AS TIMESTAMP)) AS e FROM timed
    UNION ALL
    SELECT CAST(e AS DATE), CAST(CAST(e AS DATE) AS TIMESTAMP), e FROM timed
    WHERE CAST(e AS DATE) > CAST(s AS DATE) AND e > CAST(CAST(e AS DATE) AS TIMESTAMP)
), changes AS (
    SELECT date, t, SUM(c) AS c FROM (SELECT date, s AS t, 1 AS c FROM pieces UNION ALL SELECT date, e, -1 FROM pieces)
    GROUP BY 1, 2
), running AS (SELECT date, t, SUM(c) OVER (PARTITION BY date ORDER BY t) AS n FROM changes),
ranked AS (SELECT *, row_number() OVER (PARTITION BY date ORDER BY n DESC, t) AS r FROM running)
SELECT date, CAST(n AS BIGINT) AS peak_rides, t AS peak_at,
       (SELECT SUM(date_diff('microsecond', s, e)) / 3.6e9 FROM pieces p WHERE p.date = ranked.date) AS ride_hours
FROM ranked WHERE r = 1
"""

SHAREABLE_RIDES_SQL = f"""
WITH {_RIDES_CTE},
n AS (SELECT pulocationid, dolocationid, tpep_pickup_datetime AS t,
             lag(tpep_pickup_datetime) OVER w AS before, lead(tpep_pickup_datetime) OVER w AS after
      FROM rides WHERE tpep_pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
      WINDOW w AS (PARTITION BY pulocationid, dolocationid ORDER BY tpep_pickup_datetime)),
g AS (SELECT pulocationid, dolocationid, COUNT(*) AS rides,
             COUNT(*) FILTER (WHERE t - before <= INTERVAL 300 SECOND OR after - t <= INTERVAL 300 SECOND) AS shareable_rides
      FROM n GROUP BY 1, 2)
SELECT *, {_pct('shareable_rides', 'rides')} AS share_pct FROM g
"""

CURATE_TRIPS_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM yellow_trips) t
WHERE NOT COALESCE(total_amount < 0, false)
  AND NOT (COALESCE(total_amount > 0, false) AND EXISTS (
      SELECT 1 FROM yellow_trips r
      WHERE r.total_amount < 0 AND r.vendorid = t.vendorid AND r.tpep_pickup_datetime = t.tpep_pickup_datetime
        AND r.tpep_dropoff_datetime = t.tpep_dropoff_datetime AND r.pulocationid = t.pulocationid
        AND r.dolocationid = t.dolocationid AND r.fare_amount = -t.fare_amount))
  AND tpep_dropoff_datetime >= tpep_pickup_datetime
  AND pulocationid IN (SELECT locationid FROM taxi_zones WHERE locationid IS NOT NULL)
  AND dolocationid IN (SELECT locationid FROM taxi_zones WHERE locationid IS NOT NULL)
"""
