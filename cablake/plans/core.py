"""The five questions asked of the enriched trips, and the enrichment itself.

Every question reads the enriched trips (trips with both zones attached), so a
zone id repeated in the lookup counts a trip once per matching row, as a plain
SQL join would.  Nothing is cleaned: refunds, NULL ids and unmatched zones
stay in every group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cablake.functions import calendar_date, exact_pct, money_sum, trip_cost
from cablake.operators.enrich import attach_zones
from cablake.plans.reference_sql import ENRICHED_CTE, exact_pct as _pct_sql, money_sum as _sum_sql

ENRICHED_VIEW = "yellow_taxi_zone_view"


def enrich_trips(trips: DataFrame, zones: DataFrame, view_name: str | None = ENRICHED_VIEW) -> DataFrame:
    """Trips with PUBorough, PUZone, DOBorough, DOZone and the pickup
    service_zone; registered as a temporary view when ``view_name`` is given."""
    enriched = attach_zones(trips, zones)
    if view_name:
        enriched.createOrReplaceTempView(view_name)
    return enriched


def daily_dropoffs(enriched: DataFrame) -> DataFrame:
    """Per drop-off date and drop-off location: trips, the highest total and the
    highest passenger count; sorted by both keys, NULLs last."""
    return (
        enriched.groupBy(
            calendar_date("tpep_dropoff_datetime").alias("day_of_month"),
            F.col("dolocationid").alias("DOLocationID"),
        )
        .agg(
            F.count(F.lit(1)).alias("num_of_drops"),
            F.max("total_amount").alias("highest_fee_of_day"),
            F.max("passenger_count").alias("highest_passenger_count_of_day"),
        )
        .orderBy(F.asc_nulls_last("day_of_month"), F.asc_nulls_last("DOLocationID"))
    )


def pickup_boroughs(enriched: DataFrame) -> DataFrame:
    """The distinct pickup boroughs, one NULL row for trips without one."""
    return enriched.select("PUBorough").distinct()


def daily_borough_revenue(enriched: DataFrame) -> DataFrame:
    """Revenue per pickup date and pickup borough, summed exactly and rounded
    once; largest first with NULL revenue first."""
    return (
        enriched.groupBy(calendar_date("tpep_pickup_datetime").alias("date"), "PUBorough")
        .agg(money_sum("total_amount").alias("total_revenue"))
        .orderBy(F.desc_nulls_first("total_revenue"))
    )


def daily_trip_share(enriched: DataFrame) -> DataFrame:
    """Trips per pickup date and that date's percentage of all trips.

    The grand total is a window over the per-date counts: one row per calendar
    date, a few thousand at most, so the single-partition window is tiny.
    """
    per_day = enriched.groupBy(calendar_date("tpep_pickup_datetime").alias("date")).agg(
        F.count(F.lit(1)).alias("trips_count")
    )
    total = F.sum("trips_count").over(Window.partitionBy())
    return per_day.select(
        "date", "trips_count", exact_pct(F.col("trips_count"), total).alias("perc_trips")
    ).orderBy(F.desc_nulls_first("trips_count"))


def tips_above_cost(enriched: DataFrame) -> DataFrame:
    """Trips whose tip is above the rest of the amount paid (total minus tip,
    rounded to cents) and whose total is positive, by date then largest tip."""
    pick, drop = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    rows = enriched.select(
        calendar_date(pick).alias("trip_date"),
        (drop - pick).alias("time_taken"),
        "trip_distance",
        "tip_amount",
        "total_amount",
        trip_cost("total_amount", "tip_amount").alias("trip_cost"),
    )
    return rows.where(
        (F.col("tip_amount") > F.col("trip_cost")) & (F.col("total_amount") > 0)
    ).orderBy(F.asc_nulls_last("trip_date"), F.desc_nulls_first("tip_amount"))


def preview_rows(enriched: DataFrame, n: int = 100) -> DataFrame:
    """Any ``n`` rows of the enriched trips (no order is implied)."""
    return enriched.limit(n)


def time_taken_seconds(df: DataFrame) -> DataFrame:
    """Replace the ``time_taken`` interval by its length in seconds (double),
    for consumers that cannot read intervals."""
    return df.withColumn(
        "time_taken", F.col("time_taken").cast("decimal(24,6)").cast("double")
    )


# Reference SQL for each question, over the raw tables.
ENRICH_TRIPS_SQL = f"WITH {ENRICHED_CTE} SELECT * FROM enriched"

DAILY_DROPOFFS_SQL = f"""
WITH {ENRICHED_CTE}
SELECT CAST(tpep_dropoff_datetime AS DATE) AS day_of_month, dolocationid AS DOLocationID,
       COUNT(*) AS num_of_drops, MAX(total_amount) AS highest_fee_of_day,
       MAX(passenger_count) AS highest_passenger_count_of_day
FROM enriched GROUP BY 1, 2 ORDER BY 1 ASC NULLS LAST, 2 ASC NULLS LAST
"""

PICKUP_BOROUGHS_SQL = f"WITH {ENRICHED_CTE} SELECT DISTINCT PUBorough FROM enriched"

DAILY_BOROUGH_REVENUE_SQL = f"""
WITH {ENRICHED_CTE}
SELECT CAST(tpep_pickup_datetime AS DATE) AS date, PUBorough, {_sum_sql('total_amount')} AS total_revenue
FROM enriched GROUP BY 1, 2 ORDER BY total_revenue DESC NULLS FIRST
"""

DAILY_TRIP_SHARE_SQL = f"""
WITH {ENRICHED_CTE},
per_day AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS date, COUNT(*) AS trips_count FROM enriched GROUP BY 1)
SELECT date, trips_count, {_pct_sql('trips_count', '(SELECT COUNT(*) FROM enriched)')} AS perc_trips
FROM per_day ORDER BY trips_count DESC
"""

TIPS_ABOVE_COST_SQL = f"""
WITH {ENRICHED_CTE},
tips AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date,
         tpep_dropoff_datetime - tpep_pickup_datetime AS time_taken,
         trip_distance, tip_amount, total_amount,
         CAST(ROUND(CAST(total_amount - tip_amount AS DECIMAL(38,9)), 2) AS DECIMAL(38,2)) AS trip_cost
  FROM enriched)
SELECT * FROM tips WHERE tip_amount > trip_cost AND total_amount > 0
ORDER BY trip_date ASC NULLS LAST, tip_amount DESC
"""

__all__ = [
    "ENRICHED_VIEW", "enrich_trips", "daily_dropoffs", "pickup_boroughs", "daily_borough_revenue",
    "daily_trip_share", "tips_above_cost", "preview_rows", "time_taken_seconds",
]
