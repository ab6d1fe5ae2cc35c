"""How routes and zones change over months and years."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cablake.functions import exact_money, exact_ratio_pct, month_label, month_of_file, round_cents
from cablake.operators.medians import exact_medians
from cablake.plans.quality import CSV_CLASSIFIED_CTES, typed_csv_field
from cablake.plans.reference_sql import source_month
from cablake.sources.csv_lines import classify_lines

PICK = "tpep_pickup_datetime"


def zone_pair_fare_drift(trips: DataFrame) -> DataFrame:
    """Median fare per mile of metered trips per route and pickup month, and
    its ratio to the calendar month before (NULL without trips then).  Unlike a
    mean, the median is not moved by single absurd distances."""
    route = ["pulocationid", "dolocationid"]
    metered = trips.where(
        F.col(PICK).isNotNull() & F.col("pulocationid").isNotNull() & F.col("dolocationid").isNotNull()
        & (F.col("trip_distance") > 0) & (F.col("fare_amount") > 0)
    ).select(*route, month_label(PICK).alias("pickup_month"), (F.col("fare_amount") / F.col("trip_distance")).alias("rate"))
    months = exact_medians(metered, [*route, "pickup_month"], "rate").select(
        *route, "pickup_month", F.col("n").alias("trips"), F.col("median").alias("median_fare_per_mile"),
        F.expr("int(substring_index(pickup_month, '-', 1)) * 12 + int(substring_index(pickup_month, '-', -1))").alias("_month"))
    month_before = Window.partitionBy(*route).orderBy("_month").rangeBetween(-1, -1)
    return months.withColumn("prev_median", F.max("median_fare_per_mile").over(month_before)).drop("_month").withColumn(
        "ratio", F.col("median_fare_per_mile") / F.col("prev_median"))


def compare_years_by_zone(csv_lines: DataFrame, trips: DataFrame, before: int = 2021, after: int = 2024) -> DataFrame:
    """Trips and revenue per month and pickup zone in two years: ``before``
    from raw CSV lines, ``after`` from the trip table.  The file name gives
    year and month; only months with trips in both years are compared.  A line
    that cannot be loaded is left out, the rest of its file counts."""
    month = F.col("month")
    zone, total = "pulocationid", "total_amount"
    valid = classify_lines(csv_lines).where(F.col("_data") & F.col("reason").isNull())
    old = valid.select(month_of_file("file_name").alias("month"), F.col(f"_t_{zone}").alias(zone), F.col(f"_t_{total}").alias(total))
    new = trips.select(month_of_file("source_file").alias("month"), zone, total)

    def of_year(rows: DataFrame, year: int) -> DataFrame:
        return rows.where(month.startswith(f"{year}-")).withColumn("year", F.lit(year))

    both = of_year(old, before).unionByName(of_year(new, after))
    columns = []
    for year in (before, after):
        own = F.col("year") == year
        columns += [F.count(F.when(own, 1)).alias(f"trips_{year}"),
                    round_cents(F.sum(F.when(own, exact_money(total)))).alias(f"revenue_{year}")]
    zones = both.groupBy(F.substring("month", 6, 2).cast("int").alias("month"), zone).agg(*columns)
    in_month = Window.partitionBy("month")
    n_before, n_after = F.col(f"trips_{before}"), F.col(f"trips_{after}")
    return (
        zones.withColumn("_both", (F.sum(n_before).over(in_month) > 0) & (F.sum(n_after).over(in_month) > 0))
        .where(F.col("_both") & month.between(1, 12))
        .select("month", zone, n_before, n_after, f"revenue_{before}", f"revenue_{after}",
                exact_ratio_pct(n_after - n_before, n_before).alias("change_pct"))
    )


ZONE_PAIR_FARE_DRIFT_SQL = """
WITH g AS (SELECT pulocationid, dolocationid, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month,
                  year(tpep_pickup_datetime) * 12 + month(tpep_pickup_datetime) AS m, COUNT(*) AS trips,
                  median(fare_amount / trip_distance) AS median_fare_per_mile
           FROM yellow_trips
           WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
             AND trip_distance > 0 AND fare_amount > 0
           GROUP BY 1, 2, 3, 4)
SELECT g.pulocationid, g.dolocationid, g.pickup_month, g.trips, g.median_fare_per_mile,
       p.median_fare_per_mile AS prev_median, g.median_fare_per_mile / p.median_fare_per_mile AS ratio
FROM g LEFT JOIN g p ON p.pulocationid = g.pulocationid AND p.dolocationid = g.dolocationid AND p.m = g.m - 1
"""

_TOTAL, _ZONE = typed_csv_field(17), typed_csv_field(8)

COMPARE_YEARS_BY_ZONE_SQL = f"""
WITH {CSV_CLASSIFIED_CTES},
trips AS (
    SELECT {source_month('file_name')} AS m, {_ZONE}, {_TOTAL} FROM r
    WHERE n > 0 AND line_no > 1 AND reason IS NULL AND NOT (line_no = last AND line = '') AND {source_month('file_name')} LIKE '2021-%'
    UNION ALL
    SELECT {source_month()}, pulocationid, total_amount FROM yellow_trips WHERE {source_month()} LIKE '2024-%'
), g AS (
    SELECT CAST(m[6:7] AS INTEGER) AS month, pulocationid,
           COUNT(*) FILTER (WHERE m LIKE '2021-%') AS trips_2021, COUNT(*) FILTER (WHERE m LIKE '2024-%') AS trips_2024,
           CAST(ROUND(SUM(CAST(total_amount AS DECIMAL(28,6))) FILTER (WHERE m LIKE '2021-%'), 2) AS DECIMAL(38,2)) AS revenue_2021,
           CAST(ROUND(SUM(CAST(total_amount AS DECIMAL(28,6))) FILTER (WHERE m LIKE '2024-%'), 2) AS DECIMAL(38,2)) AS revenue_2024
    FROM trips GROUP BY 1, 2
)
SELECT *, CAST(sign(trips_2024 - trips_2021) * ((abs(trips_2024 - trips_2021) * 20000 + trips_2021)
               // NULLIF(2 * trips_2021, 0)) / 100 AS DECIMAL(38,2)) AS change_pct
FROM g WHERE month IN (SELECT month FROM g GROUP BY 1 HAVING SUM(trips_2021) > 0 AND SUM(trips_2024) > 0)
"""
