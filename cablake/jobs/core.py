"""Jobs for the enriched-trip questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cablake.plans import core
from cablake.runtime import read_table, table_path
from cablake.schemas import conform_trips
from cablake.sources.trips import scan_sample as _scan_sample
from cablake.sources.zones import clean_zones


def trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip table at its declared types."""
    return conform_trips(read_table(spark, tables_dir, "yellow_trips"))


def zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone lookup with missing-value tokens as NULL."""
    return clean_zones(read_table(spark, tables_dir, "taxi_zones"))


def enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return core.enrich_trips(trips(spark, tables_dir), zones(spark, tables_dir))


def enrich_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips with both zones attached, also exposed as a temporary view."""
    return enriched(spark, tables_dir)


def daily_dropoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return core.daily_dropoffs(enriched(spark, tables_dir))


def pickup_boroughs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return core.pickup_boroughs(enriched(spark, tables_dir))


def daily_borough_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return core.daily_borough_revenue(enriched(spark, tables_dir))


def daily_trip_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return core.daily_trip_share(enriched(spark, tables_dir))


def tips_above_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    return core.tips_above_cost(enriched(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    return core.preview_rows(enriched(spark, tables_dir), n)


def scan_sample(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` trip rows in stored order with their positions."""
    return _scan_sample(spark, table_path(tables_dir, "yellow_trips"), n)
