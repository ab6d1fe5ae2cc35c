"""Small hand-built trip and zone rows for edge-case tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cablake.schemas import SOURCED_TRIP_SCHEMA, ZONE_SCHEMA

_DEFAULTS = dict(
    vendorid=1,
    tpep_pickup_datetime=dt.datetime(2024, 1, 5, 10, 0, 0),
    tpep_dropoff_datetime=dt.datetime(2024, 1, 5, 10, 20, 0),
    passenger_count=1,
    trip_distance=2.5,
    ratecodeid=1,
    store_and_fwd_flag="N",
    pulocationid=1,
    dolocationid=2,
    payment_type=1,
    fare_amount=10.0,
    extra=0.0,
    mta_tax=0.5,
    tip_amount=2.0,
    tolls_amount=0.0,
    improvement_surcharge=1.0,
    total_amount=13.5,
    congestion_surcharge=0.0,
    airport_fee=0.0,
    source_file="yellow_tripdata_2024-01_p00-0.parquet",
)


def trip(**overrides) -> dict:
    row = dict(_DEFAULTS)
    row.update(overrides)
    return row


def trips_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    names = SOURCED_TRIP_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], SOURCED_TRIP_SCHEMA)


def zones_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, ZONE_SCHEMA)


BASIC_ZONES = [
    (1, "Eastvale", "Harbor", "Yellow Zone"),
    (2, "Westbridge", "Mill Park", "Boro Zone"),
    (3, "Port Kessel", "Kessler Field Airport", "Airports"),
]
