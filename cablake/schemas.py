"""Declared schemas of the trip fact table and the zone lookup.

Monthly source files disagree on column case, presence and physical type, so
every load casts its input to these declared types before writing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 19 trip columns of a monthly yellow-cab file, in file order, with their types.
TRIP_FIELDS: list[tuple[str, T.DataType]] = [
    ("vendorid", T.IntegerType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.LongType()),
    ("trip_distance", T.DoubleType()),
    ("ratecodeid", T.LongType()),
    ("store_and_fwd_flag", T.StringType()),
    ("pulocationid", T.IntegerType()),
    ("dolocationid", T.IntegerType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("airport_fee", T.DoubleType()),
]

TRIP_COLUMNS: list[str] = [name for name, _ in TRIP_FIELDS]

# Money columns; total_amount is the charges plus the tip.
CHARGE_COLUMNS = [
    "fare_amount", "extra", "mta_tax", "tolls_amount",
    "improvement_surcharge", "congestion_surcharge", "airport_fee",
]
# Every money column in file order.
MONEY_COLUMNS = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee",
]

TRIP_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRIP_FIELDS])

# Trip rows as stored in the lake: the trip columns plus the name of the source file.
SOURCED_TRIP_SCHEMA = T.StructType(TRIP_SCHEMA.fields + [T.StructField("source_file", T.StringType(), True)])

LAKE_TRIP_SCHEMA = T.StructType(
    SOURCED_TRIP_SCHEMA.fields + [T.StructField("source_month", T.StringType(), True)]
)

ZONE_SCHEMA = T.StructType([
    T.StructField("locationid", T.LongType(), True),
    T.StructField("borough", T.StringType(), True),
    T.StructField("zone", T.StringType(), True),
    T.StructField("service_zone", T.StringType(), True),
])

ZONE_TEXT_COLUMNS = ["borough", "zone", "service_zone"]


def _lookup(df: DataFrame) -> dict[str, str]:
    return {c.lower(): c for c in df.columns}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns from ``df`` in order, matching names without
    regard to case, casting each to its declared type and filling a missing
    column with NULL.  Extra columns are dropped."""
    present = _lookup(df)
    cols: list[Column] = []
    for field in schema.fields:
        src = present.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(f"`{src}`").cast(field.dataType).alias(field.name))
    return df.select(*cols)


def conform_trips(df: DataFrame, with_source_file: bool = True) -> DataFrame:
    """Cast a frame of trip rows to the declared trip schema."""
    return conform(df, SOURCED_TRIP_SCHEMA if with_source_file else TRIP_SCHEMA)
