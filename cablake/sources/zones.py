"""The zone lookup: one row per line of the lookup file.

Zone ids may repeat (a zone renamed in place), and a few texts stand for a
missing value.  Those tokens become NULL; repeated ids are kept, never merged,
because a repeated id is data the analyst must see (it repeats trips in joins).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cablake.functions.tokens import missing_to_null
from cablake.schemas import ZONE_SCHEMA, ZONE_TEXT_COLUMNS, conform


def clean_zones(df: DataFrame) -> DataFrame:
    """Cast a zone frame to the declared schema and turn missing-value tokens
    into NULL."""
    z = conform(df, ZONE_SCHEMA)
    return z.select("locationid", *[missing_to_null(c).alias(c) for c in ZONE_TEXT_COLUMNS])


def read_zones(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read the zone lookup from Parquet or from a CSV file with a header."""
    if fmt is None:
        fmt = "csv" if path.lower().endswith((".csv", ".csv.gz")) else "parquet"
    if fmt == "csv":
        # Read all fields as text so that the tokens are seen before any cast.
        raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
        return clean_zones(raw)
    return clean_zones(spark.read.parquet(path))
