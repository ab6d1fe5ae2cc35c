"""Table profiling: column profile, per-column statistics and a load audit.

The per-column counts are computed side by side in one ``agg`` and then turned
into one row per column, so a wide table is not scanned once per column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cablake.functions import month_of_file

# Rows per batch of the historical database loader.
LOAD_BATCH_ROWS = 200_000


def _rows_per_column(agg_row: DataFrame, structs: list[Column]) -> DataFrame:
    return agg_row.select(F.explode(F.array(*structs)).alias("_c")).select("_c.*")


def profile_columns(df: DataFrame) -> DataFrame:
    """Position, name, type name and non-NULL count of every column."""
    fields = df.schema.fields
    counts = df.agg(*[F.count(F.col(f"`{f.name}`")).alias(f"_n{i}") for i, f in enumerate(fields)])
    structs = [
        F.struct(
            F.lit(i).cast("int").alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_n{i}").cast("long").alias("non_null_count"),
        )
        for i, f in enumerate(fields)
    ]
    return _rows_per_column(counts, structs)


# Values covered by one of Spark's bitmaps.
BITMAP_VALUES = 32_768
# A column is dense, and its values become bits, if there are at most this many possible ones per row.
POSSIBLE_PER_ROW = 64


def _whole_number(f: T.StructField) -> Column | None:
    """The column as a whole number, None for types without one."""
    c = F.col(f"`{f.name}`")
    if isinstance(f.dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return c.cast("long")
    return F.unix_date(c).cast("long") if isinstance(f.dataType, T.DateType) else None


def _count_by_bitmap(df: DataFrame, dense: dict[int, tuple[Column, int, int]]) -> list[DataFrame]:
    """Distinct values of dense columns, given as whole number, minimum and
    maximum by position.  Tasks exchange bitmaps, never values."""
    narrow = {i: (c, low) for i, (c, low, high) in dense.items() if high - low < BITMAP_VALUES}
    wide = {i: c - low + 1 for i, (c, low, _) in dense.items() if i not in narrow}
    counts = []
    if narrow:
        bits = df.agg(*(F.bitmap_count(F.bitmap_construct_agg(c - low)).alias(f"_{i}") for i, (c, low) in narrow.items()))
        counts.append(_rows_per_column(bits, [
            F.struct(F.lit(i).alias("_i"), F.col(f"_{i}").alias("distinct_count")) for i in narrow]))
    if wide:
        places = df.select(F.explode(F.array(*(F.struct(
            F.lit(i).alias("_i"), F.bitmap_bucket_number(c).alias("_bucket"), F.bitmap_bit_position(c).alias("_bit"))
            for i, c in wide.items()))).alias("_p")).select("_p.*").where("_bit IS NOT NULL")
        bits = places.groupBy("_i", "_bucket").agg(F.bitmap_count(F.bitmap_construct_agg("_bit")).alias("_n"))
        counts.append(bits.groupBy("_i").agg(F.sum("_n").alias("distinct_count")))
    return counts


def _count_by_value(df: DataFrame, fields: dict[int, T.StructField]) -> DataFrame:
    """Distinct values of columns of one type, side by side.  Repeats are
    combined before the shuffle; -0.0 and 0.0 are one value to a grouping."""
    pairs = F.explode(F.array(*(F.struct(F.lit(i).alias("_i"), F.col(f"`{f.name}`").alias("_v")) for i, f in fields.items())))
    values = df.select(pairs.alias("_p")).select("_p.*").where("_v IS NOT NULL")
    return values.distinct().groupBy("_i").agg(F.count(F.lit(1)).alias("distinct_count"))


def column_bounds(df: DataFrame, whole: dict[int, Column]) -> list[DataFrame]:
    """One-row frames with the row count and, by column position, the filled
    values and the bounds, for ``whole`` numbers also as numbers.

    Text columns are in a frame of their own: their bounds rule out Spark's fast
    aggregation for every column beside them."""
    frames = []
    for text in (False, True):
        aggs = [F.count(F.lit(1)).alias("rows")]
        for i, f in enumerate(df.schema.fields):
            if isinstance(f.dataType, T.StringType) != text:
                continue
            c = F.col(f"`{f.name}`")
            aggs += [F.count(c).alias(f"filled{i}"), F.min(c).cast("string").alias(f"min{i}"), F.max(c).cast("string").alias(f"max{i}")]
            if i in whole:
                aggs += [F.min(whole[i]).alias(f"low{i}"), F.max(whole[i]).alias(f"high{i}")]
        frames.append(df.agg(*aggs))
    return frames


def table_statistics(df: DataFrame) -> DataFrame:
    """Per column: row count, NULL count, exact distinct count of non-NULL
    values, and smallest and largest value as text.

    Counts and bounds come first, each column read once.  The bounds show which whole-number columns
    are dense: their distinct values are counted as bits of bitmaps.  Other columns
    are counted by value, those of one type together, so that each column is read
    once more and only values of sparse columns are shuffled."""
    fields = dict(enumerate(df.schema.fields))
    whole = {i: c for i, f in fields.items() if (c := _whole_number(f)) is not None}
    found = {}
    for bounds in column_bounds(df, whole):
        found |= bounds.first().asDict()

    dense = {i: (c, found[f"low{i}"], found[f"high{i}"]) for i, c in whole.items() if found[f"filled{i}"]
             and found[f"high{i}"] - found[f"low{i}"] < max(POSSIBLE_PER_ROW * found["rows"], BITMAP_VALUES)}
    alike: dict[T.DataType, dict[int, T.StructField]] = {}
    for i, f in fields.items():
        if i not in dense:
            alike.setdefault(f.dataType, {})[i] = f
    counts = reduce(DataFrame.unionByName, [*_count_by_bitmap(df, dense), *(_count_by_value(df, same) for same in alike.values())])

    rows = [(i, f.name, found["rows"], found["rows"] - found[f"filled{i}"], found[f"min{i}"], found[f"max{i}"]) for i, f in fields.items()]
    known = df.sparkSession.createDataFrame(
        rows, "_i int, column_name string, row_count long, null_count long, min_value string, max_value string")
    return known.join(counts, "_i", "left").select(
        "column_name", "row_count", "null_count", F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"),
        "min_value", "max_value")


def load_audit(trips: DataFrame, batch_rows: int = LOAD_BATCH_ROWS) -> DataFrame:
    """Rows and ``batch_rows``-row batches per source file."""
    return trips.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows")).select(
        "source_file",
        month_of_file("source_file").alias("source_month"),
        "rows",
        F.ceil(F.col("rows") / F.lit(batch_rows)).cast("long").alias("batches"),
    )


# Reference SQL over the raw trip table.
def _profile_sql() -> str:
    from cablake.schemas import SOURCED_TRIP_SCHEMA

    parts = [
        f"SELECT CAST({i} AS INTEGER) AS position, '{f.name}' AS column_name, "
        f"'{f.dataType.simpleString()}' AS data_type, COUNT({f.name}) AS non_null_count FROM yellow_trips"
        for i, f in enumerate(SOURCED_TRIP_SCHEMA.fields)
    ]
    return " UNION ALL ".join(parts)


PROFILE_COLUMNS_SQL = _profile_sql()

LOAD_AUDIT_SQL = f"""
SELECT source_file, NULLIF(regexp_extract(source_file, '(\\d{{4}}-\\d{{2}})', 1), '') AS source_month,
       COUNT(*) AS rows, CAST(ceil(COUNT(*) / {float(LOAD_BATCH_ROWS)}) AS BIGINT) AS batches
FROM yellow_trips GROUP BY 1
"""
