"""CSV files of any columns as typed tables.

The type of a column is the first that fits every value of the file.  Each value
is reduced to the set of types it fits, as bits, and the sets are intersected by an
aggregate, so a file of any size is judged in one pass spread over all tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cablake.functions.tokens import MISSING_TOKENS, missing_to_null
from cablake.runtime import broadcast_if_small, materialize

# Types in the order they are tried; each stands for one bit.  Text fits anything.
TYPES = ["bigint", "double", "boolean", "date", "timestamp_ntz"]
TEXT = "string"
# The partition column that keeps the files' tables apart.
FILE = "csv_file"


@dataclass
class TypedCsv:
    """What was found in CSV files: a row per file and column, and the lines set aside."""

    columns: DataFrame
    quarantine: DataFrame


def _fits(value: Column) -> Column:
    """The types that a value fits, as bits; NULL fits all and counts for none."""
    bit = {name: 1 << i for i, name in enumerate(TYPES)}
    whole = value.rlike(r"\A-?[0-9]+\z") & value.try_cast("bigint").isNotNull()
    day = value.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & value.try_cast("date").isNotNull()
    second = (value.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
              & value.try_cast("timestamp_ntz").isNotNull())
    return (F.when(value.isNull(), None).when(whole, bit["bigint"] | bit["double"])
            .when(value.rlike(r"\A-?[0-9]+(\.[0-9]*)?\z"), bit["double"]).when(F.lower(value).isin("true", "false"), bit["boolean"])
            .when(day, bit["date"]).when(second, bit["timestamp_ntz"]).otherwise(0))


def _split_lines(lines: DataFrame) -> DataFrame:
    """The data lines of every file with ``names``, the fields of its first line,
    and their own ``fields``.  An empty last line is left out."""
    place = F.struct("line_no", "line")
    files = lines.groupBy("file_name").agg(F.min(place)["line"].alias("header"), F.min("line_no").alias("first"), F.max("line_no").alias("last"))
    files = materialize(files.select("file_name", "first", "last", F.split("header", ",", -1).alias("names")), "csv-headers")
    data = lines.join(broadcast_if_small(files), "file_name").where(
        "line_no > first AND NOT (line_no = last AND line = '')")
    return data.select("file_name", "line_no", "line", "names", F.split("line", ",", -1).alias("fields"))


def find_types(lines: DataFrame) -> DataFrame:
    """Per file and column: ``position`` from 1, ``column_name``, ``data_type``,
    ``filled`` (values that are not missing) and ``rows`` (lines loaded).

    Takes ``file_name``, ``line_no`` and ``line``; the first line of a file names
    its columns.  Lines with another number of fields count for nothing.  A
    column without any value is text."""
    data = _split_lines(lines.select("file_name", "line_no", "line"))
    values = data.where("size(fields) = size(names)").select("file_name", F.posexplode("fields").alias("position", "value"))
    value = missing_to_null("value")
    found = values.groupBy("file_name", "position").agg(
        F.bit_and(_fits(value)).alias("fits"), F.count(value).alias("filled"), F.count(F.lit(1)).alias("rows"))
    data_type = F.lit(TEXT)
    for i, name in reversed(list(enumerate(TYPES))):
        data_type = F.when(F.col("fits").bitwiseAND(F.lit(1 << i)) != 0, name).otherwise(data_type)
    first = lines.groupBy("file_name").agg(F.min(F.struct("line_no", "line"))["line"].alias("header"))
    named = first.select("file_name", F.posexplode(F.split("header", ",", -1)).alias("position", "column_name"))
    return named.join(found, ["file_name", "position"], "left").select(
        "file_name", (F.col("position") + 1).alias("position"), "column_name", data_type.alias("data_type"),
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("filled", "rows")))


def stored_names(names: list[str]) -> list[str]:
    """Column names that a table can have: a name used before, in any case, gets a
    number, and an empty one its place."""
    taken, out = {FILE}, []
    for place, name in enumerate(names, 1):
        name = unique = name or f"column_{place}"
        number = 1
        while unique.lower() in taken:
            number += 1
            unique = f"{name}_{number}"
        taken.add(unique.lower())
        out.append(unique)
    return out


def load_any_csv(spark: SparkSession, lines: DataFrame, path: str) -> TypedCsv:
    """Write every CSV file of ``lines`` as a Parquet table of its own, with the
    types that ``find_types`` finds, in ``<path>/tables/csv_file=<name>``, and the
    lines set aside in ``<path>/quarantine``.

    Files with equal columns are written together, in one pass over their lines.
    A file without loaded lines leaves no table."""
    columns = materialize(find_types(lines), "csv-columns")
    per_file = columns.groupBy("file_name").agg(F.array_sort(F.collect_list(F.struct("position", "column_name", "data_type"))).alias("columns"))
    kinds = per_file.groupBy("columns").agg(F.collect_list("file_name").alias("files")).collect()
    data = _split_lines(lines.select("file_name", "line_no", "line"))
    loaded = data.where("size(fields) = size(names)")
    for kind in kinds:
        names = stored_names([column["column_name"] for column in kind["columns"]])
        values = [missing_to_null(F.get("fields", F.lit(i))).cast(column["data_type"]).alias(name)
                  for i, (name, column) in enumerate(zip(names, kind["columns"]))]
        (loaded.where(F.col("file_name").isin(kind["files"])).select(F.col("file_name").alias(FILE), *values)
         .write.mode("append").partitionBy(FILE).parquet(f"{path}/tables"))
    aside = data.where("size(fields) <> size(names)").select("file_name", "line_no", "line")
    aside.write.mode("errorifexists").parquet(f"{path}/quarantine")
    return TypedCsv(columns, spark.read.parquet(f"{path}/quarantine"))


_TOKENS = ", ".join(f"'{token}'" for token in MISSING_TOKENS)

LOAD_ANY_CSV_SQL = f"""
WITH numbered AS (
  SELECT *, MIN(line_no) OVER (PARTITION BY file_name) AS first, MAX(line_no) OVER (PARTITION BY file_name) AS last FROM trip_csv_lines),
headers AS (SELECT file_name, string_split(line, ',') AS names FROM numbered WHERE line_no = first),
fields AS (
  SELECT file_name, names, string_split(line, ',') AS fields FROM numbered JOIN headers USING (file_name)
  WHERE line_no > first AND NOT (line_no = last AND line = '')),
named AS (SELECT file_name, unnest(range(1, len(names) + 1)) AS position, unnest(names) AS column_name FROM headers),
vals AS (
  SELECT file_name, unnest(range(1, len(names) + 1)) AS position, unnest(fields) AS raw FROM fields WHERE len(names) = len(fields)),
v AS (SELECT file_name, position, CASE WHEN raw NOT IN ({_TOKENS}) THEN raw END AS v FROM vals),
found AS (
  SELECT file_name, position, COUNT(v) AS filled, COUNT(*) AS rows,
    BOOL_AND(regexp_full_match(v, '-?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL) FILTER (v IS NOT NULL) AS is_bigint,
    BOOL_AND(regexp_full_match(v, '-?[0-9]+(\\.[0-9]*)?')) FILTER (v IS NOT NULL) AS is_double,
    BOOL_AND(lower(v) IN ('true', 'false')) FILTER (v IS NOT NULL) AS is_boolean,
    BOOL_AND(regexp_full_match(v, '\\d{{4}}-\\d\\d-\\d\\d') AND TRY_CAST(v AS DATE) IS NOT NULL) FILTER (v IS NOT NULL) AS is_date,
    BOOL_AND(regexp_full_match(v, '\\d{{4}}-\\d\\d-\\d\\d \\d\\d:\\d\\d:\\d\\d') AND TRY_CAST(v AS TIMESTAMP) IS NOT NULL) FILTER (v IS NOT NULL) AS is_time
  FROM v GROUP BY ALL)
SELECT file_name, CAST(position AS INTEGER) AS position, column_name,
       CASE WHEN is_bigint THEN 'bigint' WHEN is_double THEN 'double' WHEN is_boolean THEN 'boolean' WHEN is_date THEN 'date'
            WHEN is_time THEN 'timestamp_ntz' ELSE 'string' END AS data_type,
       COALESCE(filled, 0) AS filled, COALESCE(rows, 0) AS rows
FROM named LEFT JOIN found USING (file_name, position)
"""
