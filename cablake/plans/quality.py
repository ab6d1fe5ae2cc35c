"""Data-quality reports: validity rules, exact duplicates, rows outside their
file's month, zone-key conflicts, unmatched zone ids, CSV header drift, fetch
verdicts and unloadable CSV lines.

None of these change the trip data; they describe it, or list the rows that a
load would have to quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cablake.functions import money_sum, month_label, month_of_file, month_start
from cablake.plans.reference_sql import money_sum as _msum
from cablake.plans.reference_sql import source_month as _smonth
from cablake.runtime import broadcast_if_small
from cablake.schemas import SOURCED_TRIP_SCHEMA, TRIP_FIELDS
from cablake.sources.csv_lines import STANDARD_HEADER, header_columns, header_kind, quarantined_lines

PICK = "tpep_pickup_datetime"
DROP = "tpep_dropoff_datetime"

# Rule codes of validate_trip_records, in the order they are reported.
RULES = ["null_time", "negative_duration", "outside_month", "unknown_zone", "negative_total", "total_mismatch"]

# The eight money columns that add up to total_amount.
TOTAL_PARTS = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "congestion_surcharge", "airport_fee",
]


def _zone_ids(zones: DataFrame, alias: str) -> DataFrame:
    ids = zones.where(F.col("locationid").isNotNull()).select(F.col("locationid").alias(alias)).distinct()
    return broadcast_if_small(ids)


def violations(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Every trip row with ``violations`` = the rule codes it breaks, in rule order
    (an empty array when it breaks none)."""
    pu_ids, do_ids = _zone_ids(zones, "_pu_known"), _zone_ids(zones, "_do_known")
    x = (
        trips.join(pu_ids, F.col("pulocationid") == F.col("_pu_known"), "left")
        .join(do_ids, F.col("dolocationid") == F.col("_do_known"), "left")
    )
    # Amounts in whole micro-dollars: exact long arithmetic per row (a metered
    # amount has at most a few decimals), much cheaper than wide decimals.
    def micros(c: str):
        return F.round(F.col(c) * F.lit(1_000_000.0)).cast("long")

    parts = F.lit(0).cast("long")
    for c in TOTAL_PARTS:
        parts = parts + F.coalesce(micros(c), F.lit(0).cast("long"))
    total = micros("total_amount")
    checks = {
        "null_time": F.col(PICK).isNull() | F.col(DROP).isNull(),
        "negative_duration": F.col(DROP) < F.col(PICK),
        "outside_month": month_label(PICK) != month_of_file("source_file"),
        "unknown_zone": F.col("_pu_known").isNull() | F.col("_do_known").isNull(),
        "negative_total": F.col("total_amount") < 0,
        "total_mismatch": total.isNull() | (F.abs(total - parts) > F.lit(10_000)),
    }
    codes = F.array_compact(F.array(*[F.when(F.coalesce(checks[r], F.lit(False)), F.lit(r)) for r in RULES]))
    return x.select(*SOURCED_TRIP_SCHEMA.fieldNames(), codes.alias("violations"))


def validate_trip_records(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Rows breaking at least one rule, with the codes they break."""
    return violations(trips, zones).where(F.size("violations") > 0)


def row_copies(trips: DataFrame) -> DataFrame:
    """One row per distinct trip row (all columns, NULL equal to NULL) with
    ``_copies``.  The hash aggregate combines copies map-side, so a row repeated
    millions of times is still one partial row per task."""
    cols = trips.columns
    return trips.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))


def duplicate_trip_report(trips: DataFrame) -> DataFrame:
    """Per source file: rows, distinct rows, repeated rows and the largest
    number of copies of one row."""
    return (
        row_copies(trips)
        .groupBy("source_file")
        .agg(
            F.sum("_copies").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.max("_copies").alias("largest_copies"),
        )
        .select("source_file", "rows", "distinct_rows",
                (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"), "largest_copies")
    )


def dedupe_trips(trips: DataFrame) -> DataFrame:
    """One row per distinct trip row."""
    return trips.dropDuplicates()


def late_rows_report(trips: DataFrame) -> DataFrame:
    """Per source month: rows picked up before, inside or after the month of
    their file, and rows without a pickup time."""
    m = month_of_file("source_file")
    start = month_start(m)
    end = F.timestamp_add("MONTH", F.lit(1), start)
    pick = F.col(PICK)
    g = trips.groupBy(m.alias("source_month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(pick < start, 1)).alias("before_month"),
        F.count(F.when(pick >= end, 1)).alias("after_month"),
        F.count(F.when(pick.isNull(), 1)).alias("null_pickup"),
    )
    in_month = F.col("rows") - F.col("before_month") - F.col("after_month") - F.col("null_pickup")
    return g.select("source_month", "rows", in_month.alias("in_month"), "before_month", "after_month", "null_pickup")


def zone_key_conflicts(raw_zones: DataFrame) -> DataFrame:
    """Zone ids on two or more lookup rows, with their zone and borough texts
    as written, sorted by code point."""
    return (
        raw_zones.where(F.col("locationid").isNotNull())
        .groupBy(F.col("locationid").cast("long").alias("locationid"))
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.array_sort(F.collect_list("zone")).alias("zones"),
            F.array_sort(F.collect_list("borough")).alias("boroughs"),
        )
        .where(F.col("copies") >= 2)
    )


def unmatched_zone_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per side and location id that is NULL or matches no zone."""
    sides = []
    for side, col in (("pickup", "pulocationid"), ("dropoff", "dolocationid")):
        ids = _zone_ids(zones, "_known")
        unmatched = trips.select(col, "total_amount").join(ids, F.col(col) == F.col("_known"), "left_anti")
        sides.append(
            unmatched.groupBy(F.col(col).alias("location_id"))
            .agg(F.count(F.lit(1)).alias("trips"), money_sum("total_amount").alias("total_amount_sum"))
            .select(F.lit(side).alias("side"), "location_id", "trips", "total_amount_sum")
        )
    return sides[0].unionByName(sides[1])


def csv_header_drift(lines: DataFrame) -> DataFrame:
    """The first line of every raw CSV file, split and classified against the
    standard trip header."""
    first = lines.where(F.col("line_no") == 1).select("file_name", F.col("line").alias("header"))
    first = first.dropDuplicates(["file_name"])
    cols = header_columns(F.col("header"))
    return first.select(
        "file_name", "header",
        cols.alias("columns"),
        F.size(cols).cast("int").alias("n_columns"),
        header_kind(cols).alias("kind"),
        F.when(F.col("header") == F.lower("header"), "lower").otherwise("mixed").alias("header_case"),
    )


# First bytes of a usable file of each format, as lower-case hex.
FILE_SIGNATURES = {"parquet": "50415231", "csv.gz": "1f8b"}


def source_file_check(fetches: DataFrame) -> DataFrame:
    """Per requested file: attempts, and a verdict from its last attempt
    (latest request, ties to the larger id)."""
    last = F.max(
        F.struct("requested_at", "file_id", "source_month", "file_format", "http_status", "magic_hex")
    ).alias("_last")
    g = fetches.groupBy("file_name").agg(F.count(F.lit(1)).alias("attempts"), last)
    fmt, status, magic = F.col("_last.file_format"), F.col("_last.http_status"), F.lower(F.col("_last.magic_hex"))
    signature = F.coalesce(*[F.when(fmt == k, F.lit(v)) for k, v in FILE_SIGNATURES.items()])
    is_data = F.coalesce(magic.startswith(signature), F.lit(False))
    verdict = (
        F.when(status.isNull(), "no_response")
        .when(status != 200, "http_error")
        .when(~is_data, "not_data")
        .otherwise("ok")
    )
    return g.select(
        "file_name",
        F.col("_last.source_month").alias("source_month"),
        fmt.alias("file_format"),
        "attempts",
        F.col("_last.requested_at").alias("last_requested_at"),
        status.cast("int").alias("last_status"),
        verdict.alias("verdict"),
    )


def file_arrival_delay(fetches: DataFrame) -> DataFrame:
    """Per requested file: attempts, when the first usable copy arrived (status
    200 and the format's signature), the hours from the end of the file's
    month to that arrival, and the attempts that failed before it."""
    fmt, magic = F.col("file_format"), F.lower(F.col("magic_hex"))
    signature = F.coalesce(*[F.when(fmt == k, F.lit(v)) for k, v in FILE_SIGNATURES.items()])
    usable = (F.col("http_status") == 200) & F.coalesce(magic.startswith(signature), F.lit(False))
    g = fetches.groupBy("file_name", "source_month").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min(F.when(usable, F.col("requested_at"))).alias("first_usable_at"),
    )
    month_end = F.timestamp_add("MONTH", F.lit(1), month_start(F.col("source_month")))
    with_first = fetches.join(g.select("file_name", "first_usable_at"), "file_name")
    failed = with_first.groupBy("file_name").agg(
        F.count(F.when(F.col("first_usable_at").isNull() | (F.col("requested_at") < F.col("first_usable_at")), 1))
        .alias("failed_before_usable")
    )
    return g.join(failed, "file_name").select(
        "file_name", "source_month", "attempts", "first_usable_at",
        (F.timestamp_diff("SECOND", month_end, F.col("first_usable_at")) / 3600.0).alias("delay_hours"),
        "failed_before_usable",
    )


def quarantine_csv_lines(lines: DataFrame) -> DataFrame:
    """Every raw CSV line that cannot be loaded, with its reason."""
    return quarantined_lines(lines)


# Reference SQL for each report, over the raw tables.
_KNOWN = "(SELECT locationid FROM taxi_zones WHERE locationid IS NOT NULL)"
_D6 = "DECIMAL(28,6)"
_PARTS = " + ".join(f"COALESCE(CAST({c} AS {_D6}), 0)" for c in TOTAL_PARTS)
_RULE_SQL = {
    "null_time": "tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL",
    "negative_duration": "tpep_dropoff_datetime < tpep_pickup_datetime",
    "outside_month": f"strftime(tpep_pickup_datetime, '%Y-%m') <> {_smonth()}",
    "unknown_zone": f"pulocationid IS NULL OR dolocationid IS NULL OR pulocationid NOT IN {_KNOWN} "
                    f"OR dolocationid NOT IN {_KNOWN}",
    "negative_total": "total_amount < 0",
    "total_mismatch": f"total_amount IS NULL OR abs(CAST(total_amount AS {_D6}) - ({_PARTS})) > 0.01",
}

VALIDATE_TRIP_RECORDS_SQL = (
    "WITH v AS (SELECT *, list_filter(["
    + ", ".join(f"CASE WHEN COALESCE(({_RULE_SQL[r]}), false) THEN '{r}' END" for r in RULES)
    + "], lambda x: x IS NOT NULL) AS violations FROM yellow_trips) SELECT * FROM v WHERE len(violations) > 0"
)

_ALL_COLUMNS = ", ".join(SOURCED_TRIP_SCHEMA.fieldNames())

DUPLICATE_TRIP_REPORT_SQL = f"""
WITH c AS (SELECT source_file, COUNT(*) AS copies FROM yellow_trips GROUP BY {_ALL_COLUMNS})
SELECT source_file, SUM(copies) AS rows, COUNT(*) AS distinct_rows, SUM(copies) - COUNT(*) AS repeated_rows,
       MAX(copies) AS largest_copies FROM c GROUP BY source_file
"""

DEDUPE_TRIPS_SQL = "SELECT DISTINCT * FROM yellow_trips"

LATE_ROWS_REPORT_SQL = f"""
WITH t AS (SELECT {_smonth()} AS source_month, tpep_pickup_datetime AS p FROM yellow_trips),
b AS (SELECT *, CAST(source_month || '-01' AS TIMESTAMP) AS s FROM t)
SELECT source_month, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE p >= s AND p < s + INTERVAL 1 MONTH) AS in_month,
       COUNT(*) FILTER (WHERE p < s) AS before_month,
       COUNT(*) FILTER (WHERE p >= s + INTERVAL 1 MONTH) AS after_month,
       COUNT(*) FILTER (WHERE p IS NULL) AS null_pickup
FROM b GROUP BY 1
"""

ZONE_KEY_CONFLICTS_SQL = """
SELECT CAST(locationid AS BIGINT) AS locationid, COUNT(*) AS copies,
       list_sort(list(zone) FILTER (WHERE zone IS NOT NULL)) AS zones,
       list_sort(list(borough) FILTER (WHERE borough IS NOT NULL)) AS boroughs
FROM taxi_zones WHERE locationid IS NOT NULL GROUP BY 1 HAVING COUNT(*) >= 2
"""

UNMATCHED_ZONE_TRIPS_SQL = f"""
SELECT 'pickup' AS side, pulocationid AS location_id, COUNT(*) AS trips, {_msum('total_amount')} AS total_amount_sum
FROM yellow_trips WHERE pulocationid IS NULL OR pulocationid NOT IN {_KNOWN} GROUP BY 1, 2
UNION ALL
SELECT 'dropoff', dolocationid, COUNT(*), {_msum('total_amount')}
FROM yellow_trips WHERE dolocationid IS NULL OR dolocationid NOT IN {_KNOWN} GROUP BY 1, 2
"""

_STD = ",".join(STANDARD_HEADER)

CSV_HEADER_DRIFT_SQL = f"""
WITH h AS (SELECT DISTINCT file_name, line AS header FROM trip_csv_lines WHERE line_no = 1),
c AS (SELECT *, string_split(lower(trim(header)), ',') AS columns FROM h)
SELECT file_name, header, columns, CAST(len(columns) AS INTEGER) AS n_columns,
       CASE WHEN array_to_string(columns, ',') = '{_STD}' AND len(columns) = 18 THEN 'standard'
            WHEN array_to_string(columns, ',') = '{_STD},airport_fee' AND len(columns) = 19 THEN 'with_airport_fee'
            ELSE 'other' END AS kind,
       CASE WHEN header = lower(header) THEN 'lower' ELSE 'mixed' END AS header_case
FROM c
"""

SOURCE_FILE_CHECK_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY requested_at DESC, file_id DESC) AS rn,
                  COUNT(*) OVER (PARTITION BY file_name) AS attempts FROM source_files)
SELECT file_name, source_month, file_format, attempts, requested_at AS last_requested_at,
       CAST(http_status AS INTEGER) AS last_status,
       CASE WHEN http_status IS NULL THEN 'no_response' WHEN http_status <> 200 THEN 'http_error'
            WHEN NOT COALESCE((file_format = 'parquet' AND starts_with(lower(magic_hex), '50415231'))
                           OR (file_format = 'csv.gz' AND starts_with(lower(magic_hex), '1f8b')), false) THEN 'not_data'
            ELSE 'ok' END AS verdict
FROM r WHERE rn = 1
"""

_INT_POSITIONS = [i + 1 for i, (n, t) in enumerate(TRIP_FIELDS[:18]) if t.simpleString() in ("int", "bigint")]
_DOUBLE_POSITIONS = [i + 1 for i, (n, t) in enumerate(TRIP_FIELDS[:18]) if t.simpleString() == "double"]
_TIME_POSITIONS = [2, 3]


def _bad_int(i: int) -> str:
    f = f"fs[{i}]"
    lo, hi = ("-2147483648", "2147483647") if TRIP_FIELDS[i - 1][1].simpleString() == "int" else (
        "-9223372036854775808", "9223372036854775807")
    whole = f"TRY_CAST(regexp_extract({f}, '^[+-]?[0-9]+') AS HUGEINT)"
    return (f"({f} <> '' AND NOT (regexp_full_match({f}, '[+-]?[0-9]+(\\.0*)?') "
            f"AND {whole} BETWEEN {lo} AND {hi}))")


def _bad_double(i: int) -> str:
    f = f"fs[{i}]"
    return f"({f} <> '' AND NOT regexp_full_match({f}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'))"


def _bad_time(i: int) -> str:
    f = f"fs[{i}]"
    return (f"({f} <> '' AND NOT (regexp_full_match({f}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"AND try_strptime({f}, '%Y-%m-%d %H:%M:%S') IS NOT NULL))")


_BAD_TIME_SQL = " OR ".join(_bad_time(i) for i in _TIME_POSITIONS)
_BAD_NUMBER_SQL = " OR ".join([_bad_int(i) for i in _INT_POSITIONS] + [_bad_double(i) for i in _DOUBLE_POSITIONS]
                              + [f"(n = 19 AND {_bad_double(19)})"])

CSV_CLASSIFIED_CTES = f"""
l AS (SELECT DISTINCT file_name, line_no, line FROM trip_csv_lines),
f AS (SELECT file_name, MAX(line_no) AS last, MAX(CASE WHEN line_no = 1 THEN line END) AS header FROM l GROUP BY 1),
k AS (SELECT file_name, last,
             CASE WHEN string_split(lower(trim(header)), ',') = string_split('{_STD}', ',') THEN 18
                  WHEN string_split(lower(trim(header)), ',') = string_split('{_STD},airport_fee', ',') THEN 19
                  ELSE 0 END AS n FROM f),
x AS (SELECT l.*, k.n, k.last, string_split(l.line, ',') AS fs FROM l JOIN k USING (file_name)),
r AS (SELECT file_name, line_no, line, n, last, fs,
             CASE WHEN n = 0 THEN 'not_trip_file'
                  WHEN line_no = 1 OR (line_no = last AND line = '') THEN NULL
                  WHEN len(fs) <> n THEN 'field_count'
                  WHEN {_BAD_TIME_SQL} THEN 'bad_time'
                  WHEN {_BAD_NUMBER_SQL} THEN 'bad_number' END AS reason FROM x)"""

QUARANTINE_CSV_LINES_SQL = f"""
WITH {CSV_CLASSIFIED_CTES}
SELECT file_name, line_no, reason, line FROM r WHERE reason IS NOT NULL
"""


def typed_csv_field(i: int) -> str:
    name, dtype = TRIP_FIELDS[i - 1]
    f = f"NULLIF(fs[{i}], '')"
    kind = dtype.simpleString()
    if name in ("tpep_pickup_datetime", "tpep_dropoff_datetime"):
        return f"strptime({f}, '%Y-%m-%d %H:%M:%S') AS {name}"
    if kind in ("int", "bigint"):
        return f"CAST(regexp_extract({f}, '^[+-]?[0-9]+') AS {'INTEGER' if kind == 'int' else 'BIGINT'}) AS {name}"
    if kind == "double":
        return f"CAST({f} AS DOUBLE) AS {name}"
    return f"{f} AS {name}"


# Typed rows of the CSV files whose every data line is valid.
CSV_LOADED_TRIPS_CTE = f"""{CSV_CLASSIFIED_CTES},
bad AS (SELECT DISTINCT file_name FROM r WHERE reason IS NOT NULL),
loaded AS (
  SELECT CAST(line_no - 2 AS BIGINT) AS index, file_name AS source_file,
         {", ".join(typed_csv_field(i) for i in range(1, 19))},
         CASE WHEN n = 19 THEN CAST(NULLIF(fs[19], '') AS DOUBLE) END AS airport_fee,
         NULLIF(regexp_extract(file_name, '(\\d{{4}}-\\d{{2}})', 1), '') AS source_month
  FROM r WHERE n > 0 AND line_no > 1 AND NOT (line_no = last AND line = '')
         AND file_name NOT IN (SELECT file_name FROM bad))"""

_TRIP_COLUMN_LIST = ", ".join(n for n, _ in TRIP_FIELDS)

LOAD_CSV_TO_LAKE_SQL = f"WITH {CSV_LOADED_TRIPS_CTE} SELECT {_TRIP_COLUMN_LIST}, source_file, source_month FROM loaded"

LOAD_CSV_TO_JDBC_SQL = f"WITH {CSV_LOADED_TRIPS_CTE} SELECT index, source_file, {_TRIP_COLUMN_LIST} FROM loaded"

FILE_ARRIVAL_DELAY_SQL = """
WITH u AS (SELECT *, COALESCE(http_status = 200 AND ((file_format = 'parquet' AND starts_with(lower(magic_hex), '50415231'))
                         OR (file_format = 'csv.gz' AND starts_with(lower(magic_hex), '1f8b'))), false) AS ok
           FROM source_files),
g AS (SELECT file_name, source_month, COUNT(*) AS attempts, MIN(requested_at) FILTER (WHERE ok) AS first_usable_at
      FROM u GROUP BY 1, 2)
SELECT g.file_name, g.source_month, g.attempts, g.first_usable_at,
       date_diff('second', CAST(g.source_month || '-01' AS TIMESTAMP) + INTERVAL 1 MONTH, g.first_usable_at) / 3600.0
         AS delay_hours,
       (SELECT COUNT(*) FROM u WHERE u.file_name = g.file_name
          AND (g.first_usable_at IS NULL OR u.requested_at < g.first_usable_at)) AS failed_before_usable
FROM g
"""


def reconcile_loaded_files(fetches: DataFrame, trips: DataFrame) -> DataFrame:
    """Per monthly Parquet file that was fetched or has trips: whether its last
    fetch is usable, its trips, and a status: ``loaded``, ``missing`` (usable,
    no trips), ``unexpected`` (trips without a usable fetch) or
    ``not_delivered``."""
    fetched = source_file_check(fetches.where("file_format = 'parquet'")).select(
        "file_name", (F.col("verdict") == "ok").alias("usable"))
    loaded = trips.groupBy(F.col("source_file").alias("file_name")).agg(F.count(F.lit(1)).alias("trips"))
    usable, rows = F.coalesce("usable", F.lit(False)), F.coalesce("trips", F.lit(0))
    status = (
        F.when(usable & (rows > 0), "loaded").when(usable, "missing").when(rows > 0, "unexpected").otherwise("not_delivered")
    )
    return fetched.join(loaded, "file_name", "full").select(
        "file_name", month_of_file("file_name").alias("source_month"), usable.alias("usable"),
        rows.cast("long").alias("trips"), status.alias("status"))


RECONCILE_LOADED_FILES_SQL = """
WITH fetched AS (
    SELECT file_name, arg_max(COALESCE(http_status = 200 AND starts_with(lower(magic_hex), '50415231'), false),
                              (requested_at, file_id)) AS usable
    FROM source_files WHERE file_format = 'parquet' GROUP BY 1
), loaded AS (SELECT source_file AS file_name, COUNT(*) AS trips FROM yellow_trips GROUP BY 1),
files AS (
    SELECT file_name, COALESCE(usable, false) AS usable, COALESCE(trips, 0) AS trips
    FROM fetched FULL JOIN loaded USING (file_name)
)
SELECT file_name, NULLIF(regexp_extract(file_name, '(\\d{4}-\\d{2})', 1), '') AS source_month, usable, trips,
       CASE WHEN usable AND trips > 0 THEN 'loaded' WHEN usable THEN 'missing'
            WHEN trips > 0 THEN 'unexpected' ELSE 'not_delivered' END AS status
FROM files
"""
