"""How loader attempts follow and overlap each other, from their task logs.

An attempt lasts from its earliest to its latest log line with a time; attempts
without such a line are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cablake.operators.running import running_sums
from cablake.plans.logs import ATTEMPT, BATCH_INSERT_RATES_SQL, PARSED_SQL, SUCCESS_PREFIX, batch_insert_rates, parse_lines
from cablake.runtime import materialize

# Log times are in milliseconds.
HOUR = 3_600_000


def attempt_spans(logs: DataFrame) -> DataFrame:
    """Start, end and success of every attempt."""
    success = F.col("logged_at").isNotNull() & F.col("message").startswith(SUCCESS_PREFIX)
    return parse_lines(logs).groupBy(*ATTEMPT).agg(
        F.min("logged_at").alias("started_at"), F.max("logged_at").alias("ended_at"), F.max(success).alias("succeeded")
    ).where("started_at IS NOT NULL")


def _timeline(spans: DataFrame) -> DataFrame:
    """For every instant at which an attempt starts or ends: ``starts`` and
    ``ends`` up to and with it, ``starts_now``, ``points_now`` (attempts that start
    and end there), and ``busy``, the milliseconds before it in which at least two
    attempts ran."""
    edges = spans.select("_from", "_to", F.explode(F.array("_from", "_to")).alias("at"))
    point = F.col("_from") == F.col("_to")
    # A point shows up twice, as its own start and end.
    instants = edges.groupBy("at").agg(
        F.sum(F.when(point, 0.5).when(F.col("at") == F.col("_from"), 1).otherwise(0)).cast("long").alias("starts"),
        F.sum(F.when(point, 0.5).when(F.col("at") == F.col("_to"), 1).otherwise(0)).cast("long").alias("ends"),
        F.sum(F.when(point, 0.5).otherwise(0)).cast("long").alias("points_now"))
    counted = materialize(running_sums(instants.withColumn("starts_now", F.col("starts")), "at", ["starts", "ends"], HOUR), "attempts-running")
    # The next instant is in the same hour or the first of the next hour that has any.
    hour = F.floor(F.col("at") / F.lit(HOUR))
    hours = counted.groupBy(hour.alias("_hour")).agg(F.min("at").alias("_first")).select(
        "_hour", F.lead("_first").over(Window.orderBy("_hour")).alias("_later"))
    following = F.coalesce(F.lead("at").over(Window.partitionBy("_hour").orderBy("at")), F.col("_later"), F.col("at"))
    lasting = counted.withColumn("_hour", hour).join(hours, "_hour").withColumn("_lasts", following - F.col("at"))
    own = F.when(F.col("starts") - F.col("ends") >= 2, F.col("_lasts")).otherwise(0)
    summed = running_sums(lasting.drop("_hour", "_later").select("*", own.alias("_own"), own.alias("busy")), "at", ["busy"], HOUR)
    return summed.withColumn("busy", F.col("busy") - F.col("_own")).drop("_own", "_lasts")


def overlapping_loads(logs: DataFrame) -> DataFrame:
    """Per attempt: how many others ran at the same time, for how many of its
    seconds at least one did, and its insert speed.  Touching ends do not overlap.

    Overlaps are counted, not listed: those that started before the attempt ended,
    less those that ended before it started.  Running sums over all starts and
    ends give both, so the work does not grow with the number of overlaps."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    spans = materialize(attempt_spans(logs).select(
        *ATTEMPT, "started_at", "ended_at", F.timestamp_diff("MILLISECOND", epoch, "started_at").alias("_from"),
        F.timestamp_diff("MILLISECOND", epoch, "ended_at").alias("_to")), "attempt-spans")
    timeline = materialize(_timeline(spans), "attempts-timeline")
    first = timeline.select(F.col("at").alias("_from"), F.col("ends").alias("_ended"), F.col("points_now").alias("_points"),
                            F.col("busy").alias("_busy_from"))
    last = timeline.select(F.col("at").alias("_to"), (F.col("starts") - F.col("starts_now")).alias("_started"),
                           F.col("busy").alias("_busy_to"))
    point = F.col("_from") == F.col("_to")
    # An attempt counts itself among those started, unless it starts as it ends.
    others = F.col("_started") - F.col("_ended") + F.when(point, F.col("_points")).otherwise(-1)
    rates = batch_insert_rates(logs).select(*ATTEMPT, "rows_per_second")
    return spans.join(first, "_from").join(last, "_to").join(rates, ATTEMPT, "left").select(
        *ATTEMPT, "started_at", "ended_at", others.alias("overlapping_attempts"),
        ((F.col("_busy_to") - F.col("_busy_from")) / 1000).alias("shared_seconds"), "rows_per_second")


def load_failure_episodes(logs: DataFrame, gap_hours: int = 24) -> DataFrame:
    """Failed attempts of a workflow, joined into episodes: each ends less than
    ``gap_hours`` after the one before.  Per episode: first and last end, failed
    attempts, failed tasks, and those that no later attempt mended.

    Time is cut into spans as long as the gap.  Failures within one span always
    belong together, so only the spans are put in order, however many failed."""
    ends = materialize(attempt_spans(logs).drop("started_at"), "attempt-ends")
    task = ["dag_id", "run_id", "task_id"]
    mended = ends.where("succeeded").groupBy(*task).agg(F.max("ended_at").alias("_mended_at"))
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    span = F.floor(F.timestamp_diff("MILLISECOND", epoch, "ended_at") / F.lit(gap_hours * HOUR))
    failed = ends.where("NOT succeeded").groupBy(*task, span.alias("_span")).agg(
        F.count(F.lit(1)).alias("_attempts"), F.min("ended_at").alias("_first"), F.max("ended_at").alias("_last"))

    in_order = Window.partitionBy("dag_id").orderBy("_span")
    since = F.timestamp_diff("MILLISECOND", F.lag("_last").over(in_order), F.col("_first"))
    spans = failed.groupBy("dag_id", "_span").agg(F.min("_first").alias("_first"), F.max("_last").alias("_last")).select(
        "dag_id", "_span", F.when(since < gap_hours * HOUR, 0).otherwise(1).alias("_new"))
    episodes = spans.select("dag_id", "_span", F.sum("_new").over(in_order).alias("_episode"))
    per_task = failed.join(episodes, ["dag_id", "_span"]).groupBy("_episode", *task).agg(
        F.sum("_attempts").alias("_attempts"), F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    still_open = F.when(F.col("_mended_at") > F.col("_last"), 0).otherwise(1)
    return per_task.join(mended, task, "left").groupBy("dag_id", "_episode").agg(
        F.min("_first").alias("started_at"), F.max("_last").alias("ended_at"), F.sum("_attempts").alias("failed_attempts"),
        F.count(F.lit(1)).alias("failed_tasks"), F.sum(still_open).alias("open_tasks")).drop("_episode")


# Reference SQL over the raw task_logs table.
_SPANS = f"""{PARSED_SQL},
spans AS (
  SELECT dag_id, run_id, task_id, attempt, MIN(logged_at) AS started_at, MAX(logged_at) AS ended_at,
         BOOL_OR(timed AND message LIKE '{SUCCESS_PREFIX}%') AS succeeded
  FROM p GROUP BY ALL HAVING COUNT(logged_at) > 0)"""

# Compares all pairs of attempts.
OVERLAPPING_LOADS_SQL = f"""WITH {_SPANS},
pairs AS (
  SELECT a.*, GREATEST(a.started_at, b.started_at) AS f, LEAST(a.ended_at, b.ended_at) AS t
  FROM spans a JOIN spans b ON b.started_at < a.ended_at AND b.ended_at > a.started_at
   AND (a.dag_id, a.run_id, a.task_id, a.attempt) <> (b.dag_id, b.run_id, b.task_id, b.attempt)),
clipped AS (
  SELECT *, MAX(t) OVER (PARTITION BY dag_id, run_id, task_id, attempt ORDER BY f, t
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered FROM pairs),
shared AS (
  SELECT dag_id, run_id, task_id, attempt, COUNT(*) AS n,
         SUM(GREATEST(epoch_ms(t) - GREATEST(epoch_ms(f), COALESCE(epoch_ms(covered), 0)), 0)) / 1000.0 AS s
  FROM clipped GROUP BY ALL),
rates AS ({BATCH_INSERT_RATES_SQL})
SELECT dag_id, run_id, task_id, attempt, started_at, ended_at, COALESCE(n, 0) AS overlapping_attempts,
       CAST(COALESCE(s, 0) AS DOUBLE) AS shared_seconds, rows_per_second
FROM spans LEFT JOIN shared USING (dag_id, run_id, task_id, attempt)
LEFT JOIN (SELECT dag_id, run_id, task_id, attempt, rows_per_second FROM rates) USING (dag_id, run_id, task_id, attempt)
"""

LOAD_FAILURE_EPISODES_SQL = f"""WITH {_SPANS},
marked AS (
  SELECT *, CASE WHEN ended_at - LAG(ended_at) OVER w < INTERVAL 24 HOUR THEN 0 ELSE 1 END AS new
  FROM spans WHERE NOT succeeded WINDOW w AS (PARTITION BY dag_id ORDER BY ended_at)),
episodes AS (
  SELECT *, SUM(new) OVER (PARTITION BY dag_id ORDER BY ended_at, run_id, task_id, attempt ROWS UNBOUNDED PRECEDING) AS episode FROM marked),
tasks AS (
  SELECT dag_id, episode, run_id, task_id, COUNT(*) AS n, MIN(ended_at) AS f, MAX(ended_at) AS t FROM episodes GROUP BY ALL)
SELECT dag_id, MIN(f) AS started_at, MAX(t) AS ended_at, CAST(SUM(n) AS BIGINT) AS failed_attempts, COUNT(*) AS failed_tasks,
       COUNT(*) FILTER (NOT EXISTS (SELECT 1 FROM spans s WHERE s.succeeded AND s.dag_id = tasks.dag_id AND s.run_id = tasks.run_id
                                    AND s.task_id = tasks.task_id AND s.ended_at > tasks.t)) AS open_tasks
FROM tasks GROUP BY dag_id, episode
"""
