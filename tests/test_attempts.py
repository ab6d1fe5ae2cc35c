"""Overlaps and failure episodes of load attempts.  Log lines are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from cablake.jobs import quality
from cablake.plans import attempts
from tests.compare import assert_matches_sql
from tests.conftest import tables

START = dt.datetime(2024, 3, 1)
LOGS = "line_id long, dag_id string, run_id string, task_id string, attempt int, line_no int, line string"


def logs(spark, spans):
    """Log lines of attempts given as (workflow, run, start, end, succeeded), in seconds."""
    rows = []
    for i, (dag, run, start, end, ok) in enumerate(spans):
        for n, at in enumerate((start, end)):
            time = (START + dt.timedelta(seconds=at)).strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3]
            message = "Marking task as SUCCESS." if n and ok else "working"
            rows.append((2 * i + n, dag, run, "load", i, n + 1, f"[{time}+0000] {{loader.py:1}} INFO - {message}"))
    return spark.createDataFrame(rows + [(-1, "d", "untimed", "load", 1, 1, "Traceback")], LOGS)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (quality.overlapping_loads, attempts.OVERLAPPING_LOADS_SQL), (quality.load_failure_episodes, attempts.LOAD_FAILURE_EPISODES_SQL)])
def test_matches_comparison_of_all_pairs(spark, scale, job, sql):
    assert_matches_sql(job(spark, tables(scale)), sql, tables(scale))


def test_overlaps_of_crowded_attempts(spark):
    rng = random.Random(2)
    spans = [("d", "r", start, start + rng.choice([0, 0, 1, 5, 3000, 9000]), True) for start in (rng.randrange(0, 12000, 5) for _ in range(150))]
    spans += [("d", "r", 20000, 20010, True), ("d", "r", 20010, 20020, True), ("d", "r", 20010, 20010, True), ("d", "r", 20005, 20005, True)]
    found = attempts.overlapping_loads(logs(spark, spans))
    got = {r.attempt: (r.overlapping_attempts, r.shared_seconds) for r in found.collect()}
    for i, (_, _, start, end, _) in enumerate(spans):
        others = [(s, e) for j, (_, _, s, e, _) in enumerate(spans) if j != i and s < end and e > start]
        shared = sum(any(s <= t < e for s, e in others) for t in range(start, end))
        assert got[i] == (len(others), shared), spans[i]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_episodes_end_at_exactly_the_gap(spark):
    hour = 3600
    spans = [("d", "a", 0, 10, False), ("d", "b", 0, 24 * hour + 9, False), ("d", "a", 0, 48 * hour + 9, False), ("d", "a", 0, 49 * hour, True),
             ("d", "b", 0, 100 * hour, False), ("e", "a", 0, 11, False), ("e", "a", 0, 11, False)]
    found = attempts.load_failure_episodes(logs(spark, spans)).collect()
    got = sorted(((r.dag_id, (r.started_at - START).total_seconds(), (r.ended_at - START).total_seconds(), *r[3:]) for r in found))
    assert got == [("d", 10, 24 * hour + 9, 2, 2, 1), ("d", 48 * hour + 9, 48 * hour + 9, 1, 1, 0), ("d", 100 * hour, 100 * hour, 1, 1, 1),
                   ("e", 11, 11, 2, 1, 1)]
