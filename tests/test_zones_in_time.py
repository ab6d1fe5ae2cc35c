"""Waiting times, travel times and revenue levels against plain versions on small,
made-up rides."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict, deque
from itertools import combinations

import numpy as np
import pytest
from cablake.plans import graphs, levels, waiting

DAY = dt.datetime(2024, 3, 9, 22)
RIDE = "vendorid int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, pulocationid int, dolocationid int"


def plain_queue(rides, patience):
    events, found = defaultdict(list), {}
    for _, start, end, source, target in set(rides):
        if start and end and 0 < (end - start).total_seconds() <= 10_800:
            events[target].append((end, 0))
            events[source].append((start, 1))
    events.pop(None, None)
    for zone, times in events.items():
        line = deque()
        for at, pickup in sorted(times):
            while line and (at - line[0]).total_seconds() > patience:
                line.popleft()
            if not pickup:
                line.append(at)
                found.setdefault((zone, at.hour), [0, []])[0] += 1
            elif line:
                came = line.popleft()
                found[zone, came.hour][1].append((at - came).total_seconds())
    return {key: (n, len(waits), sum(waits) / len(waits) if waits else None, max(waits, default=None)) for key, (n, waits) in found.items()}


@pytest.mark.parametrize("patience", [600, 3600, 9000])
def test_cabs_wait_in_line(spark, patience):
    rng = random.Random(patience)
    rides = []
    for i in range(3000):
        start = DAY + dt.timedelta(seconds=rng.randrange(0, 60_000, 20))
        rides.append((i % 2, start, start + dt.timedelta(seconds=rng.choice([-5, 0, 20, 600, 2000, 20_000])), rng.choice([1, 1, 1, 2, None]), rng.choice([1, 1, 2, 3])))
    rides += rides[:50] + [(1, None, DAY, 1, 1), (1, DAY, None, 1, 1)]
    got = {(r[0], r[1]): (r[2], r[3], r[4] and pytest.approx(r[4]), r[5])
           for r in waiting.cab_waiting_times(spark.createDataFrame(rides, RIDE), patience).collect()}
    assert got == plain_queue(rides, patience)


def test_travel_times_are_shortest_paths(spark):
    rng = random.Random(4)
    rides, times = [], defaultdict(list)
    for route in {(rng.randrange(12), rng.randrange(12)) for _ in range(30)} | {(20, 21), (21, 22), (22, 23), (23, 24), (24, 25)}:
        for i in range(rng.choice([2, 3, 4])):
            seconds = rng.randint(60, 5000)
            rides.append((i, DAY, DAY + dt.timedelta(seconds=seconds), *route))
            times[route].append(seconds)
    direct = {route: float(np.median(t)) for route, t in times.items() if len(t) >= 3 and route[0] != route[1]}
    best = dict(direct)
    for middle in range(26):
        for a in range(26):
            for b in range(26):
                if a != b and (a, middle) in best and (middle, b) in best:
                    best[a, b] = min(best.get((a, b), np.inf), best[a, middle] + best[middle, b])
    got = {(r[0], r[1]): (r[2], r[3]) for r in graphs.zone_travel_times(spark.createDataFrame(rides, RIDE)).collect()}
    assert got == {route: (seconds, direct.get(route)) for route, seconds in best.items()}


def test_levels_cost_least():
    rng = np.random.default_rng(1)
    for n in (3, 13, 20, 26):
        values = rng.normal(0, 1, n) + 6 * (np.arange(n) >= 9)
        price = 3 * np.mean(np.diff(values) ** 2) / 2 * np.log(n)
        best = min(((sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + price for a, b in zip((0, *cuts), (*cuts, n))), (0, *cuts))
                    for k in range(n // 7) for cuts in combinations(range(7, n - 6), k)
                    if all(b - a >= 7 for a, b in zip((0, *cuts), (*cuts, n)))), default=(0, (0,)))
        assert tuple(levels.cut_levels(values)) == best[1]
    assert levels.cut_levels(np.full(400, 0.1)) == [0]


def test_planted_shifts_are_found_and_noise_gives_none():
    rng = np.random.default_rng(3)
    noise = rng.normal(1000, 50, 360)
    assert levels.cut_levels(noise) == [0]
    shifted = noise + 400 * (np.arange(360) >= 100) - 600 * (np.arange(360) >= 250)
    cuts = levels.cut_levels(shifted)
    assert len(cuts) == 3 and abs(cuts[1] - 100) <= 1 and abs(cuts[2] - 250) <= 1
