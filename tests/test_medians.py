"""Medians of groups that are spread over many tasks."""

from __future__ import annotations

import random
from statistics import median

from cablake.operators.medians import exact_medians


def test_medians_of_uneven_groups(spark):
    chance = random.Random(5)
    rows = [("hot", float(chance.randrange(500))) for _ in range(3000)] + [("one", 4.5), (None, 1.0), (None, 2.0)]
    rows += [("flat", 7.0)] * 50 + [("none", None)]
    groups: dict = {}
    for key, value in rows:
        if value is not None:
            groups.setdefault(key, []).append(value)
    frame = spark.createDataFrame(rows, "key string, value double").repartition(5)
    got = {r.key: (r.n, r.median) for r in exact_medians(frame, ["key"], "value").collect()}
    assert got == {key: (len(values), median(values)) for key, values in groups.items()}
    everything = exact_medians(frame, [], "value").first()
    assert everything.median == median(v for values in groups.values() for v in values)
    assert exact_medians(frame.where("value < 0"), [], "value").count() == 0
