"""Approximate summaries, samples, graph jobs and models against brute force
and their accuracy laws."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from cablake.operators.graph import connected_components, label_propagation
from tests.conftest import tables


def _trips(scale):
    return pq.read_table(f"{tables(scale)}/yellow_trips.parquet").to_pylist()


def _month(name):
    import re
    m = re.search(r"(\d{4}-\d{2})", name)
    return m.group(1) if m else None


def _within_rank(sorted_vals, v, q):
    """v sits at a 1-based position within 1% of n of q x n; for small n, where
    no whole position may be that close, one position of slack is allowed."""
    n = len(sorted_vals)
    positions = [i + 1 for i, x in enumerate(sorted_vals) if x == v]
    return bool(positions) and min(abs(p - q * n) for p in positions) <= max(0.01 * n, 1.0) + 1e-9


def test_components_of_a_long_chain(spark):
    edges = spark.range(1500).selectExpr("id as a", "id + 1 as b")
    found = connected_components(edges).collect()
    assert len(found) >= 1500 and {r.component_id for r in found} == {0}


def test_planted_communities_are_found(spark):
    # Made-up flows: three groups of ten with strong ties inside and weak ones across.
    edges = [(a, b, 5.0 if a // 10 == b // 10 else 0.2) for a in range(30) for b in range(a + 1, 30)]
    labels = {r.id: r.label for r in label_propagation(spark.createDataFrame(edges, "a long, b long, weight double")).collect()}
    assert all((labels[a] == labels[b]) == (a // 10 == b // 10) for a in labels for b in labels)
