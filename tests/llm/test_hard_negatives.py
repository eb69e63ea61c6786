"""Hard negatives against a comparison of all rows, and on odd rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordersight.llm import hard_negatives as H


def by_brute_force(rows: list[tuple], every: int) -> list[tuple]:
    clean = [(i, label, np.array([math.floor(256 * float(np.float32(x))) for x in v], dtype=np.int64)) for i, label, v in rows
             if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, own, a in clean:
        if anchor % every == 0:
            scored = sorted((-int(a @ v), i, label) for i, label, v in clean if i != anchor)
            for p, positive, _ in [s for s in scored if s[2] == own][:5]:
                near = [(s, i) for s, i, label in scored if label != own and 50 * -p <= 100 * -s <= 95 * -p][:3]
                out += [(anchor, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(near, 1)]
    return sorted(out)


@pytest.fixture
def made_up():
    """Vectors in clumps, with different lengths, many copies of one and rows that take no part."""
    rnd = np.random.default_rng(5)
    centres = rnd.normal(size=(12, 8))
    rows = [(i, int(rnd.integers(4)), (centres[i % 12] + rnd.normal(size=8) * 0.3).tolist()) for i in range(1500)]
    rows += [(i, i % 3, [0.5] * 8) for i in range(1500, 2100)]
    return rows + [(3000, None, [1.0] * 8), (3010, 1, None), (3020, 1, [float("nan")] * 8), (3030, 1, [None] * 8),
                   (3040, 1, [float("-inf")] * 8), (None, 1, [1.0] * 8), (3050, 2, [0.0] * 8)]


def test_equals_brute_force(spark, made_up, monkeypatch):
    monkeypatch.setattr(H, "GROUP_ROWS", 200)  # several groups, blocks and pieces
    df = spark.createDataFrame(made_up, "vec_id long, label int, embedding array<float>")
    got = H.hard_negatives(df.selectExpr("*", "1 AS id", "2 AS vector", "3 AS leaf"), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == by_brute_force(made_up, 10)


def test_the_tree_leaves_leaves_out():
    rnd = np.random.default_rng(1)
    rows = np.floor(256 * (np.repeat(rnd.normal(size=(20, 8)), 100, axis=0) + rnd.normal(size=(2000, 8)) * 0.05))
    tree = H.Node.grow(rows, iter(range(10_000)), rnd)
    leaf = np.zeros(len(rows), dtype=np.int32)
    tree.place(rows, np.arange(len(rows)), leaf)
    scores = rows[:50] @ rows.T
    low, found = np.partition(scores, -10, axis=1)[:, -10], []
    tree.search(rows[:50], low, np.full(50, np.inf), np.arange(50), found)
    visited = {(a, number) for passed, number in found for a in passed.tolist()}
    assert {(a, leaf[b]) for a, b in zip(*np.nonzero(scores >= low[:, None]))} <= visited
    assert len(visited) < 0.5 * 50 * len(np.unique(leaf))


def test_repeated_ids_and_empty_tables(spark):
    rows = [(0, 1, [1.0, 0.0]), (1, 1, [1.0, 0.0]), (2, 2, [0.9]), (2, 2, [0.9]), (3, 2, [0.6, 5.0])]
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    got = H.hard_negatives(df, F.col("vec_id") == 0)
    assert sorted(map(tuple, got.collect())) == [(0, 1, 1, 2, 65536, 58880), (0, 1, 2, 3, 65536, 39168)]
    assert H.hard_negatives(df.limit(0), F.col("vec_id") == 0).collect() == []
