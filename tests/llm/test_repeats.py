"""Repeated passages against a window-by-window search."""

from __future__ import annotations

import random

from ordersight.llm.repeats import LENGTH, NO_ID, previous_factors, without_repeats


def brute(rows: list[tuple]) -> list[tuple]:
    first: dict[bytes, int] = {}
    texts = [(NO_ID if i is None else i, (t or "").encode()) for i, t in rows]
    for i, text in texts:
        for a in range(len(text) - LENGTH + 1):
            window = text[a:a + LENGTH]
            first[window] = min(first.get(window, i), i)
    out = []
    for i, text in texts:
        gone = [False] * len(text)
        for a in range(len(text) - LENGTH + 1):
            if first[text[a:a + LENGTH]] < i:
                gone[a:a + LENGTH] = [True] * LENGTH
        runs = sum(g and not (a and gone[a - 1]) for a, g in enumerate(gone))
        out.append((i, bytes(b for b, g in zip(text, gone) if not g), sum(gone), runs))
    return sorted(out)


def test_previous_factors_look_both_ways():
    assert previous_factors([2, 1, 3, 0], [0, 4, 5, 2]) == [4, 2, 5, 0]


def test_equals_brute_force(spark):
    rng = random.Random(3)
    words = ["alpha", "bé", "gamma", "d", "epsilon,", "zeta.\n", "日本"]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = [text(30) for _ in range(4)]
    rows = [(i, text(rng.randrange(20)) + rng.choice(shared) + text(rng.randrange(20))) for i in range(60)]
    rows += [(100, "x" * 400), (101, "x" * 60), (102, "x" * 49), (103, None), (104, ""), (7, shared[0]), (7, shared[0]),
             (None, shared[1]), (None, shared[1] + "!"), (90, shared[2] * 40)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n_bytes int")
    got = without_repeats(docs).collect()
    assert sorted((NO_ID if r.doc_id is None else r.doc_id, bytes(r.kept), r.n_removed, r.n_spans) for r in got) == brute(rows)
    for r in without_repeats(docs, whole_characters=True).collect():
        bytes(r.kept).decode()
    assert without_repeats(docs.limit(0)).count() == 0
