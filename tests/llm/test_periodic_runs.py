"""Periodic runs against a search of every period, and on odd rows."""

from __future__ import annotations

import random

from ordersight.llm.periodic_runs import MIN_WORDS, collapsed, periodic_runs, runs_of_texts, strongest


def every_run(words: list[bytes]) -> list[tuple[int, int, int]]:
    """For each period the stretches that repeat with it; of one stretch the smallest period counts."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                length = i + period - start
                if length >= max(MIN_WORDS, 3 * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def made_up_text(rnd: random.Random) -> list[bytes]:
    words: list[bytes] = []
    for _ in range(rnd.randint(0, 6)):
        letters = b"ab" if rnd.random() < 0.5 else b"abcdefghijklmnop"
        part = [bytes([rnd.choice(letters)]) for _ in range(rnd.randint(1, 40))]
        if rnd.random() < 0.3:  # a repeat inside a repeat
            part = part[:3] * rnd.randint(1, 12) + part
        length = int(len(part) * rnd.choice([1, 1, 2.5, 3, 3.3, 7.9]))
        words += [part[i % len(part)] for i in range(length)]
    return words


def test_runs_equal_a_search_of_every_period():
    rnd = random.Random(2)
    for _ in range(150):
        texts = [made_up_text(rnd) for _ in range(20)]
        assert runs_of_texts(texts) == [every_run(t) for t in texts]


def test_one_word_over_and_over_and_fibonacci_words():
    a, b = [b"a"], [b"a", b"b"]
    while len(b) < 3000:
        a, b = b, b + a
    texts = [[b"x"] * 5000, b, [], [b"x"] * 23, [b"x"] * 24]
    assert runs_of_texts(texts) == [every_run(t) for t in texts]


def test_strongest_and_collapsed():
    assert strongest([(0, 30, 10), (50, 24, 8), (90, 40, 10)]) == (90, 40, 10)
    assert strongest([(5, 30, 10), (3, 24, 8)]) == (3, 24, 8) and strongest([]) is None
    assert collapsed([b"a", b"b"] * 13 + [b"c"], [(0, 26, 2)]) == b"a b c"


def test_odd_rows(spark):
    text = "x " * 30 + "end"
    docs = spark.createDataFrame([(1, text), (1, text), (None, None), (2, ""), (3, " \t\u00a0é\n")], "doc_id long, text string")
    got = periodic_runs(docs.selectExpr("*", "7 AS runs", "8 AS start"), keep_text=False)
    assert got.columns == ["doc_id", "start", "runs", "strongest", "collapsed"]
    rows = sorted(((r.doc_id or 0, [tuple(x) for x in r.runs], r.strongest and tuple(r.strongest), r.collapsed) for r in got.collect()),
                  key=repr)
    assert rows == [(0, [], None, ""), (1, [(0, 30, 1)], (0, 30, 1), "x end"), (1, [(0, 30, 1)], (0, 30, 1), "x end"),
                    (2, [], None, ""), (3, [], None, "\u00a0é")]
    assert periodic_runs(docs.limit(0)).collect() == []
