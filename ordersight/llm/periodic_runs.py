"""Finds and collapses periodic runs: stretches of text that repeat the same words over and over.

A run is a stretch of words with smallest period q (words q apart are equal)
that cannot be extended and holds at least three periods and `MIN_WORDS` words.
All texts of a batch are searched together, in arrays:

* Prefix doubling gives the suffix array and, for every power of two, the classes
  of equal blocks. A class is an interval of the suffix array.
* Every run holds a block that starts at a multiple of its own length b and occurs
  again one period later. A wavelet matrix over the suffix array finds the next
  occurrences of a block in the neighbouring window (range successor).
* A period under 8 is the distance to the next occurrence of a block of 8 words.
  Longer periods lie between b and 2b for some b. Up to two occurrences there are
  candidates themselves. More form a progression: the block is periodic, and the
  distances between the ends of its two periodic stretches are the candidates.
* Comparing block classes extends each candidate to both sides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cmp_to_key

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from .common import text_bytes

MIN_WORDS = 24
MIN_PERIODS = 3
SHORTEST = 8  # words in the shortest block; three of them fit into the shortest run
# texts are searched together until they hold so many words; a longer one is searched alone
BATCH_WORDS = 200_000

Runs = list[tuple[int, int, int]]


def block_classes(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array, and for k = 0, 1, ... the class of the 2^k symbols from each position.

    A class is named by its first place in the suffix array. Each step sorts only
    suffixes that are not told apart yet.
    """
    n = len(symbols)
    suffixes = np.argsort(symbols, kind="stable")
    open_ = np.arange(n)
    keys = symbols[suffixes]
    levels: list[np.ndarray] = []
    rank = np.zeros(n, dtype=np.int64)
    width = 1
    while True:
        first = np.concatenate(([True], keys[1:] != keys[:-1]))
        classes = open_[np.maximum.accumulate(np.where(first, np.arange(len(open_)), 0))]
        rank = rank.copy()
        rank[suffixes[open_]] = classes
        levels.append(rank)
        alone = first & np.concatenate((first[1:], [True]))
        open_ = open_[~alone]
        if not len(open_):
            return suffixes, levels
        members = suffixes[open_]
        follower = np.where(members + width < n, rank[np.minimum(members + width, n - 1)] + 1, 0)
        keys = rank[members] * (n + 1) + follower
        order = np.argsort(keys, kind="stable")
        suffixes[open_], keys = members[order], keys[order]
        width *= 2


class RangeSuccessor:
    """A wavelet matrix: the smallest values from x on in any interval of an array."""

    def __init__(self, values: np.ndarray):
        self.bits = max(1, int(len(values)).bit_length())
        self.zeros: list[np.ndarray] = []  # per bit, from the highest: how many zeros come before each place
        for bit in reversed(range(self.bits)):
            ones = (values >> bit & 1).astype(bool)
            self.zeros.append(np.concatenate(([0], np.cumsum(~ones))))
            values = np.concatenate((values[~ones], values[ones]))

    def _steps(self, low: np.ndarray, high: np.ndarray) -> Iterator[tuple]:
        """Walk down the bits; the caller sends which intervals turn to the ones."""
        for bit, zeros in zip(reversed(range(self.bits)), self.zeros):
            zero_low, zero_high = zeros[low], zeros[high]
            ones = yield bit, zero_high - zero_low
            low = np.where(ones, zeros[-1] + low - zero_low, zero_low)
            high = np.where(ones, zeros[-1] + high - zero_high, zero_high)

    def count_below(self, low: np.ndarray, high: np.ndarray, x: np.ndarray) -> np.ndarray:
        count = np.zeros(len(low), dtype=np.int64)
        steps = self._steps(low, high)
        bit, zeros = next(steps)
        while True:
            ones = (x >> bit & 1).astype(bool)
            count += np.where(ones, zeros, 0)
            try:
                bit, zeros = steps.send(ones)
            except StopIteration:
                return count

    def nth(self, low: np.ndarray, high: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The n-th smallest value of each interval, from 0."""
        value = np.zeros(len(low), dtype=np.int64)
        steps = self._steps(low, high)
        bit, zeros = next(steps)
        while True:
            ones = n >= zeros
            n = np.where(ones, n - zeros, n)
            value |= ones.astype(np.int64) << bit
            try:
                bit, zeros = steps.send(ones)
            except StopIteration:
                return value


def common_extensions(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many symbols before, and from, the places a < b are equal one by one."""
    n = len(levels[0])
    left, right = np.zeros(len(a), dtype=np.int64), np.zeros(len(a), dtype=np.int64)
    # equal blocks double in length up to the top level, which no two places share
    for k in reversed(range(len(levels))):
        width, classes = 1 << k, levels[k]
        at_a, at_b = a + right, b + right
        same = (at_b + width <= n) & (classes[np.minimum(at_a, n - 1)] == classes[np.minimum(at_b, n - 1)])
        right += np.where(same, width, 0)
        at_a, at_b = a - left - width, b - left - width
        same = (at_a >= 0) & (classes[np.maximum(at_a, 0)] == classes[np.maximum(at_b, 0)])
        left += np.where(same, width, 0)
    return left, right


def candidate_periods(symbols: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The block classes, and places with distances that may be the period of a run there."""
    suffixes, levels = block_classes(symbols)
    n = len(symbols)
    index = None
    places, distances = [], []

    def add(place: np.ndarray, distance: np.ndarray) -> None:
        places.append(place[distance > 0])
        distances.append(distance[distance > 0])

    for k in range(SHORTEST.bit_length() - 1, len(levels)):
        width, classes = 1 << k, levels[k]
        start = np.arange(0, n - width + 1, width)
        low = classes[start]
        high = low + np.bincount(classes, minlength=n)[low]
        start, low, high = (v[high - low > 1] for v in (start, low, high))
        if not len(start):
            continue
        index = index or RangeSuccessor(suffixes)
        if width == SHORTEST:
            at = index.count_below(low, high, start + 1)
            near = at < high - low
            following = index.nth(low[near], high[near], at[near])
            add(start[near], np.where(following - start[near] <= width, following - start[near], 0))
        before = index.count_below(low, high, np.minimum(start + width, n))
        found = index.count_below(low, high, np.minimum(start + 2 * width, n)) - before
        start, low, high, before, found = (v[found > 0] for v in (start, low, high, before, found))
        if not len(start):
            continue
        first = index.nth(low, high, before)
        second = np.where(found > 1, index.nth(low, high, before + np.minimum(found - 1, 1)), first)
        few = found < 3
        add(start[few], (first - start)[few])
        add(start[few], (second - start)[few])
        start, first, step = start[~few], first[~few], (second - first)[~few]
        own_left, own_right = common_extensions(levels, start, start + step)
        other_left, other_right = common_extensions(levels, first, first + step)
        add(start, (first - other_left) - (start - own_left))
        add(start, (first + other_right) - (start + own_right))
    return levels, np.concatenate([*places, np.zeros(0, np.int64)]), np.concatenate([*distances, np.zeros(0, np.int64)])


def find_runs(symbols: np.ndarray) -> np.ndarray:
    """All runs as rows (start, length, period), by start, then period."""
    if len(symbols) < MIN_WORDS:
        return np.zeros((0, 3), dtype=np.int64)
    levels, place, period = candidate_periods(symbols)
    inside = place + period < len(symbols)
    place, period = place[inside], period[inside]
    left, right = common_extensions(levels, place, place + period)
    runs = np.stack([place - left, left + period + right, period], axis=1)
    runs = runs[runs[:, 1] >= np.maximum(MIN_WORDS, MIN_PERIODS * period)]
    # the same stretch also repeats with every multiple of its period
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.concatenate(([True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)))[:len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def runs_of_texts(texts: list[list[bytes]]) -> list[Runs]:
    """The runs of each text, given as its words."""
    numbers: dict[bytes, int] = {}
    words = np.fromiter((numbers.setdefault(w, len(numbers)) for text in texts for w in text), dtype=np.int64)
    lengths = np.array([len(text) for text in texts], dtype=np.int64)
    starts = np.cumsum(lengths) - lengths
    # words of different texts are different symbols, so no block or run crosses texts
    found = find_runs(words + np.repeat(np.arange(len(texts)), lengths) * (len(numbers) + 1))
    owner = np.searchsorted(starts, found[:, 0], side="right") - 1
    runs: list[Runs] = [[] for _ in texts]
    for text, (start, length, period) in zip(owner.tolist(), found.tolist()):
        runs[text].append((start - int(starts[text]), length, period))
    return runs


def strongest(runs: Runs) -> tuple[int, int, int] | None:
    """The run with the most periods; of equals the first, then that with the smallest period."""
    def compare(a: tuple[int, int, int], b: tuple[int, int, int]) -> int:
        return b[1] * a[2] - a[1] * b[2] or a[0] - b[0] or a[2] - b[2]

    return min(runs, key=cmp_to_key(compare), default=None)


def collapsed(words: list[bytes], runs: Runs) -> bytes:
    """The text with one period left of every run, its words joined by single spaces."""
    dropped = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        dropped[start + period] += 1
        dropped[start + length] -= 1
    covered = np.cumsum(dropped)
    return b" ".join(words if not runs else [w for w, c in zip(words, covered.tolist()) if not c])


RESULTS = "runs array<struct<start: long, length: long, period: long>>, strongest struct<start: long, length: long, period: long>, collapsed string"


def periodic_runs(docs: DataFrame, text_col: str = "text", *, keep_text: bool = True) -> DataFrame:
    """`docs`, with or without its text, and its `runs`, the `strongest` of them and the `collapsed` text.

    Words are stretches without ASCII white space. Null, empty and short texts
    have no runs; `strongest` is then null. Columns named like the results are replaced.
    """
    added = StructType.fromDDL(RESULTS)
    kept = [c for c in docs.columns if c not in added.names and (keep_text or c != text_col)]
    rows = docs.select(*[f"`{c}`" for c in kept], text_bytes(f"`{text_col}`").alias("searched text"))
    out = StructType(rows.schema.fields[:-1] + added.fields)
    types = [f.type for f in to_arrow_schema(added)]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, texts, held = 0, [], 0
            for at, value in enumerate(batch.columns[-1], 1):
                texts.append(value.as_buffer().to_pybytes().split())
                held += len(texts[-1])
                if held >= BATCH_WORDS or at == batch.num_rows:
                    runs = runs_of_texts(texts)
                    columns = [[[dict(zip(("start", "length", "period"), r)) for r in found] for found in runs],
                               [best and dict(zip(("start", "length", "period"), best)) for best in map(strongest, runs)],
                               [collapsed(*pair).decode("utf-8", "replace") for pair in zip(texts, runs)]]
                    yield pa.RecordBatch.from_arrays(
                        [c.slice(first, at - first) for c in batch.columns[:-1]]
                        + [pa.array(c, t) for c, t in zip(columns, types)], names=out.names)
                    first, texts, held = at, [], 0

    return rows.mapInArrow(search, out)
