"""Hard negatives for contrastive training, mined with a multiway hyperplane tree.

An anchor's positives are the rows of its own label with the highest inner
product. Its hard negatives are rows of other labels that score a little below a
positive: within a window given as shares of the positive's score.

The tree is a GNAT. Every node has up to `FAN` split points, and a row belongs to
the child of the nearest one. Split points come from a bounded sample; every row
is indexed. Each split point stores the smallest and largest distance to the rows
of every sibling, over all rows. A window of scores is an annulus around the
anchor, so by the triangle inequality a child is left out as soon as one of these
ranges misses the annulus. Leaves are compared exactly.

Leaves are dealt out as groups of about `GROUP_ROWS` rows, large ones in several
pieces, and anchors as blocks of about as many. Only summaries of the tree are
held in full: its split points, ranges and sizes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import stored

FAN = 16
SAMPLE_ROWS = 4096
GROUP_ROWS = 8192
# components are multiplied by this and rounded down, so that scores are exact whole numbers
SCALE = 256
SLACK = 1e-6


def vectors(column: pa.ChunkedArray | pa.Array, dim: int) -> np.ndarray:
    """Whole-number vectors of one length; shorter ones are filled up with zeros."""
    out = np.zeros((len(column), dim))
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat, ends = column.flatten().to_numpy(zero_copy_only=False), np.asarray(column.value_lengths(), dtype=np.int64)
    owner = np.repeat(np.arange(len(column)), ends)
    out[owner, np.arange(len(flat)) - np.repeat(np.cumsum(ends) - ends, ends)] = np.floor(flat.astype(np.float64) * SCALE)
    return out


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


@dataclass
class Node:
    """Split points and, per child, its node or the number of its leaf."""

    points: np.ndarray
    children: list[Node | int]
    # [point, child]: distances from the point to the child's rows; per child: lengths of its rows
    nearest: np.ndarray
    farthest: np.ndarray
    shortest: np.ndarray
    longest: np.ndarray

    @classmethod
    def grow(cls, sample: np.ndarray, leaves: Iterator[int], rnd: np.random.Generator) -> Node:
        """Far-apart split points out of the sample, and below each the same again for its part."""
        pool = sample[rnd.permutation(len(sample))[:4 * FAN]]
        chosen = [0]
        away = distances(pool, pool[:1])[:, 0]
        while len(chosen) < FAN and away.max(initial=0) > 0:
            chosen.append(int(away.argmax()))
            away = np.minimum(away, distances(pool, pool[chosen[-1:]])[:, 0])
        points = pool[chosen]
        near = distances(sample, points).argmin(axis=1)
        parts = [sample[near == i] for i in range(len(points))]
        children = [cls.grow(p, leaves, rnd) if 4 * FAN <= len(p) < len(sample) else next(leaves) for p in parts]
        n = len(points)
        return cls(points, children, np.full((n, n), np.inf), np.full((n, n), -np.inf), np.full(n, np.inf), np.full(n, -np.inf))

    def nodes(self) -> Iterator[Node]:
        yield self
        for child in self.children:
            if isinstance(child, Node):
                yield from child.nodes()

    def place(self, rows: np.ndarray, at: np.ndarray, leaf: np.ndarray) -> None:
        """Set the leaf of the rows `at`, and widen the ranges to take them in."""
        away = distances(rows[at], self.points)
        length = np.sqrt((rows[at] ** 2).sum(axis=1))
        near = away.argmin(axis=1)
        for i in np.unique(near).tolist():
            own = near == i
            self.nearest[:, i] = np.minimum(self.nearest[:, i], away[own].min(axis=0))
            self.farthest[:, i] = np.maximum(self.farthest[:, i], away[own].max(axis=0))
            self.shortest[i] = min(self.shortest[i], length[own].min())
            self.longest[i] = max(self.longest[i], length[own].max())
            child = self.children[i]
            if isinstance(child, Node):
                child.place(rows, at[own], leaf)
            else:
                leaf[at[own]] = child

    def search(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray, at: np.ndarray, found: list) -> None:
        """Append (anchors, leaf) for every leaf that may hold scores from `low` to `high` for the anchors `at`."""
        own = anchors[at]
        length = (own * own).sum(axis=1)[:, None]
        with np.errstate(invalid="ignore"):
            inner = np.sqrt(np.maximum(length + self.shortest ** 2 - 2 * high[at, None], 0))
            outer = np.sqrt(np.maximum(length + self.longest ** 2 - 2 * low[at, None], -1))  # nan: out of reach
        away = distances(own, self.points)[:, :, None]
        inner, outer = inner[:, None, :] * (1 - SLACK) - SLACK, outer[:, None, :] * (1 + SLACK) + SLACK
        open_ = ((self.farthest >= np.maximum(inner - away, away - outer) - SLACK) & (self.nearest <= outer + away + SLACK)).all(axis=1)
        for i, child in enumerate(self.children):
            passed = at[open_[:, i]]
            if len(passed) and isinstance(child, Node):
                child.search(anchors, low, high, passed, found)
            elif len(passed):
                found.append((passed, child))


def _best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the k highest allowed scores per row; of equal ones the first columns."""
    n = scores.shape[1]
    # one whole number for score and place keeps the order exact
    keys = np.where(allowed, scores.astype(np.int64) * n + np.arange(n - 1, -1, -1), np.iinfo(np.int64).min)
    top = np.argpartition(keys, n - k, axis=1)[:, n - k:] if n > k else np.broadcast_to(np.arange(n), keys.shape)
    row, rank = np.nonzero(np.take_along_axis(keys, top, axis=1) > np.iinfo(np.int64).min)
    return row, top[row, rank]


def _sample_bound(scores: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """The k-th highest allowed score in the sample: no lower one can be among the k best of all rows."""
    masked = np.where(allowed, scores, -np.inf)
    return np.partition(masked, masked.shape[1] - k, axis=1)[:, -k] if masked.shape[1] >= k else np.full(len(masked), -np.inf)


Allowed = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Index:
    """The rows dealt into leaves, and the tree that finds the leaves of a search."""

    def __init__(self, rows: DataFrame):
        self.spark = rows.sparkSession
        self.dim = rows.agg(F.max(F.size("vector"))).first()[0] or 0
        picked = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toArrow()
        dim, sample = self.dim, vectors(picked["vector"], self.dim)
        numbers = iter(range(SAMPLE_ROWS * FAN))
        tree = Node.grow(sample if len(sample) else np.zeros((1, dim)), numbers, np.random.default_rng(0))
        shared = self.spark.sparkContext.broadcast(tree)

        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaf = np.zeros(batch.num_rows, dtype=np.int32)
                shared.value.place(vectors(batch["vector"], dim), np.arange(batch.num_rows), leaf)
                yield batch.append_column("leaf", pa.array(leaf))

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = shared.value
            for batch in batches:
                own.place(vectors(batch["vector"], dim), np.arange(batch.num_rows), np.zeros(batch.num_rows, dtype=np.int32))
            found = [(number, name, place, float(v)) for number, node in enumerate(own.nodes())
                     for name in ("nearest", "farthest", "shortest", "longest")
                     for place, v in enumerate(getattr(node, name).ravel()) if np.isfinite(v)]
            yield pa.RecordBatch.from_pylist([dict(zip(("node", "name", "place", "value"), f)) for f in found],
                                             pa.schema([("node", "int32"), ("name", "string"), ("place", "int32"), ("value", "float64")]))

        self.rows = stored(rows.mapInArrow(assign, "id long, label int, vector array<float>, leaf int"), "hard-negatives/rows")
        # as many rows as the tree has ranges, whatever the size of the data
        ranges = (self.rows.select("vector").mapInArrow(measure, "node int, name string, place int, value double")
                  .groupBy("node", "name", "place").agg(F.min("value"), F.max("value")).collect())
        nodes = list(tree.nodes())
        for node, name, place, smallest, largest in ranges:
            getattr(nodes[node], name).ravel()[place] = smallest if name in ("nearest", "shortest") else largest
        self.model = self.spark.sparkContext.broadcast((tree, sample, picked["id"].to_numpy(), picked["label"].to_numpy()))
        sizes = self.rows.groupBy("leaf").count().orderBy("leaf").collect()
        self.groups, filled, group = {}, 0, 0  # per leaf: its first group and its number of pieces
        for leaf, size in sizes:
            if filled + size > GROUP_ROWS and filled:
                group, filled = group + 1, 0
            pieces = -(-size // GROUP_ROWS)
            self.groups[leaf] = (group, pieces)
            group, filled = (group + pieces, 0) if pieces > 1 else (group, filled + size)

    def search(self, anchors: DataFrame, bounds: Callable, compare: Callable, result: str) -> DataFrame:
        """What `compare` makes of every anchor and the rows of every leaf that it must look at.

        `anchors` has id, label, vector and more columns. `bounds(anchors, vectors, scores
        against the sample, labels and ids of the sample)` gives the lowest and highest score searched for.
        """
        model, dim, groups = self.model, self.dim, self.groups
        blocks = -(-anchors.count() // GROUP_ROWS) or 1
        dealt = self.spark.createDataFrame([(leaf, *g) for leaf, g in groups.items()], "leaf int, first int, pieces int")
        piece = (F.col("first") + F.pmod(F.xxhash64("id"), F.col("pieces"))).cast("int")
        rows = (self.rows.join(F.broadcast(dealt), "leaf").withColumn("group", piece).drop("first", "pieces")
                .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
        fields = anchors.schema.simpleString()[len("struct<"):-1]

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tree, sample, ids, labels = model.value
            for batch in batches:
                own, found = vectors(batch["vector"], dim), []
                low, high = bounds(batch, own @ sample.T, labels, ids)
                tree.search(own, low, high, np.nonzero(low <= high)[0], found)
                leaves: dict[tuple[int, int], list[int]] = {}
                for passed, leaf in found:
                    first, pieces = groups.get(leaf, (0, 0))
                    for group in range(first, first + pieces):
                        for anchor in passed.tolist():
                            leaves.setdefault((anchor, group), []).append(leaf)
                out = batch.take(pa.array([a for a, _ in leaves], "int64"))
                yield out.append_column("group", pa.array([g for _, g in leaves], "int32")).append_column(
                    "leaves", pa.array(list(leaves.values()), pa.list_(pa.int32())))

        routed = (anchors.mapInArrow(route, f"{fields}, group int, leaves array<int>")
                  .withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")))

        def meet(left: pa.Table, right: pa.Table) -> pa.Table:
            right = right.sort_by("id")
            wanted, leaf_of = left["leaves"].to_pylist(), right["leaf"].to_numpy()
            a, b, out = vectors(left["vector"], dim), vectors(right["vector"], dim), []
            for leaf in np.unique(leaf_of).tolist():
                at = np.array([i for i, w in enumerate(wanted) if leaf in w], dtype=np.int64)
                inside = np.nonzero(leaf_of == leaf)[0]
                for part in np.array_split(at, len(at) * len(inside) // 4_000_000 + 1):
                    if len(part):
                        out.append(compare(left.take(part), right.take(inside), a[part] @ b[inside].T))
            return pa.concat_tables(out) if out else empty

        empty = self.spark.createDataFrame([], result).toArrow()
        return (routed.groupBy("group", "block").cogroup(rows.groupBy("group", "block")).applyInArrow(meet, result))


def _positives(left: pa.Table, right: pa.Table, scores: np.ndarray, k: int) -> pa.Table:
    ids, others = left["id"].to_numpy(), right["id"].to_numpy()
    allowed = (left["label"].to_numpy()[:, None] == right["label"].to_numpy()) & (ids[:, None] != others)
    row, column = _best(scores, allowed, k)
    return pa.table({"anchor_id": ids[row], "positive_id": others[column], "positive_score": scores[row, column].astype(np.int64)})


def _negatives(left: pa.Table, right: pa.Table, scores: np.ndarray, k: int, window: tuple[int, int]) -> pa.Table:
    ids, others = left["id"].to_numpy(), right["id"].to_numpy()
    positive = left["positive_score"].to_numpy()[:, None]
    allowed = ((left["label"].to_numpy()[:, None] != right["label"].to_numpy())
               & (100 * scores >= window[0] * positive) & (100 * scores <= window[1] * positive))
    row, column = _best(scores, allowed, k)
    return pa.table({"anchor_id": ids[row], "positive_id": left["positive_id"].to_numpy()[row], "negative_id": others[column],
                     "positive_score": positive[row, 0], "negative_score": scores[row, column].astype(np.int64)})


def _ranked(rows: DataFrame, by: list[str], score: str, other: str, k: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc(score), other)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor: Column, *, id_col: str = "vec_id", label_col: str = "label",
                   vector_col: str = "embedding", positives: int = 5, negatives: int = 3,
                   window: tuple[int, int] = (50, 95)) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    `is_anchor` is a condition on `rows` that picks the anchors; `window` gives the
    lowest and highest share of the positive's score, in percent. Higher scores
    come first, ties by the smaller id. Rows with a null id, label or vector, or a
    component that is null or not finite, take no part. Of rows with the same id the
    one with the smallest label and vector counts.
    """
    row_id, label, vector = (F.col(f"`{c}`") for c in (id_col, label_col, vector_col))
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    clean = rows.where(row_id.isNotNull() & label.isNotNull() & finite).select(
        row_id.cast("long").alias("id"), label.cast("int").alias("label"), vector.cast("array<float>").alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    if clean.groupBy("id").count().where("count > 1").limit(1).count():
        clean = clean.groupBy("id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("r")).select("id", "r.*")
    index = Index(clean.drop("is_anchor"))
    anchors = clean.where("is_anchor").drop("is_anchor")

    def above_sample(batch: pa.RecordBatch, scores: np.ndarray, labels: np.ndarray, ids: np.ndarray) -> tuple:
        same = (batch["label"].to_numpy()[:, None] == labels) & (batch["id"].to_numpy()[:, None] != ids)
        return _sample_bound(scores, same, positives), np.full(len(scores), np.inf)

    def in_window(batch: pa.RecordBatch, scores: np.ndarray, labels: np.ndarray, ids: np.ndarray) -> tuple:
        positive = batch["positive_score"].to_numpy()[:, None]
        low, high = window[0] * positive / 100, window[1] * positive / 100
        allowed = (batch["label"].to_numpy()[:, None] != labels) & (100 * scores >= window[0] * positive) & (100 * scores <= window[1] * positive)
        return np.maximum(low[:, 0], _sample_bound(scores, allowed, negatives)), high[:, 0]

    near = index.search(anchors, above_sample, lambda *found: _positives(*found, positives),
                        "anchor_id long, positive_id long, positive_score long")
    near = stored(_ranked(near, ["anchor_id"], "positive_score", "positive_id", positives).drop("rank"), "hard-negatives/positives")
    pairs = anchors.join(near.withColumnRenamed("anchor_id", "id"), "id")
    found = index.search(pairs, in_window, lambda *found: _negatives(*found, negatives, window),
                         "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return _ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
