"""Toxicity scores from the nearest labelled examples.

Texts are TF-IDF vectors over all words of the examples, and over five-letter
pieces of words that are far more frequent in toxic examples. A piece weighs the
more the surer the examples are of it, and ordinary words weigh little: a cosine
over equal words would compare topics. The examples form an inverted index. Every
text is compared with all examples that share a word with it, so its nearest ones
are exact. The neighbours vote, the nearer the heavier.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .common import documents, per_text, text_bytes

# labelled rows that the model is fitted on, at most; the smallest hashes of their ids
MAX_EXAMPLES = 10_000
PIECE = 5
MIN_LIFT = 6.0
# toxic texts with a piece, times the logarithm of its lift, from which on it has its full weight
FULL_EVIDENCE = 18.0
# weight of any word, against a piece with full weight
WORD_WEIGHT = 0.1
NEIGHBOURS = 15
TEXT_WEIGHT = 12.0
# a piece that more than one in so many examples hold is stored as a full row, which is faster to add
COMMON = 16
# weight of the share of toxic examples among all, against the neighbours' votes
PRIOR_VOTES = 0.5
CACHED_WORDS = 200_000
TEXTS_AT_ONCE = 100

_WORD = re.compile(r"\w+")


def word_pieces(word: str) -> set[str]:
    """The five-letter pieces of a lower-case word with its two ends marked, and its start."""
    marked = f" {word} "
    return {marked[:PIECE - 1], *[marked[i:i + PIECE] for i in range(max(1, len(marked) - PIECE + 1))]}


@lru_cache(maxsize=CACHED_WORDS)
def features(word: str) -> set[str]:
    """The pieces of a word, and the word itself behind an equals sign."""
    return {f"={word}", *word_pieces(word)}


def _words(text: bytes) -> list[str]:
    return _WORD.findall(text.decode("utf-8", "replace").lower())


Counted = tuple[np.ndarray, np.ndarray]  # pieces in ascending order, and their counts


def piece_counter(vocabulary: dict[str, int]) -> Callable[[bytes], Counted]:
    """A function that counts the vocabulary's words and pieces in a text."""
    telling = {piece: i for piece, i in vocabulary.items() if piece[0] != "="}
    # per word: its number in the vocabulary, or -1 without one; below that, its place in `several`
    known: dict[str, int] = {}
    several: list[list[int]] = []

    def learn(word: str) -> int:
        own = vocabulary.get(f"={word}", -1)
        pieces = [telling[p] for p in word_pieces(word) if p in telling]
        if not pieces:
            return own
        several.append(pieces if own < 0 else [*pieces, own])
        return -1 - len(several)

    def count(text: bytes) -> Counted:
        words = Counter(_words(text))
        new = [word for word in words if word not in known]
        if len(known) + len(new) > CACHED_WORDS:
            known.clear()
            several.clear()
            new = list(words)
        for word in new:
            known[word] = learn(word)
        numbers = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        times = np.fromiter(words.values(), np.int64, len(words))
        found: Counter = Counter()
        for at in np.nonzero(numbers < -1)[0].tolist():
            for piece in several[-2 - int(numbers[at])]:
                found[piece] += int(times[at])
        single = numbers >= 0
        pieces = np.concatenate([numbers[single], np.fromiter(found, np.int64, len(found))])
        order = np.argsort(pieces)
        return pieces[order], np.concatenate([times[single], np.fromiter(found.values(), np.int64, len(found))])[order]

    return count


@dataclass
class Examples:
    """The inverted index over the examples that hold a piece of the vocabulary."""

    idf: np.ndarray
    ids: np.ndarray  # document id of each example
    toxic: np.ndarray
    texts: np.ndarray  # hash of each example's text
    starts: np.ndarray  # per piece: its first posting
    places: np.ndarray  # per posting: the example
    values: np.ndarray  # per posting: the weight
    row: np.ndarray  # per piece: its row in `common`, or -1
    common: np.ndarray  # pieces of many examples: the weight in every example
    prior: float  # share of toxic examples
    silent: float  # the same among examples without any piece

    @classmethod
    def build(cls, rows: list[tuple], n_pieces: int, scale: np.ndarray | None = None) -> Examples:
        """`rows`: (id, toxic, pieces, counts, hash of the text) of every example, the last
        one optional; `scale`: a factor for each piece's weight."""
        df = np.zeros(n_pieces, dtype=np.int64)
        for r in rows:
            df[r[2]] += 1
        idf = np.append((np.log((1 + len(rows)) / (1 + df)) + 1) * (1 if scale is None else scale), TEXT_WEIGHT)
        speaking = [r for r in rows if len(r[2])]
        vectors = [with_text_piece(r[2], r[3], n_pieces) for r in speaking]
        pieces = np.concatenate([np.empty(0, np.int32), *[v[0] for v in vectors]]).astype(np.int32)
        values = np.concatenate([np.empty(0), *[weights(*v, idf) for v in vectors]]).astype(np.float32)
        places = np.repeat(np.arange(len(vectors), dtype=np.int32), [len(v[0]) for v in vectors])
        order = np.argsort(pieces, kind="stable")
        pieces, places, values = pieces[order], places[order], values[order]
        starts = np.searchsorted(pieces, np.arange(n_pieces + 2))
        frequent = np.nonzero(np.diff(starts) * COMMON > len(speaking))[0]
        row = np.full(n_pieces + 1, -1)
        row[frequent] = np.arange(len(frequent))
        common = np.zeros((len(frequent), len(speaking)), dtype=np.float32)
        for at, piece in enumerate(frequent.tolist()):
            inside = slice(starts[piece], starts[piece + 1])
            common[at, places[inside]] = values[inside]
        prior = (sum(r[1] for r in rows) + 0.5) / (len(rows) + 10)
        silent = [r[1] for r in rows if not len(r[2])]
        return cls(idf, np.array([r[0] for r in speaking], dtype=np.int64), np.array([r[1] for r in speaking], dtype=np.int64),
                   np.array([r[4] if len(r) > 4 else 0 for r in speaking], dtype=np.int64),
                   starts, places, values, row, common, prior, (sum(silent) + 10 * prior) / (len(silent) + 10))

    def cosines(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """[text, example] for texts given as (pieces, counts).

        Frequent pieces go through one matrix product for all texts, rare ones
        through their postings.
        """
        queries = np.zeros((len(vectors), len(self.common)), dtype=np.float32)
        rare = []
        for text, (pieces, counts) in enumerate(vectors):
            query, row = weights(pieces, counts, self.idf), self.row[pieces]
            queries[text, row[row >= 0]] = query[row >= 0]
            rare.append((pieces[row < 0], query[row < 0]))
        scores = queries @ self.common
        for text, (pieces, query) in enumerate(rare):
            sizes = self.starts[pieces + 1] - self.starts[pieces]
            at = np.arange(sizes.sum()) + np.repeat(self.starts[pieces] - (np.cumsum(sizes) - sizes), sizes)
            scores[text] += np.bincount(self.places[at], self.values[at] * np.repeat(query, sizes), len(self.ids)).astype(np.float32)
        return scores

    @staticmethod
    def nearest(scores: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """(examples, cosines) of the k nearest examples that share a piece, nearest first."""
        least = np.partition(scores, -k)[-k] if len(scores) > k else 0.0
        best = np.nonzero((scores >= least) & (scores > 0))[0]
        best = best[np.lexsort((best, -scores[best]))[:k]]
        return best, scores[best]

    def score(self, found: list[Counted], texts: list[int]) -> list[tuple[float, list[int]]]:
        """For texts as counted pieces and text hashes: the calibrated score, and the ids of the five nearest examples.

        An example with the very text has no vote, so no score rests on a text's own label.
        """
        vectors = [with_text_piece(*f, len(self.idf) - 1) for f in found if len(f[0])]
        scores = iter(self.cosines(vectors) if vectors else [])
        out = []
        for (pieces, _), text in zip(found, texts):
            if not len(pieces):
                out.append((self.silent, []))
                continue
            own = next(scores)
            own[self.texts == text] = 0
            best, cosines = self.nearest(own)
            votes = cosines.astype(np.float64) ** 2
            score = (votes @ self.toxic[best] + PRIOR_VOTES * self.prior) / (votes.sum() + PRIOR_VOTES)
            out.append((float(score), self.ids[best[:5]].tolist()))
        return out


def weights(pieces: list[int], counts: list[int], idf: np.ndarray) -> np.ndarray:
    """TF-IDF weights with length one. The last piece stands for the text itself."""
    raw = (1 + np.log(np.asarray(counts, dtype=float))) * idf[pieces]
    return raw / np.linalg.norm(raw)


def with_text_piece(pieces: np.ndarray, counts: np.ndarray, n_pieces: int) -> tuple[np.ndarray, np.ndarray]:
    """Every text holds one piece in common, so that a text with one telling word
    is nearer to others with one than to those with many."""
    return np.append(pieces, n_pieces), np.append(counts, 1)


def _text_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(piece, toxic, texts): in how many texts of this task each piece occurs."""
    seen: tuple[Counter, Counter] = (Counter(), Counter())
    for batch in batches:
        for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            own: set[str] = set()
            for word in set(_words(text.as_buffer().to_pybytes())):
                own |= features(word)
            seen[toxic].update(own)
    # the worker goes on to other tasks, which need the memory
    features.cache_clear()
    for toxic, counts in enumerate(seen):
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts), "string"), pa.array([toxic] * len(counts), "int32"),
             pa.array(list(counts.values()), "int64")], names=["piece", "toxic", "texts"])


def fit(docs: DataFrame, labels: DataFrame) -> tuple[dict[str, int], Examples]:
    """The vocabulary and the index of at most MAX_EXAMPLES labelled documents.

    `labels` has doc_id and toxic (0 or 1; others are ignored); a document
    labelled twice is toxic if one label says so.
    """
    chosen = (labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id")
              .agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_EXAMPLES))
    examples = docs.select("doc_id", text_bytes("text").alias("text_")).join(F.broadcast(chosen), "doc_id")
    # exact copies count once, as toxic if one of them is
    varied = examples.groupBy("text_").agg(F.max("toxic").alias("toxic"))
    counts = (varied.select("toxic", "text_").mapInArrow(_text_frequencies, "piece string, toxic int, texts long")
              .groupBy("piece").agg(F.sum(F.when(F.col("toxic") == 1, F.col("texts")).otherwise(0)).alias("bad"),
                                    F.sum(F.when(F.col("toxic") == 0, F.col("texts")).otherwise(0)).alias("good")))
    totals = varied.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    n_bad, n_good = (totals[0] or 0), (totals[1] or 0)
    lift = ((F.col("bad") + 0.5) / (n_bad + 1)) / ((F.col("good") + 0.5) / (n_good + 1))
    evidence = F.col("bad") * F.log(lift)
    share = F.pow(F.least(evidence / FULL_EVIDENCE, F.lit(1.0)), 2)
    scale = F.when(F.startswith("piece", F.lit("=")), WORD_WEIGHT).when((lift >= MIN_LIFT) & (share > WORD_WEIGHT), share)
    top = counts.select("piece", scale.alias("scale")).where("scale is not null").orderBy("piece").toArrow()
    vocabulary = {piece: i for i, piece in enumerate(top["piece"].to_pylist())}
    model = docs.sparkSession.sparkContext.broadcast(vocabulary)
    counters: dict[int, Callable] = {}

    def vector(text: bytes) -> tuple:
        count = counters.get(0) or counters.setdefault(0, piece_counter(model.value))
        return count(text)

    table = (per_text(examples.withColumn("hash", F.xxhash64("text_")), "text_", "pieces array<int>, counts array<int>", vector)
             .distinct().orderBy("doc_id", "toxic", "hash").toArrow())
    columns = [table[c].combine_chunks() for c in ("pieces", "counts")]
    ends = np.cumsum(np.asarray(columns[0].value_lengths()))
    parts = [np.split(c.flatten().to_numpy(), ends[:-1]) if len(ends) else [] for c in columns]
    rows = list(zip(table["doc_id"].to_pylist(), table["toxic"].to_pylist(), *parts, table["hash"].to_pylist()))
    return vocabulary, Examples.build(rows, len(vocabulary), top["scale"].to_numpy())


def toxicity_scores(docs: DataFrame, labels: DataFrame, keep_text: bool = True) -> DataFrame:
    """`docs`, with or without its text, and `score` (0 to 1) and `nearest` (ids of up to five examples).

    Only texts enter a score. Texts that share no word with an example,
    empty and null ones included, get the share of toxic examples among such texts,
    or among all where such examples are few. Without
    labels every score is the same. Columns named like the results are replaced.
    """
    vocabulary, examples = fit(docs, labels)
    model = docs.sparkSession.sparkContext.broadcast((vocabulary, examples))
    dropped = {"score", "nearest"} | (set() if keep_text else {"text"})
    rows = docs.select(*[f"`{c}`" for c in docs.columns if c not in dropped],
                       text_bytes("text").alias("scored text"), F.xxhash64(text_bytes("text")).alias("hash of the text"))
    out = StructType(rows.schema.fields[:-2] + StructType.fromDDL("score double, nearest array<long>").fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, examples = model.value
        count = piece_counter(vocabulary)
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                found = [count(text.as_buffer().to_pybytes()) for text in batch.columns[-2]]
                scored = examples.score(found, batch.columns[-1].to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-2], pa.array([s for s, _ in scored], "float64"),
                     pa.array([n for _, n in scored], pa.list_(pa.int64()))], names=out.names)

    return rows.mapInArrow(run, out)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents, kept from training to measure the scores."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_job(spark: SparkSession, tables: str) -> DataFrame:
    """Scores of all documents, learnt from the labels that are not held out."""
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~is_held_out())
    scored = toxicity_scores(documents(spark, tables).select("doc_id", "text"), labels, keep_text=False)
    return scored.select("doc_id", is_held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"), "nearest")
