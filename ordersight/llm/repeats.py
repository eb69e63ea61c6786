"""Exact repeated passages across documents, by suffix order.

A byte goes if a passage of `LENGTH` bytes around it also starts in a document
with a smaller id, so the first copy of every passage stays.

Whole copies fall together first. For the rest, each window of `LENGTH` bytes
has an anchor, the smallest hash of the short grams inside it: equal windows
have equal anchors wherever they stand. Only windows whose anchor occurs in two
texts can repeat. Those with one anchor meet in one place, where their suffix
order is built; in it the previous and next suffixes of smaller documents give
each window's longest previous factor, and a factor of full length is a copy.

Hot passages stay small: within a batch of texts, an anchor or a stretch of
windows that many of them share travels once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .common import buckets, documents, set_aside, text_bytes

LENGTH = 50
GRAM = 20
# texts whose anchors travel together; their numbers take sixteen bits
BATCH = 10_000
EVERYWHERE = 0xFFFF  # stands for a text number where no answer is needed
NO_ID = (1 << 63) - 1  # rows without an id come last

_MIX, _MIX2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
_IDENTITY = np.uint64((1 << 48) - 1)


def _scramble(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * _MIX2
    return h ^ (h >> np.uint64(29))


def anchored(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(anchors, starts) of the stretches of windows with one anchor; `starts`
    has one more number, the count of windows. The text has LENGTH bytes or more."""
    h, width = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1), 1
    while width < GRAM:  # hashes of longer grams from two shorter ones
        step = min(width, GRAM - width)
        h = _scramble(h[:-step] * _MIX + h[step:])
        width += step
    width, span = 1, LENGTH - GRAM + 1
    while width < span:  # minima of longer windows from two shorter ones
        step = min(width, span - width)
        h = np.minimum(h[:-step], h[step:])
        width += step
    starts = np.concatenate([[0], np.nonzero(h[1:] != h[:-1])[0] + 1, [len(h)]])
    return _scramble(h[starts[:-1]]), starts


def _bodies(batch: pa.RecordBatch, name: str = "body") -> Iterator[bytes]:
    for value in batch.column(batch.schema.get_field_index(name)):
        yield value.as_buffer().to_pybytes()


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH):
            yield batch.slice(at, BATCH)


def _dealt(place: np.ndarray, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """(bucket, positions of its items)."""
    order = np.argsort(place, kind="stable")
    ends = np.searchsorted(place[order], np.arange(n + 1))
    for bucket in np.nonzero(np.diff(ends))[0]:
        yield int(bucket), order[ends[bucket]:ends[bucket + 1]]


# One table carries three kinds of rows: anchors to compare, the keys of a
# batch's texts, and answers: anchors known to occur in two texts.
ANCHORS, KEYS, ANSWERS = 0, 1, 2
_LISTED = "bucket int, batch binary, kind int, data binary"


def _list_anchors(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            keys = batch.column(0).to_pylist()
            found, owner = [], []
            for i, text in enumerate(_bodies(batch)):
                if len(text) >= LENGTH:
                    found.append(np.unique(anchored(text)[0]))
                    owner.append(np.full(len(found[-1]), i, np.uint64))
            if not found:
                continue
            anchors, owner = np.concatenate(found), np.concatenate(owner)
            order = np.argsort(anchors, kind="stable")
            anchors, owner = anchors[order], owner[order]
            fresh = np.concatenate([[True], anchors[1:] != anchors[:-1]])
            shared = np.zeros(len(anchors), dtype=bool)
            shared[1:] |= ~fresh[1:]
            shared[:-1] |= ~fresh[1:]
            packed = (anchors & _IDENTITY) << np.uint64(16)
            rows = [(0, KEYS, b"".join(keys)), (0, ANSWERS, (packed | owner)[shared].tobytes())]
            sent = (packed | np.where(shared, np.uint64(EVERYWHERE), owner))[fresh]
            place = (anchors[fresh] >> np.uint64(48)) % np.uint64(n)
            rows += [(b, ANCHORS, sent[at].tobytes()) for b, at in _dealt(place, n)]
            home = keys[0][0] % n
            yield pa.RecordBatch.from_arrays(
                [pa.array([home if kind else b for b, kind, _ in rows], "int32"), pa.array([keys[0]] * len(rows), "binary"),
                 pa.array([r[1] for r in rows], "int32"), pa.array([r[2] for r in rows], "binary")],
                names=["bucket", "batch", "kind", "data"])
    return run


def _answer(table: pa.Table) -> pa.Table:
    """Of the anchors of one bucket, those that occur in two texts; other rows pass."""
    kinds = np.array(table["kind"].to_pylist())
    batch, data = table["batch"].to_pylist(), table["data"].to_pylist()
    asked = np.nonzero(kinds == ANCHORS)[0]
    rows = [(batch[i], int(kinds[i]), data[i]) for i in np.nonzero(kinds != ANCHORS)[0]]
    if len(asked):
        lists = [np.frombuffer(data[i], np.uint64) for i in asked]
        packed, source = np.concatenate(lists), np.repeat(asked, [len(x) for x in lists])
        order = np.argsort(packed, kind="stable")
        packed, source = packed[order], source[order]
        anchor = packed >> np.uint64(16)
        same = anchor[1:] == anchor[:-1]
        wanted = np.zeros(len(packed), dtype=bool)
        wanted[1:] |= same
        wanted[:-1] |= same
        wanted &= (packed & np.uint64(EVERYWHERE)) != EVERYWHERE
        packed, source = packed[wanted], source[wanted]
        rows += [(batch[i], ANSWERS, packed[at].tobytes()) for i, at in _dealt(source, table.num_rows)]
    return pa.table({"batch": pa.array([r[0] for r in rows], "binary"), "kind": pa.array([r[1] for r in rows], "int32"),
                     "data": pa.array([r[2] for r in rows], "binary")})


def _by_text(table: pa.Table) -> pa.Table:
    """The answers of one batch as (key, anchors) of its texts."""
    rows = list(zip(table["kind"].to_pylist(), table["data"].to_pylist()))
    keys = next(d for k, d in rows if k == KEYS)
    packed = np.concatenate([np.frombuffer(d, np.uint64) for k, d in rows if k == ANSWERS])
    found = [(keys[16 * i:16 * i + 16], np.sort(packed[at] >> np.uint64(16)).tobytes())
             for i, at in _dealt(packed & np.uint64(EVERYWHERE), len(keys) // 16)]
    return pa.table({"key": pa.array([f[0] for f in found], "binary"), "anchors": pa.array([f[1] for f in found], "binary")})


# Stretches of windows on their way to be compared, many in a row; or, with
# `key`, byte ranges of a text that are known copies.
_STRETCHES = ("bucket int, keys binary, ids binary, owner binary, starts binary, sizes binary, "
              "data binary, key binary, spans binary")
_STRETCH_NAMES = [c.split()[0] for c in _STRETCHES.split(", ")]


class _Holders:
    """Equal stretches and the texts with the smallest id that hold them."""

    def __init__(self) -> None:
        self.first: dict[bytes, list[tuple[int, int, int]]] = {}  # stretch: (id, text, start)
        self.copies: dict[int, list[int]] = {}  # text: starts and ends of later copies

    def add(self, stretch: bytes, size: int, id_: int, text: int, start: int) -> None:
        holders = self.first.get(stretch)
        if holders is None or id_ < holders[0][0]:
            for _, other, at in holders or ():
                self.drop(other, at, at + size)
            self.first[stretch] = [(id_, text, start)]
        elif id_ == holders[0][0]:
            holders.append((id_, text, start))
        else:
            self.drop(text, start, start + size)

    def drop(self, text: int, start: int, end: int) -> None:
        self.copies.setdefault(text, []).extend((start, end))

    def spans(self, keys: list[bytes]) -> list[tuple[bytes, bytes]]:
        return [(keys[t], np.array(c, "<i8").tobytes()) for t, c in self.copies.items()]


def _stretches(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            keys, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            seen = _Holders()
            for i, (text, known) in enumerate(zip(_bodies(batch), _bodies(batch, "anchors"))):
                if len(text) < LENGTH:
                    continue
                anchors, starts = anchored(text)
                known, own = np.frombuffer(known, np.uint64), anchors & _IDENTITY
                place = np.minimum(np.searchsorted(known, own), len(known) - 1)
                for j in np.nonzero(known[place] == own)[0].tolist():
                    a, b = int(starts[j]), int(starts[j + 1]) + LENGTH - 1
                    seen.add(anchors[j].tobytes() + text[a:b], b - a, ids[i], i, a)
            items = [(s, h) for s, holders in seen.first.items() for h in holders]
            rows = [(k[0] % n, *[None] * 6, k, spans) for k, spans in seen.spans(keys)]
            anchors = np.frombuffer(b"".join([s[:8] for s, _ in items]), np.uint64)
            for bucket, at in _dealt((anchors >> np.uint64(20)) % np.uint64(n), n):
                part = [items[j] for j in at.tolist()]
                texts = sorted({h[1] for _, h in part})
                number = {t: k for k, t in enumerate(texts)}
                rows.append((bucket, b"".join([keys[t] for t in texts]), np.array([ids[t] for t in texts], "<i8").tobytes(),
                             np.array([number[h[1]] for _, h in part], "<u2").tobytes(),
                             np.array([h[2] for _, h in part], "<i8").tobytes(),
                             np.array([len(s) for s, _ in part], "<i8").tobytes(),
                             b"".join([s for s, _ in part]), None, None))
            if rows:
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], "int32"), *[pa.array(c, "binary") for c in columns[1:]]], names=_STRETCH_NAMES)
    return run


def previous_factors(documents_: list[int], common: list[int]) -> list[int]:
    """For suffixes in order, the longest prefix each shares with a suffix of a
    smaller document. `common[i]` is what suffixes i - 1 and i share.

    The nearest smaller document before and the nearest after share the most,
    so one pass in each direction with a stack finds the longest.
    """
    n = len(documents_)
    best = [0] * n
    for order, shift in ((range(n), 0), (range(n - 1, -1, -1), 1)):
        stack: list[tuple[int, int]] = []  # document, what it shares with the entry below
        for i in order:
            document = documents_[i]
            shared = common[i + shift] if i + shift < n else 0
            while stack and stack[-1][0] >= document:
                shared = min(shared, stack.pop()[1])
            if stack and shared > best[i]:
                best[i] = shared
            stack.append((document, shared))
    return best


def repeated_windows(stretches: list[bytes], owners: list[int]) -> list[np.ndarray]:
    """Per stretch, the starts of windows that a stretch of a smaller owner also holds."""
    text = np.frombuffer(b"".join(stretches), np.uint8)
    sizes = np.array([len(s) - LENGTH + 1 for s in stretches])
    begins = np.cumsum([0, *[len(s) for s in stretches[:-1]]])
    which = np.repeat(np.arange(len(stretches)), sizes)
    inside = np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    suffixes = np.ascontiguousarray(sliding_window_view(text, LENGTH)[begins[which] + inside])
    order = np.argsort(suffixes.view(f"S{LENGTH}").ravel(), kind="stable")
    ranked = suffixes[order]
    differ = ranked[1:] != ranked[:-1]
    common = np.concatenate([[0], np.where(differ.any(axis=1), differ.argmax(axis=1), LENGTH)])
    # only neighbours that share a whole window can be copies
    near = common == LENGTH
    near[:-1] |= near[1:]
    order, common = order[near], common[near]
    factors = np.array(previous_factors(np.array(owners, dtype=object)[which[order]].tolist(), common.tolist()), dtype=np.int64)
    hits = np.sort(order[factors >= LENGTH])
    bounds = np.searchsorted(which[hits], np.arange(len(stretches) + 1))
    return [inside[hits[a:b]] for a, b in zip(bounds, bounds[1:])]


SUFFIXES_AT_ONCE = 200_000


def _compare(table: pa.Table) -> pa.Table:
    """(key, spans): the copied byte ranges that the stretches of one bucket show."""
    out = [(r["key"], r["spans"]) for r in table.select(["key", "spans"]).to_pylist() if r["key"] is not None]
    keys: list[bytes] = []
    seen = _Holders()
    for row in table.filter(pa.compute.is_null(table["key"])).to_pylist():
        ids = np.frombuffer(row["ids"], "<i8").tolist()
        ends = np.cumsum(np.frombuffer(row["sizes"], "<i8")).tolist()
        for owner, start, a, b in zip(np.frombuffer(row["owner"], "<u2").tolist(),
                                      np.frombuffer(row["starts"], "<i8").tolist(), [0, *ends], ends):
            seen.add(row["data"][a:b], b - a - 8, ids[owner], len(keys) + owner, start)
        keys += [row["keys"][i:i + 16] for i in range(0, len(row["keys"]), 16)]
    # what is left of an anchor: one stretch is all first copies, several may overlap
    by_anchor: dict[bytes, list[bytes]] = {}
    for stretch in seen.first:
        by_anchor.setdefault(stretch[:8], []).append(stretch)
    group: list[bytes] = []
    size = 0

    def settle() -> None:
        owners = [seen.first[s][0][0] for s in group]
        for stretch, hits in zip(group, repeated_windows([s[8:] for s in group], owners)):
            if len(hits):
                cuts = np.nonzero(np.diff(hits) > 1)[0] + 1
                for run in np.split(hits, cuts):
                    for _, text, start in seen.first[stretch]:
                        seen.drop(text, start + int(run[0]), start + int(run[-1]) + LENGTH)

    for several in by_anchor.values():
        if len(several) > 1:
            group += several
            size += sum(len(s) - LENGTH for s in several)
            if size > SUFFIXES_AT_ONCE:
                settle()
                group, size = [], 0
    if group:
        settle()
    out += seen.spans(keys)
    return pa.table({"key": pa.array([o[0] for o in out], "binary"), "spans": pa.array([o[1] for o in out], "binary")})


_KEPT = "kept binary, n_bytes long, n_removed long, n_spans long"


def _on_characters(text: bytes, spans: np.ndarray) -> np.ndarray:
    """The spans without characters that they cover in part."""
    inner = np.append((np.frombuffer(text, np.uint8) & 0xC0) == 0x80, False)
    ahead = np.where(inner, len(text), np.arange(len(inner)))
    following = np.minimum.accumulate(ahead[::-1])[::-1]
    before = np.maximum.accumulate(np.where(inner, 0, np.arange(len(inner))))
    starts, ends = following[spans[:, 0]], before[spans[:, 1]]
    return np.stack([starts, ends], axis=1)[starts < ends]


def _union(spans: np.ndarray) -> np.ndarray:
    """Ranges in order, with those that touch or overlap as one."""
    if not len(spans):
        return spans
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    fresh = np.concatenate([[True], spans[1:, 0] > reach[:-1]])
    return np.stack([spans[fresh, 0], reach[np.append(np.nonzero(fresh)[0][1:], len(spans)) - 1]], axis=1)


def _cut(whole_characters: bool, out: StructType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            others = batch.columns[:-3]
            sizes, lists = batch.column(len(others)).to_pylist(), batch.column(len(others) + 1).to_pylist()
            for size, found, text in zip(sizes, lists, batch.column(len(others) + 2)):
                if not text.is_valid:
                    rows.append((b"", size, size, 1))
                    continue
                text = text.as_buffer().to_pybytes()
                spans = _union(np.frombuffer(b"".join(found or []), "<i8").reshape(-1, 2))
                if whole_characters:
                    spans = _on_characters(text, spans)
                edges = [0, *spans.ravel().tolist(), len(text)]
                kept = b"".join([text[a:b] for a, b in zip(edges[::2], edges[1::2])])
                rows.append((kept, size, size - len(kept), len(spans)))
            columns = list(zip(*rows)) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [*others, pa.array(columns[0], "binary"), *[pa.array(c, "int64") for c in columns[1:]]], names=out.names)
    return run


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    whole_characters: bool = False) -> DataFrame:
    """`docs` with `kept` (the remaining bytes), `n_bytes`, `n_removed` and
    `n_spans` (runs of removed bytes) in place of the text.

    Null texts are empty. Texts under LENGTH bytes keep everything. Rows with
    the same id do not count as earlier copies of each other; rows without an
    id come after all others. With `whole_characters`, characters that a
    repeated passage covers in part stay, so that `kept` is valid text.
    Columns named like the results are replaced.
    """
    n = 4 * buckets(docs.sparkSession)
    id_ = F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID))
    body = text_bytes(text_col)
    key = F.unhex(F.md5(body))
    # The same shuffled texts serve all three passes. Joins ask for keys that are
    # not null; asking here too keeps the three plans alike, so Spark sees it.
    texts = (docs.select(key.alias("key"), id_.alias("first"), body.alias("body")).where("key is not null").groupBy("key")
             .agg(F.min("first").alias("first"), F.min("body").alias("body")))
    listed = texts.mapInArrow(_list_anchors(n), _LISTED)
    answers = listed.groupBy("bucket").applyInArrow(_answer, "batch binary, kind int, data binary")
    known = answers.groupBy("batch").applyInArrow(_by_text, "key binary, anchors binary")
    stretches = texts.join(known, "key").mapInArrow(_stretches(n), _STRETCHES)
    spans = (stretches.groupBy("bucket").applyInArrow(_compare, "key binary, spans binary")
             .groupBy("key").agg(F.collect_list("spans").alias("spans")))
    results = StructType.fromDDL(_KEPT)
    others, fields = set_aside(docs, text_col, *results.names)
    names = [f"c{i}" for i in range(len(others))]
    size = F.octet_length("body").cast("long")
    # a later whole copy goes entirely: its text need not be looked at
    later = (F.col("id_") > F.col("first")) & (size >= LENGTH)
    rows = (texts.join(spans, "key", "left").join(docs.select(*others, key.alias("key"), id_.alias("id_")), "key")
            .select(*names, size.alias("size_"), F.when(~later, F.col("spans")).alias("spans_"),
                    F.when(~later, F.col("body")).alias("body_")))
    out = StructType(fields + results.fields)
    return rows.mapInArrow(_cut(whole_characters, out), out)


def repeats_job(spark: SparkSession, tables: str) -> DataFrame:
    """What stays of each document once repeated passages are gone."""
    rows = without_repeats(documents(spark, tables).select("doc_id", "text"))
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
