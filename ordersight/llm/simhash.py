"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A fingerprint has 64 bits; two documents link when theirs differ in at most
two. The fingerprint is cut into three segments. With two errors at most, one
segment is free of errors, and the following one has no more errors than the
Golay code tolerates: its fuzzy hash gives one or six keys, one of which both
fingerprints share. Fingerprints that share a key are joined and verified.

Equal fingerprints are one node. A key shared by very many different
fingerprints is not joined: there, each fingerprint is listed under itself and
its 64 one-bit neighbours, where fingerprints at most two bits apart meet in
groups of at most 65.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from . import golay
from .common import documents, per_text, stored
from .components import components

SEED = 42
MAX_DISTANCE = 2
# fingerprints under one key up to which they are compared with each other
CROWD = 64
SEGMENTS = ((0, 23), (23, 23), (46, 18))  # first bit and width

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_PLACE = np.arange(8) * 256


def simhash(text: bytes, shingle_words: int) -> int:
    """The fingerprint as a signed 64-bit number; a text without words has 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    if len(words) <= shingle_words:
        hashes = [xxh64_intdigest(joined, SEED)]
    else:
        hashes = [xxh64_intdigest(joined[a:b - 1], SEED)
                  for a, b in zip([0, *ends], ends[shingle_words - 1:])]
    octets = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
    seen = np.bincount((octets + _PLACE).ravel(), minlength=2048).reshape(8, 256)
    ones = (seen @ _BITS).ravel()
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """(id, fp): the fingerprint of every document's whole text."""
    return per_text(docs.select(id_col, text_col), text_col, "fp long", lambda text: (simhash(text, shingle_words),))


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, fp): each fingerprint under every key of its three segments."""
    for batch in batches:
        fps = batch.column(0).to_numpy(zero_copy_only=False)
        parts = [(fps >> start) & ((1 << width) - 1) for start, width in SEGMENTS]
        for i, exact in enumerate(parts):
            at, codeword = golay.nearby(parts[(i + 1) % 3])
            keys = (exact[at] << golay.DATA_BITS | codeword) * 3 + i
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(fps[at])], names=["key", "fp"])


def links(unique: DataFrame) -> DataFrame:
    """(a, b): fingerprints at most two bits apart, so that every such pair is
    connected. `unique` has one column of different fingerprints."""
    keyed = stored(unique.mapInArrow(_keys, "key long, fp long"), "simhash-keys")
    crowded = stored(keyed.groupBy("key").count().where(F.col("count") > CROWD).select("key"), "simhash-crowds")
    sparse = keyed.join(crowded, "key", "left_anti")
    near = (sparse.withColumnRenamed("fp", "a").join(sparse.withColumnRenamed("fp", "b"), "key")
            .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_DISTANCE))
            .select("a", "b"))
    dense = keyed.join(crowded, "key", "left_semi").select("fp").distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << i if i < 63 else -1 << 63).cast("long") for i in range(64)])
    listed = dense.select("fp", F.explode(flips).alias("flip")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("near"))
    chain = listed.select(F.lag("fp").over(Window.partitionBy("near").orderBy("fp")).alias("a"),
                          F.col("fp").alias("b")).where("a is not null")
    return near.unionByName(chain).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3) -> DataFrame:
    """(id, fingerprint, component_id) for every row of `docs`.

    `fingerprint` has 16 lower-case hex digits; `component_id` is the smallest
    id reachable over links of at most two differing bits. Null, empty and
    blank texts have the fingerprint zero and link like any other. Repeated
    rows stay repeated. A row without an id takes part; its component is null
    if no member has an id. No rows: an empty table.
    """
    marked = stored(fingerprints(docs.select(id_col, text_col), id_col, text_col, shingle_words), "simhash")
    firsts = stored(marked.groupBy("fp").agg(F.min(id_col).alias("first")), "simhash-firsts")
    roots = components(links(firsts.select("fp"))).withColumnRenamed("node", "fp")
    linked = firsts.join(roots, "fp", "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    smallest = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = stored(linked.join(smallest, "root").select("fp", "component_id"), "simhash-classes")
    return marked.join(classes, "fp").select(
        id_col, F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def near_duplicates_job(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_duplicates(documents(spark, tables))
