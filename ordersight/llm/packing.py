"""Packing tokenised documents into fixed-length training sequences.

Sum-of-squares packing: open sequences are counted by how much room they have
left, and each piece goes where the sum of the squared counts becomes smallest.
That keeps the gaps varied, so later pieces find one that fits exactly. Pieces
come longest first, and a new sequence opens only when no open one has room.
"""

from __future__ import annotations

import json
import math
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from .common import documents, stored, text_bytes

CAPACITY = 2048
SEPARATOR_ID = 0
# pieces packed together; a group wastes less than one sequence
GROUP_PIECES = 25_000
TOKENIZER_FILE = "byte_bpe_50k.json"
# How the tokenizer cuts a text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@lru_cache(maxsize=2)
def byte_bpe(definition: bytes) -> tiktoken.Encoding:
    """A byte-level BPE encoder from the JSON definition of its tokenizer.

    The vocabulary spells bytes as printable characters: printable Latin-1
    bytes as themselves, the others as the characters from U+0100 on. The added
    tokens, such as an end-of-text mark, are the encoding's special tokens.
    """
    tokenizer = json.loads(definition)
    vocab = tokenizer["model"]["vocab"]
    added = {token["content"]: token["id"] for token in tokenizer.get("added_tokens") or []}
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    spelled = {chr(b): b for b in plain}
    spelled |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    ranks = {bytes(spelled[c] for c in token): i for token, i in vocab.items() if all(c in spelled for c in token)
             and token not in added}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


def tokenizer_definition(path: str | None = None) -> bytes:
    """The tokenizer's JSON file; by default the one in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), "rb") as file:
        return file.read()


def pieces(docs: DataFrame, tokenizer: bytes, id_col: str = "doc_id", text_col: str = "text",
           capacity: int = CAPACITY) -> DataFrame:
    """(id, piece, start, length, ids_crc32): each document's token ids and a
    closing separator, in one piece, or in several if longer than `capacity`.
    An added token that a text spells out is that one token.

    All pieces of a long document but the first are full. Null and empty texts
    are one piece holding the separator.
    """
    out = StructType([docs.schema[id_col], *StructType.fromDDL(
        "piece int, start long, length long, ids_crc32 long").fields])
    arrow = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = partial(byte_bpe(tokenizer).encode, allowed_special="all")
        for batch in batches:
            rows = []
            for at, text in enumerate(batch.column(1)):
                ids = np.array([*encode(text.as_buffer().to_pybytes().decode("utf-8", "replace")), SEPARATOR_ID], "<u4")
                first = len(ids) % capacity or capacity
                bounds = [0, *range(first, len(ids) + 1, capacity)]
                rows += [(at, i, a, b - a, zlib.crc32(ids[a:b])) for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]
            columns = list(zip(*rows)) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(columns[0], "int64"))]
                + [pa.array(c, f.type) for c, f in zip(columns[1:], list(arrow)[1:])], names=out.names)

    return docs.select(F.col(id_col), text_bytes(text_col)).mapInArrow(run, out)


def place(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """(bin, offset) of each length; the lengths come in descending order."""
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # by room left
    counts = np.zeros(capacity + 1, dtype=np.int64)
    n_bins, where, offsets = 0, [], []
    for length in lengths:
        room = counts[length:]
        # taking a bin from gap g to gap g - length changes the sum of squares by this
        change = 2 * (counts[:len(room)] - room) + 2
        change[0] = 1 - 2 * room[0]  # full bins are not counted
        gap = int(np.where(room > 0, change, np.iinfo(np.int64).max).argmin())
        if room[gap]:
            chosen = open_bins[gap + length].pop()
            counts[gap + length] -= 1
        else:
            chosen, gap, n_bins = n_bins, capacity - length, n_bins + 1
        if gap:
            open_bins[gap].append(chosen)
            counts[gap] += 1
        where.append(chosen)
        offsets.append(capacity - length - gap)
    return where, offsets


def pack(items: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """`items` with sequence_id and offset: the sequence that each piece (column
    `length`, from 1 to `capacity`) goes to and its place there, without gaps.

    Pieces are dealt into groups by a hash of the row, each packed on its own.
    No rows: an empty table.
    """
    items = stored(items.drop("sequence_id", "offset"), "pieces")
    groups = max(1, math.ceil(items.count() / GROUP_PIECES))
    out = StructType([*items.schema.fields, *StructType.fromDDL("sequence_id long, offset long").fields])
    names = items.columns

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("shuffle_", "ascending")])
        where, offsets = place(table["length"].to_pylist(), capacity)
        first = table["group_"][0].as_py() << 32
        return table.select(names).append_column("sequence_id", pa.array([first + w for w in where], "int64")) \
            .append_column("offset", pa.array(offsets, "int64"))

    mixed = items.withColumn("shuffle_", F.xxhash64(*items.columns))
    return mixed.withColumn("group_", F.pmod("shuffle_", F.lit(groups))).groupBy("group_").applyInArrow(run, out)


def packed_documents(docs: DataFrame, tokenizer: bytes | None = None) -> DataFrame:
    """Where every token of `docs` goes: one row per piece, with its sequence and offset."""
    return pack(pieces(docs, tokenizer or tokenizer_definition()))


def packing_job(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packed_documents(documents(spark, tables))
