"""SentencePiece models on the Tokenizers library.

The model file is a protobuf message; the few fields that matter are read from
the wire format. From them come the normaliser, the metaspace marker, and the
unigram scores or, for BPE models, the merges that the scores imply, with bytes
as the fallback for unknown characters.

In most models no piece continues over a space. Texts are then cut before each run
of spaces and every different word of a batch is encoded once. Other models encode
whole texts. The original library encodes the same
words or texts, which verifies parity throughout.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from .common import documents, set_aside, text_bytes

MARK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
# what each of the two halves of an encoder's memory may hold, counted as text and ids
CACHED_BYTES = 8_000_000
NORMAL, UNKNOWN, BYTE = 1, 2, 6  # piece types
UNIGRAM, BPE = 1, 2  # model types
ENCODED = "ids array<int>, parity boolean, restored boolean"


def wire_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of each field of a protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        tag = varint()
        kind = tag & 7
        if kind == 0:
            yield tag >> 3, varint()
            continue
        size = {1: 8, 5: 4}.get(kind) or varint()
        yield tag >> 3, message[at:at + size]
        at += size


@dataclass
class Model:
    """What a SentencePiece model file says."""

    pieces: list[tuple[str, float, int]]  # text, score, type
    kind: int = UNIGRAM
    char_map: bytes = b""
    add_prefix: bool = True
    trim_spaces: bool = True

    @classmethod
    def parse(cls, data: bytes) -> Model:
        model = cls([])
        for number, value in wire_fields(data):
            if number == 1:
                piece = dict(wire_fields(value))
                model.pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0],
                                     piece.get(3, NORMAL)))
            elif number == 2:
                model.kind = dict(wire_fields(value)).get(3, UNIGRAM)
            elif number == 3:
                spec = dict(wire_fields(value))
                model.char_map = spec.get(2, b"")
                model.add_prefix, model.trim_spaces = bool(spec.get(3, 1)), bool(spec.get(4, 1))
        return model

    def crosses_spaces(self) -> bool:
        """Whether a piece goes on after a space, as in "of the"."""
        return any(kind == NORMAL and MARK in text.lstrip(MARK) for text, _, kind in self.pieces)

    def merges(self) -> list[tuple[str, str]]:
        """Pairs of pieces that make a piece, the best-scored result first."""
        ids = {text: i for i, (text, _, kind) in enumerate(self.pieces) if kind == NORMAL}
        found = []
        for text, i in ids.items():
            for cut in range(1, len(text)):
                left, right = text[:cut], text[cut:]
                if left in ids and right in ids:
                    found.append((-self.pieces[i][1], ids[left], ids[right], left, right))
        return [pair[3:] for pair in sorted(found)]

    def tokenizer(self) -> Tokenizer:
        unknown = next((i for i, p in enumerate(self.pieces) if p[2] == UNKNOWN), None)
        fallback = any(p[2] == BYTE for p in self.pieces)
        if self.kind == UNIGRAM:
            core = models.Unigram([p[:2] for p in self.pieces], unknown, fallback)
        elif self.kind == BPE:
            core = models.BPE({p[0]: i for i, p in enumerate(self.pieces)}, self.merges(), fuse_unk=True,
                              unk_token=None if unknown is None else self.pieces[unknown][0], byte_fallback=fallback)
        else:
            raise ValueError(f"model type {self.kind} is neither unigram nor BPE")
        steps = [normalizers.Precompiled(self.char_map)] if self.char_map else []
        if self.trim_spaces:
            steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
        if self.add_prefix:
            steps.append(normalizers.Prepend(MARK))
        out = Tokenizer(core)
        out.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
        out.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(),
                                         *([decoders.Strip(" ", 1, 0)] if self.add_prefix else [])])
        return out


_WORD = re.compile(r" *[^ ]+(?: +\Z)?| +")


def words(text: str) -> list[str]:
    """The text cut before each run of spaces but the last, each part without its
    first space, which the model adds again."""
    if "  " not in text and text[:1] != " " and text[-1:] != " ":
        return text.split(" ") if text else []
    return [w[1:] for w in _WORD.findall(f" {text}")]


SAME, RESTORED = 1, 2  # flags


class Encoder:
    """Encodes batches of texts word by word and remembers frequent words.

    Words live in two halves. When the newer one is full it becomes the older one,
    whose words are forgotten next unless they occur again before that.
    """

    def __init__(self, model: bytes) -> None:
        # a task has one core: more threads only cost it time, and memory that each of them keeps
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        parsed = Model.parse(model)
        self.fast = parsed.tokenizer()
        self.original = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.cut = (lambda text: [text] if text else []) if parsed.crosses_spaces() else words
        self.newer: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.held = 0

    def learn(self, new: list[str]) -> dict[str, bytes]:
        """For each word its ids; a word that fails a check has its flags behind them, in one more byte."""
        encoded = [e.ids for e in self.fast.encode_batch_fast(new, add_special_tokens=False)]
        restored = self.fast.decode_batch(encoded, skip_special_tokens=False)
        rows = zip(new, encoded, restored, self.original.encode(new, num_threads=1))
        return {word: np.array(ids, "<i4").tobytes()
                + (b"" if ids == other and back == word else bytes([SAME * (ids == other) + RESTORED * (back == word)]))
                for word, ids, back, other in rows}

    def look_up(self, wanted: set[str]) -> dict[str, bytes]:
        found = {w: self.newer[w] for w in wanted & self.newer.keys()}
        again = {w: self.older[w] for w in (wanted - found.keys()) & self.older.keys()}
        missing = wanted - found.keys() - again.keys()
        if missing:
            again |= self.learn(sorted(missing))
        self.newer |= again
        self.held += sum(map(len, again)) + sum(map(len, again.values()))
        if self.held > CACHED_BYTES:
            self.older, self.newer, self.held = self.newer, {}, 0
        return found | again

    def encode(self, texts: list[str]) -> list[tuple[bytes, bool, bool]]:
        """(ids as bytes, same as the original library, decodes to the text) of each text."""
        cut = [self.cut(t) for t in texts]
        known = self.look_up(set(chain.from_iterable(cut)))
        flawed = {w: ids[-1] for w, ids in known.items() if len(ids) % 4}
        known |= {w: known[w][:-1] for w in flawed}
        rows = []
        for parts in cut:
            flags = SAME | RESTORED
            if not flawed.keys().isdisjoint(parts):
                for word in flawed.keys() & set(parts):
                    flags &= flawed[word]
            rows.append((b"".join(map(known.__getitem__, parts)), bool(flags & SAME), bool(flags & RESTORED)))
        return rows


_encoders: dict[int, Encoder] = {}


def encoded(docs: DataFrame, model: bytes, text_col: str = "text", texts_at_once: int = 100) -> DataFrame:
    """`docs` with the columns of ENCODED in place of the text.

    `ids` are the piece ids of the whole text, `parity` tells that the original
    library gives the same, `restored` that decoding returns the text. Null
    and empty texts have no ids. Columns named like the results are replaced.
    """
    new = StructType.fromDDL(ENCODED)
    kept, fields = set_aside(docs, text_col, *new.names)
    out = StructType(fields + new.fields)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(shared.value)
        encoder = _encoders.get(key) or _encoders.setdefault(key, Encoder(shared.value))
        for whole in batches:
            for at in range(0, whole.num_rows, texts_at_once):
                batch = whole.slice(at, texts_at_once)
                rows = encoder.encode([t.as_buffer().to_pybytes().decode("utf-8", "replace")
                                       for t in batch.columns[-1]])
                ends = np.cumsum([0, *[len(r[0]) // 4 for r in rows]])
                ids = pa.ListArray.from_arrays(pa.array(ends, "int32"),
                                               pa.array(np.frombuffer(b"".join([r[0] for r in rows]), "<i4")))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], ids, pa.array([r[1] for r in rows]), pa.array([r[2] for r in rows])],
                    names=out.names)

    return docs.select(*kept, text_bytes(text_col).alias("text")).mapInArrow(run, out)


def model_file(path: str | None = None) -> bytes:
    """The model file; by default the one in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def pieces_job(spark: SparkSession, tables: str) -> DataFrame:
    """All documents encoded and decoded: token counts, a hash of the ids, and both checks."""
    rows = encoded(documents(spark, tables).select("doc_id", "text"), model_file())
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.xxhash64("ids").alias("ids_hash"), "parity", "restored")
