"""Small hand-written SentencePiece models, with and without pieces that cross spaces."""

from __future__ import annotations

import os
import random
import struct
import subprocess
import sys

import pytest
from sentencepiece import SentencePieceProcessor

from ordersight.llm import pieces


def field(number: int, value: int | float | bytes) -> bytes:
    """One field of a protobuf message."""
    if isinstance(value, float):
        return bytes([number << 3 | 5]) + struct.pack("<f", value)
    size = value if isinstance(value, int) else len(value)
    tail = b"" if isinstance(value, int) else value
    assert size < 128 * 128
    length = bytes([size]) if size < 128 else bytes([size & 127 | 128, size >> 7])
    return bytes([number << 3 | (0 if isinstance(value, int) else 2)]) + length + tail


def unigram_model(extra: dict[str, float]) -> bytes:
    scores = {"▁": -3.0, **{c: -6.0 - i / 10 for i, c in enumerate("abcdefgh")}} | extra
    rows = [field(1, b"<unk>") + field(2, 0.0) + field(3, pieces.UNKNOWN)]
    rows += [field(1, text.encode()) + field(2, score) + field(3, pieces.NORMAL) for text, score in scores.items()]
    trainer = field(3, pieces.UNIGRAM)
    spec = field(1, b"identity") + field(3, 1) + field(4, 0)
    return b"".join(field(1, r) for r in rows) + field(2, trainer) + field(3, spec)


@pytest.mark.parametrize("extra, crossing", [
    ({"▁ab": -4.0, "abc": -5.5, "▁a": -4.1, "de": -5.0, "bcd": -5.7}, False),
    ({"▁ab": -4.0, "▁ab▁c": -4.5, "d▁e": -4.2, "de": -5.0}, True)])
def test_unigram_ids_equal_the_original_library(spark, extra, crossing):
    rnd = random.Random(3)
    texts = ["".join(rnd.choice("abcde  ") for _ in range(rnd.randrange(60))) for _ in range(300)]
    model = unigram_model(extra)
    assert pieces.Model.parse(model).crosses_spaces() == crossing
    original = SentencePieceProcessor(model_proto=model)
    rows = pieces.encoded(spark.createDataFrame([(t,) for t in texts], "text string"), model).collect()
    assert [r.ids for r in rows] == original.encode(texts)
    assert all(r.parity for r in rows)


def test_frequent_words_survive_a_full_memory(monkeypatch):
    monkeypatch.setattr(pieces, "CACHED_BYTES", 200)
    encoder = pieces.Encoder(unigram_model({"▁ab": -4.0}))
    for i in range(50):
        word = "abcdefgh"[i % 8] * (i % 9 + 1)
        (ids, same, _), = encoder.encode([f"ab {word}"])
        assert same and len(ids) == 4 * len(encoder.original.encode(f"ab {word}"))
        assert "ab" in encoder.newer or "ab" in encoder.older


def test_an_encoder_starts_no_threads(tmp_path):
    (tmp_path / "model").write_bytes(unigram_model({"▁ab": -4.0}))
    code = """if True:
        import os, sys
        from ordersight.llm import pieces
        before = len(os.listdir("/proc/self/task"))
        pieces.Encoder(pieces.model_file(sys.argv[1])).encode([" ".join("abcdefgh"[i % 8] * (i // 8 + 1) for i in range(800))])
        print(len(os.listdir("/proc/self/task")) - before)
    """
    env = {k: v for k, v in os.environ.items() if k != "TOKENIZERS_PARALLELISM"} | {"PYTHONPATH": os.pathsep.join(sys.path)}
    done = subprocess.run([sys.executable, "-c", code, str(tmp_path / "model")], env=env, capture_output=True, text=True, check=True)
    assert done.stdout.strip() == "0"
