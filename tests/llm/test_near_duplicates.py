"""SimHash fingerprints, Golay keys and near-duplicate classes against brute force."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from ordersight.llm import golay
from ordersight.llm.simhash import links, near_duplicates, simhash


def test_words_two_bits_apart_share_a_codeword():
    rng = random.Random(1)
    for _ in range(300):
        word = rng.getrandbits(23)
        other = word ^ (1 << rng.randrange(23)) ^ (1 << rng.randrange(23))
        at, keys = golay.nearby(np.array([word, other]))
        assert set(keys[at == 0]) & set(keys[at == 1])
        assert len(keys[at == 0]) in (1, 6)


def brute_fingerprint(text: str) -> int:
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text).split()
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_counts_bits():
    for text in ("", "One", "One two", "A b C d e", "ÉA x y ÉA x y z " * 9):
        assert simhash(text.encode(), 3) % (1 << 64) == brute_fingerprint(text)


def test_links_connect_every_close_pair(spark):
    rng = random.Random(2)
    # a crowd around one fingerprint, larger than a key's limit, and lone ones
    centre = rng.getrandbits(63)
    values = {centre ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) for _ in range(300)}
    values |= {rng.getrandbits(63) for _ in range(200)}
    found = links(spark.createDataFrame([(v,) for v in values], "fp long")).collect()
    root = {v: v for v in values}

    def top(v: int) -> int:
        while root[v] != v:
            v = root[v]
        return v

    for a, b in found:
        assert bin(a ^ b).count("1") <= 2
        root[top(a)] = top(b)
    for a in values:
        assert all(top(a) == top(b) for b in values if bin(a ^ b).count("1") <= 2)


def test_classes_of_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(3000))
    rows = [(5, long, "a"), (3, long, "b"), (9, long + " end", "c"), (4, None, None), (2, "  ", "d"), (7, "", "e"),
            (8, "quite another text", "f"), (8, "quite another text", "f"), (None, long, "g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = near_duplicates(docs).collect()
    assert len(got) == len(rows)
    classes = {r.doc_id: r.component_id for r in got}
    assert classes == {5: 3, 3: 3, 9: 3, None: 3, 4: 2, 2: 2, 7: 2, 8: 8}
    assert near_duplicates(docs.limit(0)).count() == 0
