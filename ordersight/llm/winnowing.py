"""Document fingerprints by winnowing.

A text is cut into tokens: words, in pieces of at most `TOKEN_CHARS` letters or
digits. Every run of `GRAM` tokens has a hash. Of each window of `WINDOW`
successive hashes the smallest is chosen, the rightmost one of equals, and kept
with its position. Two texts that share a run of `GRAM + WINDOW - 1` tokens
therefore share a chosen hash.

Everything is built from SQL functions on arrays.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_CHARS = 6
GRAM = 3
WINDOW = 8
LAST_PLACE = (1 << 32) - 1
TOKEN = rf"[\p{{L}}\p{{N}}]{{1,{TOKEN_CHARS}}}"


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often `body` names it."""
    return F.get(F.transform(F.array(value), body), 0)


def tokens(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN), F.lit(0))


def gram_hashes(text: Column) -> Column:
    """The hash of every run of GRAM tokens; one hash of all tokens if they are
    fewer, or of the text if it has none. Null, empty and blank texts have no hash."""
    blank = F.coalesce(F.trim(text) == "", F.lit(True))
    return bound(tokens(text), lambda t: (
        F.when(blank, F.array().cast("array<int>")).when(F.size(t) == 0, F.array(F.hash(text)))
        .when(F.size(t) <= GRAM, F.array(F.hash(F.array_join(t, " "))))
        .otherwise(F.transform(F.sequence(F.lit(0), F.size(t) - GRAM),
                               lambda i: F.hash(*[F.get(t, i + j) for j in range(GRAM)])))))


def fingerprint(text: Column) -> Column:
    """The chosen (hash, position) pairs of a text, as long numbers in text order.

    A number holds a hash and, below it, the position counted backwards: the
    smallest number of a window is its smallest hash and, among equals, the
    rightmost.
    """
    keyed = F.transform(gram_hashes(text), lambda h, i: F.shiftleft(h.cast("long"), 32) + (F.lit(LAST_PLACE) - i))
    return bound(keyed, lambda k: F.when(F.size(k) == 0, k).otherwise(F.array_distinct(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(k) - WINDOW, F.lit(0))),
        lambda i: F.least(*[F.get(k, i + j) for j in range(WINDOW)])))))


def hashes_of(fingerprint_: Column) -> Column:
    return F.array_distinct(F.transform(fingerprint_, lambda k: F.shiftright(k, 32).cast("int")))


def positions_of(fingerprint_: Column) -> Column:
    """Where each chosen run of tokens starts, counted in tokens from zero."""
    return F.transform(fingerprint_, lambda k: (F.lit(LAST_PLACE) - k.bitwiseAND(F.lit(LAST_PLACE))).cast("int"))


def likeness(a: Column, b: Column) -> Column:
    """Shared hashes of two fingerprints as a share of all their hashes, 0 to 1.

    Two blank texts are alike; such a text and any other are not.
    """
    return bound(F.struct(hashes_of(a).alias("a"), hashes_of(b).alias("b")), lambda s: bound(
        F.size(F.array_intersect(s["a"], s["b"])), lambda shared: F.when(
            (F.size(s["a"]) == 0) & (F.size(s["b"]) == 0), 1.0).otherwise(
            shared / (F.size(s["a"]) + F.size(s["b"]) - shared))))


def as_text(fingerprint_: Column) -> Column:
    """The fingerprint as `position:hash` pairs, comma-joined."""
    return F.array_join(F.transform(fingerprint_, lambda k: F.concat(
        (F.lit(LAST_PLACE) - k.bitwiseAND(F.lit(LAST_PLACE))).cast("string"), F.lit(":"),
        F.shiftright(k, 32).cast("string"))), ",")
