"""Line-first cleaning: judge each line, then the document by what is left.

A line with words fails when it is

* punctuation: symbols or exclamation marks instead of prose, or a fragment
  of at most three words without a closing mark;
* navigation: short items between separators, as in menus and breadcrumbs;
* boilerplate: a licence, copyright, cookie or sign-up notice;
* repeated: the same as an earlier line of the document.

A document stays if the lines that pass hold at least half of its word
characters, and its words do not mostly repeat each other.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents, per_text

WHITESPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
SEPARATORS = re.compile(r" [|>»›•·/] ")
CLOSING = tuple(".!?:;,…\"')”»。！？")
# Phrases of notices that pages repeat, in lower case.
BOILERPLATE = re.compile(
    r"licensed under|public license|all rights reserved|copyright \(c\)|© ?\d{4}|terms of (?:use|service)"
    r"|privacy policy|use of cookies|uses cookies|accept cookies|subscribe to our|sign up for our|enable javascript")
# from so many characters of three bytes on, a line is in a script without spaces, and no fragment
UNSPACED_CHARS = 16
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PCT = 30
MIN_KEPT_SHARE = 0.5

COLUMNS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "base_failed boolean, kept_chars long, kept boolean, clean_text string")


def repeated_words(words: list[bytes], width: int = WINDOW_WORDS) -> int:
    """Words inside windows of `width` words that occur twice or more.

    Windows get exact numbers by doubling: equal pairs of equal halves.
    `width` is a power of two.
    """
    if len(words) <= width:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64)
    if len(numbers) == len(words):
        return 0
    step = 1
    while step < width:
        pairs = ids[:-step] * (int(ids.max()) + 1) + ids[step:]
        _, ids, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        if len(counts) == len(ids):
            return 0
        step *= 2
    starts = np.nonzero(counts[ids] > 1)[0]
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + width, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def line_fault(line: str, n_words: int) -> str | None:
    """The rule that a line with words breaks, if any."""
    marks = line.count("!") + sum(line.count(c) for c in "#*$%&|<>{}=~")
    if len(SEPARATORS.findall(line)) * 3 >= n_words > 1:
        return "navigation"
    if marks * 4 >= n_words and marks > 1:
        return "punctuation"
    unspaced = len(line.encode()) - len(line) >= 2 * UNSPACED_CHARS
    if n_words <= 3 and not unspaced and not line.rstrip().endswith(CLOSING):
        return "punctuation"
    if n_words <= 60 and BOILERPLATE.search(line.lower()):
        return "boilerplate"
    return None


def clean(text: bytes) -> tuple:
    """The values of COLUMNS for one text."""
    words = text.split()
    whole = text.decode("utf-8", "replace")
    word_chars = len(whole) - (len(text) - len(text.translate(None, WHITESPACE)))
    n_symbols = len(text) - len(text.translate(None, SYMBOLS))
    seen: set[str] = set()
    n_dup = kept_chars = 0
    passed = []
    for line in whole.split("\n"):
        parts = line.encode().split()
        if not parts:
            continue
        if line in seen:
            n_dup += 1
            continue
        seen.add(line)
        if line_fault(line, len(parts)) is None:
            passed.append(line)
            kept_chars += len(b"".join(parts).decode())
    n_repeat = repeated_words(words)
    base_failed = len(words) < MIN_WORDS or 100 * n_repeat > MAX_REPEAT_PCT * len(words)
    kept = not base_failed and kept_chars >= MIN_KEPT_SHARE * word_chars
    return (len(words), word_chars, n_symbols, n_dup, n_repeat, base_failed, kept_chars, kept, "\n".join(passed))


def clean_lines(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """`docs` with the measures of COLUMNS in place of the text.

    `clean_text` holds the lines that passed; `kept` tells whether the document
    stays. Null, empty and blank texts have no words and fail. Columns of
    `docs` named like a measure are replaced. One pass, no shuffle.
    """
    return per_text(docs, text_col, COLUMNS, clean)


def line_rules_job(spark: SparkSession, tables: str) -> DataFrame:
    """Text measures and the verdict of the line rules for all documents."""
    return clean_lines(documents(spark, tables).select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "kept", F.col("kept_chars"))
