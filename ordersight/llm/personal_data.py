"""Personal data in texts: patterns, and a skip-chain conditional random field.

Patterns find complete e-mail addresses, IP addresses, card and phone numbers.
The field then labels every token that holds a digit or an at sign. Neighbouring
tokens share a potential, and so do distant tokens with the same digits or the
same mailbox name, and numbers that end in the same seven digits: when one mention is certain, loopy message passing carries
its label to the others, such as a phone number repeated without its plus sign.

The weights are learnt from the patterns' own finds. Tokens have few kinds of
shapes, so the corpus comes down to a small table of counts, whatever its size.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents, per_text, text_bytes

KINDS = ("email", "ip", "card", "phone")
LABELS = ("other", *KINDS)
PLACEHOLDER = {k: f"<{k.upper()}>" for k in KINDS}
# numbers that end in so many equal digits are taken for the same one
SAME_END = 7
Span = tuple[int, int, int]  # start, end, index in KINDS

_MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# the lookbehind starts each run of digits once, so long runs take linear time
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TELLING = re.compile(r"[0-9@]")
_TOKEN_REST = re.compile(r"\S*")
_NOT_DIGIT = re.compile(r"[^0-9]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _MAILBOX:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
            done = found.end()
        else:
            done = max(done, at + 1)
        at = text.find("@", max(done, at + 1))


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [d * 2 - 9 * (d > 4) for d in values[1::2]]) % 10 == 0


def patterns(text: str) -> list[Span]:
    """The complete mentions, by start and then kind; each kind is matched from
    the left without overlaps, and matches that fail its check are dropped."""
    if not _TELLING.search(text):
        return []
    spans = [(a, b, 0) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            spans.append((m.start(), m.end(), 1))
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            spans.append((m.start(), m.end(), 2))
    for m in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            spans.append((m.start(), m.end(), 3))
    return sorted(spans, key=lambda s: (s[0], s[2]))


def telling_tokens(text: str) -> list[tuple[int, int]]:
    """Start and end of the tokens that hold a digit or an at sign, without
    closing punctuation."""
    tokens, done = [], 0
    while m := _TELLING.search(text, done):
        start = m.start()
        while start > done and not text[start - 1].isspace():
            start -= 1
        done = _TOKEN_REST.match(text, m.end()).end()
        end = done
        while end > m.end() and text[end - 1] in ".,;:!?\"'":
            end -= 1
        tokens.append((start, end))
    return tokens


def shape(token: str) -> str:
    """Digit runs as their length class, letters as a, marks as they are: few
    kinds in all, since long and mixed tokens share one."""
    if "@" in token:
        return "address"
    runs = re.findall(r"[0-9]+|[^\W\d]+|[\W_]", token)
    if len(runs) > 7:
        return "mixed"
    names = []
    for run in runs:
        if run[0] in "0123456789":
            names.append("9" if len(run) < 5 else "99999" if len(run) < 12 else "card" if len(run) < 20 else "long")
        else:
            names.append("a" if run[0].isalnum() else run if run in "+().-=" else "?")
    return "".join(names) if "a" not in names else "word"


def _same(token: str) -> str:
    """What repeated mentions have in common; empty if too little to tell."""
    if "@" in token:
        return token.partition("@")[0].lower()
    digits = _NOT_DIGIT.sub("", token)
    return digits if len(digits) >= 6 else ""


def _common_end(a: str, b: str) -> int:
    return len(os.path.commonprefix([a[::-1], b[::-1]]))


class Graph:
    """The telling tokens of a text, what the patterns say, and who is linked."""

    def __init__(self, text: str, spans: list[Span]) -> None:
        self.tokens = telling_tokens(text)
        self.labels = np.zeros(len(self.tokens), dtype=np.int64)
        at, ends = 0, {}  # the last token of each card or phone number, and its digits
        for i, (start, end) in enumerate(self.tokens):
            while at < len(spans) and spans[at][1] <= start:
                at += 1
            if at < len(spans) and spans[at][0] < end:
                self.labels[i] = spans[at][2] + 1
                if spans[at][2] >= 2:
                    if i and self.tokens[i - 1][1] > spans[at][0]:
                        ends.pop(i - 1, None)
                    ends[i] = _NOT_DIGIT.sub("", text[spans[at][0]:spans[at][1]])
        self.shapes = [shape(text[a:b]) for a, b in self.tokens]
        self.chain = [i for i in range(1, len(self.tokens))
                      if text[self.tokens[i - 1][1]:self.tokens[i][0]].strip(" .,;:") == ""
                      and self.tokens[i][0] - self.tokens[i - 1][1] <= 2]
        self.skips: list[tuple[int, int]] = []
        last: dict[str, int] = {}
        names = [_same(text[a:b]) for a, b in self.tokens]
        # a number that is nowhere certain gains nothing from being repeated
        certain = {n for n, label in zip(names, self.labels) if label}
        for i, name in enumerate(names):
            if name and name in certain:
                if name in last:  # each mention links to the one before: no pairs of all
                    self.skips.append((last[name], i))
                last[name] = i
        if ends and not self.labels.all():
            self._link_numbers([_NOT_DIGIT.sub("", text[a:b]) if "@" not in text[a:b] else "" for a, b in self.tokens], ends)

    def _link_numbers(self, digits: list[str], ends: dict[int, str]) -> None:
        """Link numbers that share their last digits with a certain one, however
        they are spaced, each to the mention before. `digits`: of each token."""
        certain: dict[str, set[str]] = {}
        for number in ends.values():
            certain.setdefault(number[-SAME_END:], set()).add(number)
        chained, known = set(self.chain), set(self.skips)
        last: dict[str, list[int]] = {}
        for i in range(len(digits)):
            if i in ends:
                key, members = ends[i][-SAME_END:], [i]
            elif self.labels[i] or not digits[i]:
                continue
            else:
                first, joined_digits = i, digits[i]
                while len(joined_digits) < SAME_END and first in chained and digits[first - 1] and not self.labels[first - 1]:
                    first -= 1
                    joined_digits = digits[first] + joined_digits
                key = joined_digits[-SAME_END:]
                if len(key) < SAME_END or key not in certain:
                    continue
                # tokens before belong to the number as far as its digits go on
                while first in chained and digits[first - 1] and not self.labels[first - 1]:
                    longer = digits[first - 1] + joined_digits
                    if max(_common_end(longer, n) for n in certain[key]) <= len(joined_digits):
                        break
                    first, joined_digits = first - 1, longer
                members = list(range(first, i + 1))
            before = last.get(key, [])
            links = [(before[-1], m) for m in members] + [(b, i) for b in before[:-1]] if before else []
            self.skips += [link for link in links if link not in known]
            last[key] = members


def _token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(shape, before, label, label_before, n) of the tokens of this task."""
    counts: Counter = Counter()
    for batch in batches:
        for value in batch.column(0):
            text = value.as_buffer().to_pybytes().decode("utf-8", "replace")
            if not _TELLING.search(text):
                continue
            g = Graph(text, patterns(text))
            chained = set(g.chain)
            for i, name in enumerate(g.shapes):
                near = i in chained
                counts[name, int(g.labels[i]), int(g.labels[i - 1]) if near else -1] += 1
    rows = [(*k, n) for k, n in counts.items()]
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["shape", "label", "before", "n"])


class Field:
    """Log potentials of the random field."""

    SKIP = 8.0  # mentions with the same digits or mailbox agree about e^8 times as often as not

    def __init__(self, counts: list[tuple[str, int, int, int]]) -> None:
        """`counts`: (shape, label, label before or -1, how often). The weights
        of shapes and of neighbours are fitted by logistic regression of a
        token's label on both."""
        self.shapes = {s: i for i, s in enumerate(sorted({c[0] for c in counts}))}
        k, n = len(LABELS), len(self.shapes)
        self.unary, self.pair = np.zeros((n + 1, k)), np.zeros((k + 1, k))
        self.unary[:, 0] = 1.0  # a shape never seen is most likely nothing
        if not counts:
            return
        at = np.array([self.shapes[c[0]] for c in counts])
        label, before = np.array([c[1] for c in counts]), np.array([c[2] for c in counts])
        weight = np.log1p(np.array([c[3] for c in counts], dtype=float))
        target = np.eye(k)[label]
        for _ in range(400):
            scores = self.unary[at] + self.pair[before]
            odds = np.exp(scores - scores.max(axis=1, keepdims=True))
            gap = weight[:, None] * (target - odds / odds.sum(axis=1, keepdims=True))
            step_u, step_p = np.zeros_like(self.unary), np.zeros_like(self.pair)
            np.add.at(step_u, at, gap)
            np.add.at(step_p, before, gap)
            mass_u = np.bincount(at, weight, n + 1)[:, None] + 1
            mass_p = np.bincount(before % (k + 1), weight, k + 1)[:, None] + 1
            self.unary += (step_u - 0.1 * self.unary) / mass_u
            self.pair += (step_p - 0.1 * self.pair) / mass_p

    def beliefs(self, graph: Graph, rounds: int = 8) -> np.ndarray:
        """Label probabilities of every token after loopy message passing."""
        k = len(LABELS)
        own = self.unary[[self.shapes.get(s, len(self.shapes)) for s in graph.shapes]].copy()
        sure = graph.labels > 0
        own[sure] = -12.0
        own[sure, graph.labels[sure]] = 0.0
        agree = np.eye(k) * self.SKIP
        edges = [(i - 1, i, self.pair[:k]) for i in graph.chain] + [(a, b, agree) for a, b in graph.skips]
        if edges:
            source = np.array([e[0] for e in edges] + [e[1] for e in edges])
            goal = np.array([e[1] for e in edges] + [e[0] for e in edges])
            table = np.exp(np.stack([e[2] for e in edges] + [e[2].T for e in edges]))
            back = np.roll(np.arange(len(source)), len(edges))
            messages = np.zeros((len(source), k))
            for _ in range(rounds):
                total = own.copy()
                np.add.at(total, goal, messages)
                out = total[source] - messages[back]
                out = np.exp(out - out.max(axis=1, keepdims=True))
                fresh = np.log(np.einsum("ei,eij->ej", out, table))
                messages = 0.5 * messages + 0.5 * (fresh - fresh.max(axis=1, keepdims=True))
            np.add.at(own, goal, messages)
        odds = np.exp(own - own.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def fit(docs: DataFrame, text_col: str = "text") -> Field:
    """The field for a corpus, from counts over all its texts."""
    counts = (docs.select(text_bytes(text_col)).mapInArrow(_token_counts, "shape string, label long, before long, n long")
              .groupBy("shape", "label", "before").agg(F.sum("n").alias("n")))
    return Field(sorted(map(tuple, counts.collect())))


# digits a run of tokens needs to count as a mention of its kind
_ENOUGH = {1: (4, 12), 2: (12, 19), 3: (7, 15)}


def find(text: str, field: Field, threshold: float = 0.9) -> tuple[list[Span], list[Span]]:
    """(spans of the patterns, all spans), each by start and then kind."""
    if not _TELLING.search(text):
        return [], []
    base = patterns(text)
    graph = Graph(text, base)
    if (graph.labels > 0).all():
        return base, base
    beliefs = field.beliefs(graph)
    labels = np.where(beliefs.max(axis=1) >= threshold, beliefs.argmax(axis=1), 0)
    labels[graph.labels > 0] = 0
    added, chained = [], set(graph.chain)
    for i, label in enumerate(labels):
        if not label:
            continue
        start, end = graph.tokens[i]
        if added and i in chained and labels[i - 1] == label:
            added[-1] = (added[-1][0], end, label - 1)
        else:
            added.append((start, end, int(label) - 1))
    whole = []
    for start, end, kind in added:
        n = len(_NOT_DIGIT.sub("", text[start:end]))
        least, most = _ENOUGH.get(kind, (0, 1 << 30))
        if least <= n <= most:
            whole.append((start, end, int(kind)))
    return base, sorted(base + whole, key=lambda s: (s[0], s[2]))


def joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, b, k in spans)


def mask(text: str, spans: list[Span]) -> str:
    """The text with each mention replaced by its kind; of overlapping mentions
    the first one names the whole stretch."""
    out, done = [], 0
    for start, end, kind in spans:
        if start >= done:
            out += [text[done:start], PLACEHOLDER[KINDS[kind]]]
        done = max(done, end)
    return "".join([*out, text[done:]])


FOUND = "n_email long, n_ip long, n_card long, n_phone long, base_spans string, spans string, masked string"


def personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """`docs` with the columns of FOUND in place of the text.

    Counts and `base_spans` are of the patterns, `spans` of all mentions, as
    kind:start:end in code points. `masked` is the text with mentions replaced.
    Null texts are empty; texts without mentions have zeros and empty strings. Columns
    named like the results are replaced.
    """
    field = docs.sparkSession.sparkContext.broadcast(fit(docs, text_col))

    def row(data: bytes) -> tuple:
        text = data.decode("utf-8", "replace")
        base, spans = find(text, field.value)
        counts = Counter(k for _, _, k in base)
        return (*[counts[k] for k in range(len(KINDS))], joined(base), joined(spans), mask(text, spans))

    return per_text(docs, text_col, FOUND, row)


def personal_data_job(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of personal data in all documents."""
    found = personal_data(documents(spark, tables).select("doc_id", "text"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone",
                        F.sha2(F.col("base_spans").cast("binary"), 256).alias("base_sha256"), "spans")
