"""Chat templates that can be read back.

Grammar, one production per turn, nothing between turns:

    user       [INST] text [/INST]
    assistant  (space)text</s>
    other      <<role>>\\ntext\\n<</>>

A text that holds control strings would break this. Each turn is rendered as
it is and parsed again; if the turn does not come back identical, its control
strings are escaped with a backslash after their first character. Strings that
look escaped already get one more, so escaping always reverses.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_REST = r"(?=/?INST\]|/?s>|<|>)"
_PLAIN = re.compile(r"([\[<>])(\\*)" + _REST)
_CONTROL = re.compile(r"[\[<>]" + _REST)
_ESCAPED = re.compile(r"([\[<>])\\(\\*)" + _REST)
FORMATTED = "rendered string, loss_start long, loss_end long"
READ_BACK = ("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def _marks(role: str) -> tuple[str, str]:
    if role == "user":
        return "[INST] ", " [/INST]"
    if role == "assistant":
        return " ", "</s>"
    return f"<<{role}>>\n", "\n<</>>"


def parse(text: str) -> list[tuple[str, str, int, int]]:
    """(role, unescaped text, start, end of the text) of every turn. Raises
    ValueError if `text` does not follow the grammar or a turn's text holds a
    control string."""
    turns, at = [], 0
    while at < len(text):
        if text.startswith("[INST] ", at):
            role = "user"
        elif text[at] == " ":
            role = "assistant"
        elif text.startswith("<<", at):
            role = text[at + 2:text.index(">>\n", at)]
        else:
            raise ValueError(f"no turn starts at {at}")
        before, after = _marks(role)
        start = at + len(before)
        end = text.index(after, start)
        if _CONTROL.search(text, start, end):
            raise ValueError(f"control string in the turn at {at}")
        turns.append((unescape(role), unescape(text[start:end]), start, end))
        at = end + len(after)
    return turns


def render(role: str, text: str) -> tuple[str, int, int]:
    """The turn in the template, and where its text starts and ends."""
    for change in (str, escape):
        before, after = _marks(change(role))
        out = f"{before}{change(text)}{after}"
        start, end = len(before), len(out) - len(after)
        try:
            if parse(out) == [(role, text, start, end)]:
                return out, start, end
        except ValueError:
            continue
    raise ValueError("the turn does not survive the template")


def format_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """(conversation, turn, rendered, loss_start, loss_end) for every turn.

    Texts joined in turn order are the formatted conversation. The loss covers
    assistant texts; for other turns its start and end are both zero. Null
    roles and texts are empty. Turns render on their own, without a shuffle.
    """
    out = StructType([turns.schema[conversation], turns.schema[turn], *StructType.fromDDL(FORMATTED).fields])
    arrow = to_arrow_schema(StructType.fromDDL(FORMATTED))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for who, said in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                shown, start, end = render(who, said)
                rows.append((shown, start, end) if who == "assistant" else (shown, 0, 0))
            columns = list(zip(*rows)) if rows else [[]] * 3
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], *[pa.array(c, f.type) for c, f in zip(columns, arrow)]], names=out.names)

    return turns.select(conversation, turn, F.coalesce(role, F.lit("")).alias("role_"),
                        F.coalesce(text, F.lit("")).alias("text_")).mapInArrow(run, out)


def read_back(formatted: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """What the parser recovers from each formatted conversation.

    The digests cover role, line break, text, line break of each turn, and the
    unescaped text under the loss. Turns stream in order through running
    digests, so a very long conversation needs no memory of its own. Turns
    with equal numbers come in the order of their rendered text.
    """
    out = StructType([formatted.schema[conversation], *StructType.fromDDL(READ_BACK).fields])
    arrow = to_arrow_schema(out)

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        key, state = None, None
        for batch in batches:
            for conv, shown, start, end in zip(*[c.to_pylist() for c in batch.columns]):
                if state is None or conv != key:
                    if state:
                        yield key, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]
                    key, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text, _, _ in parse(shown):
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode())
                learnt = unescape(shown[start:end])
                state[2] += len(learnt)
                state[3].update(learnt.encode())
                state[4] += len(shown)
        if state:
            yield key, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for row in summaries(batches):
            rows.append(row)
            if len(rows) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

    return (formatted.select(conversation, turn, "rendered", "loss_start", "loss_end").repartition(conversation)
            .sortWithinPartitions(conversation, turn, "rendered").drop(turn).mapInArrow(run, out))
