"""Round trips of WARC archives and chat templates."""

from __future__ import annotations

import base64
import hashlib
import itertools

from ordersight.llm import chat, warc
from ordersight.session import new_work_dir


def test_archive_round_trip(spark):
    big = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 120_000  # over two segments, with the format's own marks
    pages = [(3, "u3", "same"), (1, "u1", "same"), (2, "u\r\n2", None), (4, "u4", ""), (5, "u5", big), (6, None, "x\n"),
             (None, "u", "same")]
    path = new_work_dir(spark, "warc-test")
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    chunks = sorted(warc.read_archive(spark, path, chunk_bytes=100_000).collect(), key=lambda r: (r.record_id, r.chunk))
    payloads = {k: b"".join(bytes(r.data) for r in rows) for k, rows in itertools.groupby(chunks, lambda r: r.record_id)}
    assert max(len(r.data) for r in chunks) <= 100_000
    last = {r.record_id: r for r in chunks if r["last"]}
    assert len(last) == len(pages)
    for page, _, html in pages:
        name, data = f"<urn:page:{'' if page is None else page}>", (html or "").encode()
        assert last[name].payload_bytes == len(data)
        assert last[name].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert payloads[name] == (b"" if last[name].record_type == "revisit" else data)
    assert {k: r.refers_to for k, r in last.items() if r.record_type == "revisit"} == {
        "<urn:page:3>": "<urn:page:1>", "<urn:page:4>": "<urn:page:2>"}


def test_templates_reverse_for_hostile_texts():
    # made up: every mix of control strings and their escaped forms
    parts = ["[INST]", " [/INST]", "</s>", "<<", ">>\n", "\\", "<\\<", "[\\/INST]", " ", "\n<</>>", "a"]
    for text in map("".join, itertools.product(parts, repeat=3)):
        for role in ("user", "assistant", "tool"):
            shown, start, end = chat.render(role, text)
            assert chat.parse(shown + shown) == [(role, text, start, end), (role, text, len(shown) + start, len(shown) + end)]
    assert chat.parse(chat.render(">>\n<<x", "t")[0])[0][:2] == (">>\n<<x", "t")


def test_conversations_read_back(spark):
    # made up: turns with missing values and repeated numbers
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "</s>ok"), (1, 2, None, None), (2, 0, "assistant", "a"), (2, 0, "assistant", "b")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in chat.read_back(chat.format_turns(turns)).collect()}
    assert got[1].turns_sha256 == hashlib.sha256(b"user\nhi\nassistant\n</s>ok\n\n\n").hexdigest()
    assert (got[1].n_turns, got[1].loss_chars, got[1].loss_sha256) == (3, 6, hashlib.sha256(b"</s>ok").hexdigest())
    assert got[2].loss_sha256 == hashlib.sha256(b"ab").hexdigest()
    assert chat.read_back(chat.format_turns(turns.limit(0))).count() == 0
