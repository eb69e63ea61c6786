"""What each stage of the corpus pipeline keeps and changes, on small documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as P
from ordersight.llm import line_rules, personal_data, pieces, repeats
from ordersight.session import new_work_dir

# names that the operators use for themselves or for their results
EXTRA = ["key", "first", "body", "spans", "id_", "text_", "size_", "row", "score", "kept", "masked", "hash", "c0", "a b"]
SCHEMA = "doc_id long, text string, n_chars long, " + ", ".join(f"`{c}` string" for c in EXTRA)


def documents(spark, texts: dict):
    return spark.createDataFrame([(i, t, -1, *[f"{c} {i}" for c in EXTRA]) for i, t in texts.items()], SCHEMA)


def stage(spark, number: int, docs, tables: str = "") -> dict:
    """The texts that a stage returns by id, once all other columns are seen to be unchanged."""
    result = P.STAGES[number][1](spark, docs, tables)
    assert result.columns == docs.columns
    rows = result.collect()
    for r in rows:
        assert [r[c] for c in EXTRA] == [f"{c} {r.doc_id}" for c in EXTRA]
    assert len({r.doc_id for r in rows}) == len(rows)
    return {r.doc_id: r.text for r in rows}


def prose(seed: int, n: int = 40) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randrange(3, 9))) for _ in range(n))


def test_toxic_documents_go(spark):
    # made up: an insult that no language has
    texts = {i: f"you are a {'zorblaxer' if i % 4 == 0 else 'reader'} of page {i}" for i in range(80)}
    tables = new_work_dir(spark, "stage-test")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in texts], "doc_id long, toxic int").write.parquet(f"{tables}/labels.parquet")
    texts |= {100: "such a zorblaxer", 101: "such a page", 102: None, 103: ""}
    got = stage(spark, 0, documents(spark, texts), tables)
    assert got == {i: t for i, t in texts.items() if "zorblaxer" not in (t or "")}


def test_one_document_of_each_group_stays(spark):
    texts = {1: prose(1), 2: prose(2), 3: prose(1), 4: prose(2).upper(), 5: None, 6: "", 7: prose(3)}
    assert stage(spark, 1, documents(spark, texts)) == {i: texts[i] for i in (1, 2, 5, 7)}


def test_later_copies_of_a_passage_go(spark):
    shared = prose(9, 30)
    texts = {1: f"{prose(1)}|{shared}|{prose(2)}", 2: f"{prose(3)}!{shared}?{prose(4)}", 3: None, 4: "short"}
    got = stage(spark, 2, documents(spark, texts))
    assert got == {1: texts[1], 2: f"{prose(3)}!?{prose(4)}", 3: "", 4: "short"}


def test_personal_data_gives_way_to_its_kind(spark):
    # made up: an address for the test
    texts = {1: "Write to jo@mail.example.com today.", 2: "Nothing here.", 3: None}
    assert stage(spark, 3, documents(spark, texts)) == {1: "Write to <EMAIL> today.", 2: "Nothing here.", 3: ""}


def test_every_document_is_packed(spark):
    rows = P.STAGES[4][1](spark, documents(spark, {1: prose(1), 2: None, 3: prose(2, 3000)}), "").collect()
    assert {r.doc_id for r in rows} == {1, 2, 3} and min(r.length for r in rows) == 1


@pytest.mark.parametrize("operator, results", [
    (repeats.without_repeats, {"kept"}), (personal_data.personal_data, {"spans", "masked"}), (line_rules.clean_lines, {"kept"}),
    (lambda docs: pieces.encoded(docs, pieces.model_file()), set())])
def test_extra_columns_pass_through(spark, operator, results):
    rows = operator(documents(spark, {1: prose(1), 2: None})).collect()
    assert len(rows) == 2
    for r in rows:
        assert all(r[c] == f"{c} {r.doc_id}" for c in EXTRA if c not in results)


def test_a_long_line_without_spaces_is_no_fragment():
    assert line_rules.line_fault("这是一个没有空格也没有句号的很长的中文句子它说了很多事情", 1) is None
    assert line_rules.line_fault("首页", 1) == line_rules.line_fault("Read more here", 3) == "punctuation"
