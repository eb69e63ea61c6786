"""Line rules, fingerprints, toxicity, personal data and tokens on small texts."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ordersight.llm import line_rules, packing, personal_data, pieces, toxicity, winnowing
from ordersight.llm.common import documents


def test_repeated_words_equals_brute_force():
    rng = random.Random(4)
    for _ in range(200):
        words = [rng.choice([b"a", b"b"]) for _ in range(rng.randrange(40))]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        inside = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
        assert line_rules.repeated_words(words) == len(inside)


def test_line_rules_judge_lines_first(spark):
    prose = "Here is a sentence that says something plain and ends as it should, with a mark."
    rows = [(1, f"{prose}\nHome | News | Sport\nAnother line goes on about something else entirely, and it ends well.", 0),
            (2, "Home | News | Sport | Jobs\n" * 9, 0), (3, None, 0), (4, f"{prose}\n{prose}", 0)]
    got = {r.doc_id: r for r in line_rules.clean_lines(spark.createDataFrame(rows, "doc_id int, text string, kept int")).collect()}
    assert got[1].kept and "Home" not in got[1].clean_text
    assert not got[2].kept and got[2].n_dup_lines == 8
    assert (got[3].n_words, got[3].base_failed, got[3].kept) == (0, True, False)
    assert got[4].n_dup_lines == 1 and got[4].n_repeat_words == got[4].n_words


def test_winnowing_guarantee_and_ties(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choice("abcdefgh") for _ in range(rng.randrange(60))) for _ in range(40)] + ["", None, "…"]
    shown = winnowing.fingerprint(F.col("t"))
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        winnowing.gram_hashes(F.col("t")).alias("h"), winnowing.positions_of(shown).alias("at"),
        winnowing.likeness(shown, shown).alias("same")).collect()
    for r in rows:
        want = []
        for i in range(max(1, len(r.h) - winnowing.WINDOW + 1) if r.h else 0):
            window = r.h[i:i + winnowing.WINDOW]
            place = i + max(j for j, h in enumerate(window) if h == min(window))
            if place not in want:
                want.append(place)
        assert r["at"] == want and r.same == 1.0


def test_toxicity_on_held_out_documents(spark, large_dir):
    labels = spark.read.parquet(f"{large_dir}/labels.parquet")
    scored = toxicity.toxicity_scores(documents(spark, large_dir), labels.where(~toxicity.is_held_out()), keep_text=False)
    rows = scored.join(labels.where(toxicity.is_held_out()), "doc_id").select("score", "toxic").collect()
    bad, good = [r.score for r in rows if r.toxic == 1], [r.score for r in rows if r.toxic == 0]
    assert np.mean([s >= 0.3 for s in bad]) > 0.9 and np.mean([s >= 0.3 for s in good]) < 0.02


def test_toxic_words_count_behind_a_common_opening(spark):
    # made up: texts under one long header, and an insult that no language has
    header = "The daily letters page, where readers of this paper write about the news of the week: "
    rows = [(i, header + (f"you zorblaxer number {i}" if i % 4 == 0 else f"thanks for page {i}"), int(i % 4 == 0)) for i in range(80)]
    docs = spark.createDataFrame([*rows, (100, header + "what a zorblaxer", 0)], "doc_id int, text string, toxic int")
    scored = toxicity.toxicity_scores(docs.drop("toxic"), docs.where("doc_id < 100")).where("doc_id = 100")
    assert scored.first().score >= 0.3


def test_few_toxic_examples_are_enough(spark):
    # made up: three texts with an insult that no language has, among plain ones
    rows = [(i, f"you are a zorblaxer, number {i}", 1) for i in range(3)]
    rows += [(i, f"you are a reader of page {i}", 0) for i in range(3, 60)]
    labels = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    docs = spark.createDataFrame([*[r[:2] for r in rows], (100, "what a zorblaxer"), (101, "what a page")], "doc_id int, text string")
    got = {r.doc_id: r for r in toxicity.toxicity_scores(docs, labels).where("doc_id >= 100").collect()}
    assert set(got[100].nearest[:3]) == {0, 1, 2} and got[100].score > 2 * got[101].score
    assert len(got[101].nearest) == 5


def test_nearest_examples_are_exact():
    rng = random.Random(6)
    rows = []
    for i in range(500):
        found = sorted(rng.sample(range(20), rng.randrange(5)))
        rows.append((i, rng.randrange(2), found, [rng.randrange(1, 4) for _ in found]))
    index = toxicity.Examples.build(rows, 20)
    cosines_of = index.cosines([toxicity.with_text_piece(np.array(r[2]), np.array(r[3]), 20) for r in rows[:60] if r[2]])
    for own, (_, _, found, counts) in zip(cosines_of, [r for r in rows[:60] if r[2]]):
        if found:
            vector = lambda r: dict(zip([*r[2], 20], toxicity.weights([*r[2], 20], [*r[3], 1], index.idf)))
            query = vector((0, 0, found, counts))
            cosines = sorted((sum(query.get(p, 0) * w for p, w in vector(r).items()) for r in rows if r[2]),
                             reverse=True)[:toxicity.NEIGHBOURS]
            assert np.allclose(index.nearest(own)[1], cosines, atol=1e-5)


def test_a_text_does_not_vote_for_itself(spark):
    # made up: one text alone is labelled toxic, though nothing in it is
    rows = [(i, f"you are a reader of page {i}", int(i == 7)) for i in range(40)]
    labels = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    got = {r.doc_id: r for r in toxicity.toxicity_scores(labels.drop("toxic"), labels).collect()}
    assert 7 not in got[7].nearest and got[7].score < 0.1


def test_patterns_match_plain_expressions():
    rng = random.Random(7)
    # made up: random strings of the characters that mentions consist of
    for _ in range(3000):
        text = "".join(rng.choice("ab1234567890.@-+ ()_é") for _ in range(rng.randrange(60)))
        want = [(m.start(), m.end(), 0) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        want += [(m.start(), m.end(), 1) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
                 if max(map(int, m[0].split("."))) <= 255]
        assert [s for s in personal_data.patterns(text) if s[2] < 2] == sorted(want, key=lambda s: (s[0], s[2]))


def test_repeated_mention_without_its_plus_is_found(spark):
    # made up: phone numbers and an address for the test
    rows = [(i, f"Call +1 (212) 555-{1000 + i} now. Or write to a{i}.b@mail.example.com today.") for i in range(60)]
    rows += [(100, "Call +12125550199 now, I said 12125550199 and not before 7 or 8."), (101, None), (102, "Nothing here.")]
    got = {r.doc_id: r for r in personal_data.personal_data(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert (got[3].n_phone, got[3].n_email, got[3].n_ip, got[3].n_card) == (1, 1, 0, 0)
    assert got[100].masked == "Call <PHONE> now, I said <PHONE> and not before 7 or 8."
    assert (got[101].spans, got[101].masked, got[102].masked) == ("", "", "Nothing here.")


def test_repeated_numbers_are_found_however_they_are_spaced(spark):
    # made up: phone numbers for the test
    rows = [(i, f"Call +1 (212) 555-{1000 + i} now. We open at 9 and close at 17 on 12 days.") for i in range(60)]
    rows += [(100, "Call +44 20 7946 0958 today. In London 020 7946 0958 is enough, for 12 people."),
             (101, "Call +1 (212) 555-0199 today. Here 212-555-0199 is enough, not 212-555-7777."),
             (102, "In London 020 7946 0958 is enough. From abroad it is +44 20 7946 0958 instead.")]
    got = {r.doc_id: r.masked for r in personal_data.personal_data(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert got[100] == "Call <PHONE> today. In London <PHONE> is enough, for 12 people."
    assert got[101] == "Call <PHONE> today. Here <PHONE> is enough, not 212-555-7777."
    assert got[102] == "In London <PHONE> is enough. From abroad it is <PHONE> instead."


def test_token_ids_equal_the_libraries(spark, large_dir):
    texts = [r.text for r in documents(spark, large_dir).limit(200).collect()]
    texts += ["", " a  b ", "x\n\ny\t", "日本語 😀 <|endoftext|>", "it's 12ab", "y" * 5000]
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    plain.encode_special_tokens = True
    own = packing.byte_bpe(packing.tokenizer_definition())
    assert [own.encode_ordinary(t) for t in texts] == [e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]
    model = pieces.model_file()
    original = SentencePieceProcessor(model_proto=model)
    rows = pieces.encoded(spark.createDataFrame([(t,) for t in texts], "text string"), model).collect()
    assert [r.ids for r in rows] == original.encode(texts) and all(r.parity and r.restored for r in rows)


def test_added_tokens_in_a_text_are_one_token(spark):
    texts = ["<|endoftext|>", "one <|endoftext|>\n two<|endoftext|><|endoftext|>", "<|endoftext", "<|a|> b", "plain"]
    original = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: (r.length, r.ids_crc32) for r in packing.pieces(docs, packing.tokenizer_definition()).collect()}
    for i, text in enumerate(texts):
        ids = np.array([*original.encode(text, add_special_tokens=False).ids, packing.SEPARATOR_ID], "<u4")
        assert got[i] == (len(ids), zlib.crc32(ids))


def test_packing_places_every_token_once(spark, large_dir):
    rows = packing.packed_documents(documents(spark, large_dir).limit(2000)).collect()
    places: dict[int, list] = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for inside in places.values():
        at = 0
        for offset, length in sorted(inside):
            assert offset == at
            at += length
        assert at <= packing.CAPACITY
    assert len(places) <= 1.002 * sum(r.length for r in rows) / packing.CAPACITY + 1


def test_counted_words_are_not_kept_for_later_tasks():
    batch = pa.RecordBatch.from_arrays([pa.array([0, 1]), pa.array([b"some plain words", b"other words"])], names=["toxic", "text"])
    assert sum(counts.num_rows for counts in toxicity._text_frequencies(iter([batch])))
    assert toxicity.features.cache_info().currsize == 0
