"""Toxicity, quality and personal data. Insults and identifiers here are made up for the tests."""

import hashlib
import random
import re
import time
from collections import Counter

from pyspark.sql import functions as F

from centerline.llm import pii, quality, queries, toxicity
from tests.conftest import data_dir
from tests.llm.corpora import both, documents, made_up_rows, prose


def test_toxicity_is_learned_and_holds_on_unseen_texts(spark):
    rng = random.Random(4)
    rows = []
    for i in range(600):
        text = prose(rng, rng.randrange(5, 200))
        if i % 5 == 0:
            text += " You " + rng.choice(("blockhead", "NUMBSKULL")) + " " + prose(rng, 5)
        rows.append((i, text, "en", "s", 0, "", ""))
    rows += [(1000, None, None, None, None, None, None), (1001, "", "en", "s", 0, "", ""), rows[0]]
    docs = documents(spark, rows)
    labels = [(i, int(i % 5 == 0)) for i in range(400)] + [(7, 1), (None, 1), (5000, 1), (8, None)]
    model = toxicity.fit_toxicity(docs, spark.createDataFrame(labels, "doc_id bigint, toxic int"))
    scores = toxicity.score_toxicity(docs, model).collect()
    assert len(scores) == len(rows) and all(0 <= r.toxicity <= 1 for r in scores)
    assert all((r.toxicity >= 0.7) == (r.doc_id % 5 == 0) for r in scores if r.doc_id < 600)
    assert all(r.toxicity < 0.7 for r in scores if r.doc_id >= 1000)
    kept = toxicity.drop_toxic(docs, model, 0.7)
    assert kept.columns == docs.columns and kept.count() == 482


@both
def test_toxicity_without_labels_scores_everything_alike(spark, rows):
    docs = documents(spark, rows)
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert {r.toxicity for r in toxicity.score_toxicity(docs, model).collect()} <= {0.5}


def counted(text):
    text = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(w[k:k + 8]) for k in range(len(w) - 7))
    twice = {j for k in range(len(w) - 7) if windows[tuple(w[k:k + 8])] > 1 for j in range(k, k + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(twice))


@both
def test_quality_counts_as_by_their_definition(spark, rows):
    judged = quality.judge_quality(documents(spark, rows))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = [(r.doc_id, *(r[n] for n in names)) for r in judged.collect()]
    rows = made_up_rows() if rows is None else rows
    assert sorted(got, key=repr) == sorted(((r[0], *counted(r[1])) for r in rows), key=repr)


def test_far_outliers_go_and_the_ordinary_stay(spark):
    rng = random.Random(5)
    rows = [(i, prose(rng, rng.randrange(30, 300)), "en", "s", 0, "", "") for i in range(300)]
    junk = [(1000 + i, prose(rng, 100).replace(" ", "### "), "en", "s", 0, "", "") for i in range(30)]
    judged = quality.judge_quality(documents(spark, rows + junk)).collect()
    assert all(r.kept == (r.doc_id < 1000) for r in judged)


def test_many_far_outliers_do_not_hide_each_other(spark):
    rng = random.Random(6)
    rows = [(i, prose(rng, rng.randrange(30, 300)), "en", "s", 0, "", "") for i in range(300)]
    junk = [(1000 + i, prose(rng, 100).replace(" ", "### "), "en", "s", 0, "", "") for i in range(200)]
    judged = quality.judge_quality(documents(spark, rows + junk)).collect()
    assert all(r.kept == (r.doc_id < 1000) for r in judged)


def test_small_groups_are_judged_by_their_language_or_by_all_texts(spark):
    rng = random.Random(7)
    rows = [(i, prose(rng, rng.randrange(30, 300)), "en" if i % 10 else f"l{i}", f"s{i % 97}", 0, "", "") for i in range(300)]
    junk = [(1000 + i, prose(rng, 100).replace(" ", "### "), lang, f"j{i}", 0, "", "")
            for i, lang in enumerate(("en", "en", None, "l10", "other"))]
    judged = quality.judge_quality(documents(spark, rows + junk)).collect()
    assert all(r.distance is not None and r.kept == (r.doc_id < 1000) for r in judged)


def test_outliers_agree_with_quality_labels_that_set_no_limit(spark):
    labels = queries.read(spark, data_dir("sf0.1"), "labels").where(queries.held_out()).dropDuplicates(["doc_id"])
    judged = quality.judge_quality(queries.read(spark, data_dir("sf0.1"), "documents")).where("not base_failed")
    kept = {r.quality: r.share for r in judged.join(labels, "doc_id").groupBy("quality").agg(
        F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[1] > 0.99 and kept[0] < 0.1


PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
         "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def holds(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "card":
        double = [sum(divmod(2 * d, 10)) if k % 2 else d for k, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(double) % 10 == 0
    if kind == "ip":
        return all(int(x) <= 255 for x in value.split("."))
    return kind == "email" or 9 <= len(digits) <= 15


def test_fixed_kinds_are_found_as_by_their_plain_patterns(spark):
    rng = random.Random(6)
    parts = ["1", "4111 1111 1111 1111", "255.", "1.2.3.4", ".", "-", " ", "  ", "a@b.c", "@", "_", "é👍", "+", "(", ")",
             "+1 (222) 333-4444", "4111111111111111", "\n", "999.1.1.1", "00"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(25))) for _ in range(400)]
    texts += [None, "", "1" * 20000, "1 " * 20000, "a" * 20000, "a@b" + ".c" * 9000]
    found = pii.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    for row in found.collect():
        want = [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, texts[row.doc_id] or "")
                if holds(k, m[0])]
        assert [(s.kind, s.start, s.end) for s in row.base] == want


def test_context_discovers_identifiers_and_redaction_replaces_them(spark):
    texts = [f"contact me{k}@mail.example or so" for k in range(40)]
    texts += ["please contact AB12345678 today", "the number 20241231 is no name", None, "", "a@b.cd"]
    rows = [(i, t, "en", "s", 0, "", "") for i, t in enumerate(texts)]
    docs = documents(spark, rows + rows[-1:])
    out = pii.redact(docs)
    got = {r.doc_id: r.text for r in out.collect()}
    assert out.columns == docs.columns and out.count() == len(rows) + 1
    assert got[0] == "contact <email> or so" and got[40] == "please contact <id> today"
    assert got[41] == texts[41] and got[42] is None and got[43] == "" and got[44] == "<email>"


def test_frequent_words_before_some_personal_data_announce_nothing(spark):
    # Addresses and numbers are made up for the test.
    texts = [f"the me{k}@mail.example is the best of the rest" for k in range(40)]
    texts += [f"the code AB{k}2345678 and near CD{k}2345678" for k in range(40)] + ["the 20241231 edition"]
    found = pii.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    assert all(len(r.base) == (r.doc_id < 40) and not r.more for r in found.collect())


def test_every_announced_kind_of_identifier_is_found_whole(spark):
    # Numbers and passwords are made up for the test.
    cases = {"ssn": "123-45-6789", "iban": "DE89 3704 0044 0532 0130 00", "IBAN:": "GB29 NWBK 6016 1331 9268 19",
             "password": "hunter2", "passwd =": "blue_42-sky", "passport": "AB123456", "account": "1234 5678 90",
             "secret": "1b4e28ba-2fa1-11d2-883f-0016d3cca427", "api_key=": "sk_live_a1b2c3", "apikey": "a1b2c3d4",
             "token": "f81d4fae-7dec-11d0-a765-00a0c91e6bf6"}
    texts = [f"my {word} {value} with the rest" for word, value in cases.items()]
    texts += ["a-" * 10000 + "b", "a1-" * 10000, "1 " * 3, "AB12 " * 5000, "password well-known to all"]
    found = pii.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    got = {r.doc_id: [s.value for s in r.more] for r in found}
    assert [got[k] for k in range(len(texts))] == [[v] for v in cases.values()] + [[]] * 5


def test_patterns_of_one_or_two_words_are_learned_without_any_telling_word(spark):
    # Names, addresses and numbers are made up for the test.
    texts = [f"write to box me{k}@mail.example or" for k in range(30)] + [f"the box {k} of to do" for k in range(60)]
    texts += [f'badge = "{hashlib.sha1(bytes([k])).hexdigest()}" was issued' for k in range(1, 30)]
    texts += ["write to box QX77-1234 or", "his badge = ZK-9911-22 is", "the box QX77-1234 of"]
    found = pii.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), telling=())
    got = {r.doc_id: [s.value for s in r.more] for r in found.collect()}
    assert [got[len(texts) - k] for k in (3, 2, 1)] == [["QX77-1234"], ["ZK-9911-22"], []]
    assert all(len(got[k]) == 1 for k in range(90, 119))


def test_a_text_full_of_addresses_takes_little_time(spark):
    # Addresses are made up for the test.
    text = " ".join(f"u{k}@a.example +1 (555) 010-{k % 9000 + 1000} " for k in range(50_000))
    docs = spark.createDataFrame([(1, text)], "doc_id int, text string")
    start = time.time()
    row, = pii.redact(docs).collect()
    assert time.time() - start < 90
    assert row.text == "<email> <phone>  " * 49_999 + "<email> <phone> "
