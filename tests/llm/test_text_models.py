"""Language, quality, benchmark and personal-data operators on held-out and planted cases."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from crmfunnel.llm import personal_data as P
from crmfunnel.llm.decontamination import benchmark_matches, tile
from crmfunnel.llm.language import text_vectors, language_of, predicted_languages, train_profiles
from crmfunnel.llm.quality import quality_of, scored_quality, train_quality
from tests.llm.samples import no_documents, odd_documents


def test_language_of_held_out_documents(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "lang")
    rows = predicted_languages(spark, mid_dir).join(docs, "doc_id").filter("held_out AND lang IS NOT NULL").collect()
    assert len(rows) > 100 and np.mean([r.lang == r.lang_pred for r in rows]) > 0.98


def test_language_of_odd_rows(spark):
    docs = odd_documents(spark)
    result = docs.select("doc_id", "text", language_of(F.col("text"), train_profiles(docs)).alias("l")).collect()
    for r in result:
        lettered = any(c.isalpha() for c in r.text or "")
        assert (r.l.lang_pred == "und") != lettered and 0 <= r.l.score <= 1
    untrained = language_of(F.col("text"), train_profiles(no_documents(spark)))
    assert {r.l.lang_pred for r in docs.select(untrained.alias("l")).collect()} == {"und"}


def test_letters_of_every_plane_count():
    vectors = text_vectors(["\U00030000\U00030001", "\U0001f600 1 \u0660", None, "\u4e00", "\U0001d400"])
    assert (vectors != 0).any(axis=1).tolist() == [True, False, False, True, True]


def test_quality_of_held_out_documents(spark, mid_dir):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    rows = scored_quality(spark, mid_dir).join(labels, "doc_id").filter("held_out AND quality IS NOT NULL").collect()
    good = np.array([r.score for r in rows if r.quality == 1])
    bad = np.array([r.score for r in rows if r.quality == 0])
    assert (good[:, None] > bad).mean() > 0.95


def test_quality_of_odd_rows(spark):
    docs = odd_documents(spark)
    for known in (docs.withColumn("quality", F.lit(1)), no_documents(spark).withColumn("quality", F.lit(0))):
        scores = [r[0] for r in docs.select(quality_of(F.col("text"), F.col("n_chars"), train_quality(known))).collect()]
        assert len(scores) == 13 and all(0 <= s <= 1 for s in scores)


def test_reordered_benchmark_passages_are_found(spark):
    # Made-up benchmark items and documents that hold them whole, reordered, in part, or not at all.
    first = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    second = "one two three four five six seven eight nine ten"
    items = spark.createDataFrame([(1, f"{first}. {second}!"), (2, "too short"), (3, None)], "item_id long, text string")
    noise = " ".join(f"n{k}" for k in range(200))
    docs = [
        (1, f"{noise} {first} {second} {noise}"),
        (2, f"{second.upper()}, {noise} ({first})"),
        (3, f"{noise} alpha beta gamma delta epsilon {noise}"),
        (4, f"{first} {first} {first}"),
        (5, None),
        (6, "too short"),
    ]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    matched = lambda d, b, **k: {
        r.doc_id: [(m.item_id, m.coverage, m.tiles) for m in r.m]
        for r in d.select("doc_id", benchmark_matches(F.col("text"), b, **k).alias("m")).collect()
    }
    want = {1: [(1, 1.0, 1)], 2: [(1, 1.0, 2)], 3: [], 4: [(1, 0.5, 1)], 5: [], 6: []}
    assert matched(docs, items) == want
    assert matched(docs, items, block_bytes=20) == want
    assert set(map(str, matched(odd_documents(spark), items.limit(0)).values())) == {"[]"}


def test_repeated_words_are_tiled_in_one_pass():
    # One word repeated: every place of the item fits every place of the document.
    word, other = np.uint64(7), np.uint64(9)
    doc, item = np.full(1_000_000, word), np.full(2_000, word)
    assert tile(doc, item, 5) == [(0, 0, 2_000)]
    parts = np.concatenate([np.append(np.full(8, word), other + np.uint64(k)) for k in range(20_000)])
    assert [(at, size) for at, _, size in tile(parts, np.full(803, word), 5)] == [(8 * k, 8) for k in range(100)]


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _plain_spans(text, kind):
    for m in re.finditer(PLAIN[kind], text or ""):
        digits = re.sub("[^0-9]", "", m[0])
        doubled = sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits)))
        valid = {
            "email": True,
            "ip": all(int(n) <= 255 for n in m[0].split(".")) if kind == "ip" else False,
            "card": 16 <= len(digits) <= 19 and doubled % 10 == 0,
            "phone": 8 <= len(digits) <= 15,
        }
        if valid[kind]:
            yield m.start(), m.end()


# Made-up addresses and numbers in hard surroundings.
HARD = [
    "a@b.c_d@e.f x@y a@b@c.d.",
    "1.2.3.4.5.6.7.8 999.1.1.1 0255.1.1.01",
    "+1 (45) 4--- +12345678 +1+2 é4111 1111 1111 1111😀+49 30 1234567",
    "9" * 30_000 + " " + " ".join("1" * 20_000),
    "a.b@c.d " * 3_000,
    "x" * 3_000 + "@",
    "",
    None,
]


def test_strict_spans_equal_plain_patterns(spark, small_dir):
    texts = [*HARD, *[r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    for row in P.find_spans(docs, "0" * P.COMBINATIONS).collect():
        for kind in P.KINDS:
            assert [tuple(s) for s in row[f"base_{kind}"]] == list(_plain_spans(texts[row.doc_id], kind)), (row.doc_id, kind)
            assert not row[f"added_{kind}"]


def test_trained_proposals_and_redaction(spark):
    # Made-up contacts: most are well formed, one address is obfuscated.
    people = [(k, f"Please mail to p{k}@mail{k % 7}.example.com or call +1 (555) 010-{1000 + k} now") for k in range(300)]
    people.append((300, "Please mail to joe (at) mail1 (dot) example (dot) com or wait"))
    docs = spark.createDataFrame(people, "doc_id long, text string").withColumn("_cut", F.lit("mine"))
    admission = P.train_admission(docs)
    clean = {r.doc_id: r for r in P.redact(docs, admission).collect()}
    assert clean[5].text == "Please mail to [email] or call [phone] now" and clean[5]["_cut"] == "mine"
    assert clean[300].text == "Please mail to [email] or wait"
    assert P.redact(odd_documents(spark), P.train_admission(no_documents(spark))).count() == 13


@pytest.mark.parametrize("n_national", [1, 100, 400])
def test_forms_count_however_common_they_are(spark, n_national):
    # Made-up contacts in two notations, a made-up card number with dots, and numbers that are no personal data.
    texts = [f"Please call +1 (555) 010-{1000 + k} now" for k in range(200)]
    texts += [f"Please call (555) 010-{1000 + k} now" for k in range(n_national)]
    texts += ["Paid with 4111.1111.1111.1111 today"] * 3
    other = [f"Order {10**15 + 7 * k} of 01.02.2024 10:30, {k % 9 + 1},234,567,890 pieces, 0.{k + 10**8} each" for k in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts + other)), "doc_id long, text string")
    clean = [r.text for r in P.redact(docs, P.train_admission(docs)).orderBy("doc_id").collect()]
    assert set(clean[: 200 + n_national]) == {"Please call [phone] now"}
    assert set(clean[200 + n_national : len(texts)]) == {"Paid with [card] today"}
    assert all((text == was) != any(_plain_spans(was, "card")) for text, was in zip(clean[len(texts) :], other))


def test_overlapping_spans_are_replaced_whole(spark):
    # Made-up numbers and addresses of which more than one pattern takes a part, and long texts with many of them.
    cases = {
        "Call +33.1.42.68.53.00 today": "Call [phone] today",
        "é😀 4111 1111 1111 1111 and 10.0.0.1@a.example, 10.0.0.1": "é😀 [card] and [email], [ip]",
        "+1 (826) 555-4081 190.137.223.204": "[phone] [ip]",
        "10.0.0.1 4111 1111 1111 1111": "[ip] [card]",
        "é😀 a.b@c.d\n" * 3_000: "é😀 [email]\n" * 3_000,
        "x" * 1_024 + " 10.0.0.1": "x" * 1_024 + " [ip]",
        "10.0.0.1 " + "y" * 5_000: "[ip] " + "y" * 5_000,
        "": "",
        None: None,
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    clean = P.redact(docs, "0" * P.COMBINATIONS).orderBy("doc_id").collect()
    assert [r.text for r in clean] == list(cases.values())


@pytest.mark.parametrize("digits,valid", [("4111111111111111", True), ("4111111111111112", False), ("0", True)])
def test_check_digit(spark, digits, valid):
    assert spark.range(1).select(P.luhn(F.lit(digits))).first()[0] is valid
