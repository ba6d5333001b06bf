"""Small document tables for the tests, with every kind of odd row."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def odd_documents(spark):
    """Made-up rows: nulls everywhere, empty and blank texts, repeated rows and ids, a very long text, clashing columns."""
    words = "the quick brown fox jumps over one lazy dog while seven tired cats watch from a warm red roof".split()
    long_text = " ".join(words[(k * k + k // 7) % len(words)] + str(k % 97) for k in range(60_000))
    plain = " ".join(words)
    rows = [
        (1, plain, "en", "a", len(plain)),
        (1, plain, "en", "a", len(plain)),
        (2, plain + " tonight", None, None, None),
        (3, None, "en", "a", 0),
        (4, "", "fr", "b", 0),
        (5, " \n\t ", "fr", "b", 4),
        (None, plain, "en", "c", 5),
        (None, None, None, None, None),
        (6, long_text, "en", "a", len(long_text)),
        (7, "x" * 300_000, "en", "a", 300_000),
        (8, "12 34 %% !!", "de", "a", 11),
        (9, "Une phrase très courte, écrite à la main pour cet essai.", "fr", "a", 3),
        (9, "The same id with another text, which nothing else repeats.", "en", "a", 3),
    ]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    clashing = ["start", "ids", "score", "spans", "component_id", "node", "keys", "matches", "email", "_cut", "label"]
    return docs.withColumns({name: F.lit("mine") for name in clashing})


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
