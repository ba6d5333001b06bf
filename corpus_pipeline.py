"""Prepare a document corpus for training: five stages from raw documents to packed token sequences.

Every stage works on all documents that its predecessor kept, and its result is
written to shared storage before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmfunnel.llm.decontamination import benchmark_matches
from crmfunnel.llm.language import UNDETERMINED, language_of, train_profiles
from crmfunnel.llm.near_duplicates import near_duplicate_groups
from crmfunnel.llm.packing import packed_pieces
from crmfunnel.llm.personal_data import redact, train_admission
from crmfunnel.llm.storage import read_table, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any text in a language: null texts and those without a letter."""
    profiles = train_profiles(docs)
    if not profiles.names:
        # No row states its language, so none can be told; texts with a letter stay all the same.
        return docs.filter(F.col("text").cast("string").rlike(r"\p{L}"))
    language = language_of(F.col("text"), profiles)
    return docs.filter(language["lang_pred"] != UNDETERMINED)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest id of each group of near duplicates.

    A repeated row stays once.  Documents without an id cannot be told apart and all stay.
    """
    groups = near_duplicate_groups(docs)
    firsts = groups.filter(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    kept = docs.join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.union(docs.filter(F.col("doc_id").isNull()))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return docs.filter(F.size(benchmark_matches(F.col("text"), read_table(spark, sf_dir, "benchmark"))) == 0)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind and state the new lengths."""
    clean = redact(docs, train_admission(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return packed_pieces(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents table, after all stages."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
