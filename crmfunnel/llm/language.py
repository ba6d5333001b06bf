"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1.  A trigram's vector binds its
letters: their vectors, rotated by the letter's place, are multiplied.  A text
bundles (sums) the vectors of all its trigrams, a language bundles the vectors
of its training texts, and a text takes the language of largest cosine.

The vectors follow from a fixed seed, so every task and every run has the
same ones.  A text that is null or has no letter gets ``und`` with score 0.
Rows without a language train nothing; if no row has one, every text is
``und``.  Texts of any length count whole.  Equal cosines go to the language
that sorts first.  Other columns are neither read nor changed.
"""

from __future__ import annotations

import sys
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crmfunnel.llm.storage import read_table
from crmfunnel.llm.words import slice_bounds

DIMENSIONS = 1024
SYMBOLS = 64
UNDETERMINED = "und"
RESULT = "lang_pred string, score double"


class Profiles(NamedTuple):
    """Language names in ascending order and their unit vectors, one row each."""

    names: list[str]
    vectors: np.ndarray


@cache
def _symbols() -> np.ndarray:
    """Symbol of each code point: 0 for what is no letter, 1 to 26 for a to z, the rest for other letters."""
    table = np.zeros(sys.maxunicode + 1, dtype=np.uint8)
    for code in range(len(table)):
        if (letter := chr(code)).isalpha():
            low = ord(letter.lower()[0])
            table[code] = low - 96 if 97 <= low <= 122 else 27 + low * 2654435761 % 2**32 * (SYMBOLS - 27) // 2**32
    return table


@cache
def _letters() -> np.ndarray:
    """Letter vectors as they stand at each place of a trigram."""
    first = np.random.default_rng(7).choice(np.array([-1, 1], dtype=np.int8), (SYMBOLS, DIMENSIONS))
    return np.stack([np.roll(first, place, axis=1) for place in range(3)])


def text_vectors(texts: list[str | None]) -> np.ndarray:
    """The bundled trigram vectors of the texts; zero for a text without letters."""
    joined = " " + " ".join(t or "" for t in texts) + " "
    symbols = _symbols()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
    ends = np.cumsum([len(t or "") + 1 for t in texts])
    middle = np.flatnonzero(symbols)
    place = symbols.astype(np.int32)
    grams = (place[middle - 1] * SYMBOLS + place[middle]) * SYMBOLS + place[middle + 1]
    row = np.searchsorted(ends, middle)
    present = np.zeros(SYMBOLS**3, dtype=bool)
    present[grams] = True
    distinct = np.flatnonzero(present)
    if not distinct.size:
        return np.zeros((len(texts), DIMENSIONS), dtype=np.float32)
    column = np.cumsum(present) - 1
    counts = np.bincount(row * len(distinct) + column[grams], minlength=len(texts) * len(distinct))
    first, second, third = _letters()
    bound = first[distinct // SYMBOLS**2] * second[distinct // SYMBOLS % SYMBOLS] * third[distinct % SYMBOLS]
    return counts.reshape(len(texts), -1).astype(np.float32) @ bound.astype(np.float32)


def _vector_slices(texts: pa.Array):
    for start, stop in slice_bounds(texts, 1 << 20):
        yield start, text_vectors(texts.slice(start, stop - start).to_pylist())


def train_profiles(docs: DataFrame, most_rows: int = 20_000) -> Profiles:
    """Learn language profiles from the rows of ``docs`` (text, lang) that have a language.

    About ``most_rows`` rows, evenly drawn, are read when there are more.
    """
    labelled = docs.select("text", "lang").filter(F.col("lang").isNotNull())
    share = min(1.0, most_rows / max(1, labelled.count()))
    if share < 1:
        labelled = labelled.sample(fraction=share, seed=1)

    def bundle(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), dtype=object)
            for start, vectors in _vector_slices(batch.column(0)):
                lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
                vectors = vectors / np.maximum(lengths, 1)
                own = langs[start : start + len(vectors)]
                for lang in set(own):
                    sums[lang] = sums.get(lang, 0) + vectors[own == lang].sum(axis=0, dtype=np.float64)
        for lang, total in sums.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang], "vector": [total.tolist()]})

    rows = (
        labelled.mapInArrow(bundle, "lang string, vector array<double>")
        .select("lang", F.posexplode("vector"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("total"))
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("pos", "total")))["total"].alias("vector"))
        .orderBy("lang")
        .collect()
    )
    vectors = np.array([r["vector"] for r in rows], dtype=np.float32).reshape(len(rows), DIMENSIONS)
    return Profiles([r["lang"] for r in rows], vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9))


def classify(profiles: Profiles, texts: pa.Array) -> pa.Array:
    """Language and score of each text."""
    names, scores = [], []
    for _, vectors in _vector_slices(texts):
        lengths = np.linalg.norm(vectors, axis=1)
        if not profiles.names:
            lengths[:] = 0
        cosines = vectors @ profiles.vectors.T / np.maximum(lengths, 1)[:, None] if profiles.names else np.zeros((len(vectors), 1))
        best = np.argmax(cosines, axis=1)
        names += [profiles.names[b] if n else UNDETERMINED for b, n in zip(best, lengths)]
        scores.append(np.where(lengths > 0, np.clip(cosines[np.arange(len(best)), best], 0, 1), 0).astype(np.float64))
    fields = [pa.array(names, pa.string()), pa.array(np.concatenate([*scores, np.zeros(0)]))]
    return pa.StructArray.from_arrays(fields, names=["lang_pred", "score"])


def language_of(text: Column, profiles: Profiles) -> Column:
    """A struct of ``lang_pred`` and ``score`` for a text column."""
    task = partial(classify, profiles)

    def predict(texts: pa.Array) -> pa.Array:
        return task(texts)

    return F.arrow_udf(predict, RESULT)(text.cast("string"))


def predicted_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    profiles = train_profiles(docs.filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), profiles).alias("language")).select(
        "doc_id", "held_out", "language.lang_pred", "language.score"
    )
