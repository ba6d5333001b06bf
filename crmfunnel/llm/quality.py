"""Text quality scores from a factorisation machine.

A text's features are its hashed words (square roots of their counts, scaled
to unit length), figures about its structure, and the length its metadata
states.  The machine adds to a linear score the interaction of every pair of
features, through low-rank factors; the sum-of-squares identity gives all
pairs in time linear in the features.

Texts are read whole.  A null or empty text has no words and still gets a
score.  A missing length in the metadata counts as the text's own.  If the
training rows hold one label only, every text gets about that label's share.
Other columns are neither read nor changed.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crmfunnel.llm.storage import read_table
from crmfunnel.llm.words import hash_words, slice_bounds, text_bytes

WORD_FEATURES = 1024
BYTE_GROUPS = [
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"abcdefghijklmnopqrstuvwxyz",
    b"0123456789",
    b".,;:?'\"()-",
    b"!",
    b"|",
    b"\n",
    b"#$%&*+/<=>@[\\]^_`{}~",
    bytes(range(0x80, 0x100)),
]
STRUCTURE_FEATURES = len(BYTE_GROUPS) + 5


class Machine(NamedTuple):
    """Centre and spread of the structure features, and the weights of all features."""

    centre: np.ndarray
    spread: np.ndarray
    bias: float
    linear: np.ndarray
    factors: np.ndarray


def features(texts: pa.Array, lengths: pa.Array) -> np.ndarray:
    """One row of features per text: structure and metadata first, then the hashed words."""
    data, offsets = text_bytes(texts)
    count = len(texts)
    row = np.repeat(np.arange(count), np.diff(offsets))
    group = np.full(256, len(BYTE_GROUPS), dtype=np.int64)
    for k, members in enumerate(BYTE_GROUPS):
        group[list(members)] = k
    part = data[offsets[0] : offsets[-1]]
    kinds = np.bincount(row * (len(BYTE_GROUPS) + 1) + group[part], minlength=count * (len(BYTE_GROUPS) + 1))
    size = np.diff(offsets)
    shares = kinds.reshape(count, -1)[:, :-1] / np.maximum(size, 1)[:, None]

    words, firsts, lasts, starts = hash_words(data, offsets)
    n_words = np.diff(starts)
    owner = np.repeat(np.arange(count), n_words)
    order = np.lexsort((words, owner))
    ordered, owners = words[order], owner[order]
    new = np.ones(len(words), dtype=bool)
    new[1:] = (ordered[1:] != ordered[:-1]) | (owners[1:] != owners[:-1])
    distinct = np.bincount(owners[new], minlength=count)
    letters = np.bincount(owner, weights=lasts - firsts, minlength=count)
    stated = np.array([size[k] if n is None else max(n, 0) for k, n in enumerate(lengths.to_pylist())], dtype=float)
    structure = np.column_stack(
        [
            np.sqrt(shares),
            np.log1p(size),
            np.log1p(stated),
            np.log1p(n_words),
            distinct / np.maximum(n_words, 1),
            letters / np.maximum(n_words, 1) / 10,
        ]
    )
    bins = (words % np.uint64(WORD_FEATURES)).astype(np.int64)
    bag = np.sqrt(np.bincount(owner * WORD_FEATURES + bins, minlength=count * WORD_FEATURES)).reshape(count, -1)
    bag /= np.maximum(np.sqrt(n_words), 1)[:, None]
    return np.concatenate([structure, bag], axis=1).astype(np.float32)


def _standardised(x: np.ndarray, centre: np.ndarray, spread: np.ndarray) -> np.ndarray:
    x = x.copy()
    x[:, :STRUCTURE_FEATURES] = np.clip((x[:, :STRUCTURE_FEATURES] - centre) / spread, -5, 5) / 4
    return x


def _margin(x: np.ndarray, bias: float, linear: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Linear terms plus all pairwise interactions, by the sum-of-squares identity."""
    return bias + x @ linear + ((x @ factors) ** 2 - x**2 @ factors**2).sum(axis=1) / 2


def fit(x: np.ndarray, y: np.ndarray, *, rank: int = 8, steps: int = 600, rate: float = 0.02, decay: float = 1e-4) -> Machine:
    """Fit a machine to rows of features and 0/1 labels by Adam on mini-batches."""
    rng = np.random.default_rng(11)
    if not len(y):
        return Machine(np.zeros(STRUCTURE_FEATURES), np.ones(STRUCTURE_FEATURES), 0.0, np.zeros(x.shape[1]), np.zeros((x.shape[1], rank)))
    centre = x[:, :STRUCTURE_FEATURES].mean(axis=0)
    spread = x[:, :STRUCTURE_FEATURES].std(axis=0) + 1e-3
    x = _standardised(x, centre, spread)
    prior = (y.sum() + 1) / (len(y) + 2)
    weights = [np.array([np.log(prior / (1 - prior))]), np.zeros(x.shape[1]), rng.normal(0, 0.02, (x.shape[1], rank))]
    weights = [w.astype(np.float32) for w in weights]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        pick = rng.integers(0, len(y), 512)
        rows = x[pick]
        slope = 1 / (1 + np.exp(-_margin(rows, weights[0][0], weights[1], weights[2]))) - y[pick]
        slope = (slope / len(pick)).astype(np.float32)
        sums = rows @ weights[2]
        grads = [
            np.array([slope.sum()]),
            rows.T @ slope + decay * weights[1],
            rows.T @ (slope[:, None] * sums) - (rows**2).T @ slope[:, None] * weights[2] + decay * weights[2],
        ]
        for k, grad in enumerate(grads):
            means[k] = 0.9 * means[k] + 0.1 * grad
            squares[k] = 0.999 * squares[k] + 0.001 * grad**2
            speed = rate * (1 - step / (steps + 1)) / (np.sqrt(squares[k] / (1 - 0.999**step)) + 1e-7)
            weights[k] = weights[k] - speed * means[k] / (1 - 0.9**step)
    return Machine(centre, spread, float(weights[0][0]), weights[1].astype(np.float32), weights[2].astype(np.float32))


def train_quality(docs: DataFrame, most_rows: int = 10_000) -> Machine:
    """Fit a machine to the rows of ``docs`` (text, n_chars, quality) that have a quality of 0 or 1.

    About ``most_rows`` rows, evenly drawn, are read when there are more.
    """
    labelled = docs.select(
        F.col("text").cast("string").alias("text"), F.col("n_chars").cast("long").alias("n_chars"), F.col("quality").cast("int").alias("quality")
    ).filter(F.col("quality").isin(0, 1))
    share = min(1.0, most_rows / max(1, labelled.count()))
    if share < 1:
        labelled = labelled.sample(fraction=share, seed=3)

    def describe(batches):
        for batch in batches:
            for start, stop in slice_bounds(batch.column(0)):
                part = batch.slice(start, stop - start)
                rows = features(part.column(0), part.column(1)).astype(np.float16)
                yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in rows], pa.binary()), part.column(2)], names=["x", "y"])

    rows = labelled.mapInArrow(describe, "x binary, y int").toArrow()
    x = np.frombuffer(b"".join(rows["x"].to_pylist()), dtype=np.float16).astype(np.float32)
    return fit(x.reshape(-1, STRUCTURE_FEATURES + WORD_FEATURES), rows["y"].to_numpy().astype(np.float32))


def score_texts(machine: Machine, texts: pa.Array, lengths: pa.Array) -> pa.Array:
    """The probability of good quality of each text."""
    scores = [np.zeros(0)]
    for start, stop in slice_bounds(texts, 1 << 20):
        x = _standardised(features(texts.slice(start, stop - start), lengths.slice(start, stop - start)), machine.centre, machine.spread)
        scores.append(1 / (1 + np.exp(-np.clip(_margin(x, machine.bias, machine.linear, machine.factors), -30, 30).astype(np.float64))))
    return pa.array(np.concatenate(scores))


def quality_of(text: Column, n_chars: Column, machine: Machine) -> Column:
    """The quality score of a text column, from 0 to 1."""
    task = partial(score_texts, machine)

    def score(texts: pa.Array, lengths: pa.Array) -> pa.Array:
        return task(texts, lengths)

    return F.arrow_udf(score, "double")(text.cast("string"), n_chars.cast("long"))


def scored_quality(spark: SparkSession, source_dir: str, most_rows: int = 10_000) -> DataFrame:
    """The quality of every document, learned from the labels of two thirds of them."""
    docs, labels = (read_table(spark, source_dir, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    known = labels.filter(~held_out & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    # Drawing the labels first bounds their number, so that they can go to the texts instead of moving these.
    drawn = known.sample(fraction=min(1.0, most_rows / max(1, known.count())), seed=3)
    machine = train_quality(docs.select("doc_id", "text", "n_chars").join(F.broadcast(drawn), "doc_id"), 2 * most_rows)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_of(F.col("text"), F.col("n_chars"), machine).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
