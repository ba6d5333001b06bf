"""What each corpus filter removes, in every order the filters could run in.

A document is described by the set of filters it fails.  Whatever the order, it
is removed by the first filter of that set.  The orders are numbered
lexicographically, so all orders that begin with the same letters are
neighbours: a document fails at a given step with a given filter in a few whole
intervals of numbers.  Its count is added where such an interval starts,
subtracted where it ends, and one running sum over the numbers gives every
order's totals at once.

The texts are read once and only counts per part and set of filters reach that
sum, at most 32 of them for a part.  Copies are found by hash groups that are
counted before they are shuffled, so a text that a third of all documents share
is as cheap as any other.
"""

from __future__ import annotations

from functools import cache
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmfunnel.llm.storage import read_table

EFFECTS = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)
COUNTED = ("documents", "good", "toxic")


@cache
def removals(filters: int, failed: int) -> tuple[tuple[int, int, int, int], ...]:
    """Where a document that fails the filters of the bit set ``failed`` goes: (step, filter, first order, orders).

    Steps and filters count from 0.  The orders that start with given letters
    are ``orders`` neighbours from number ``first order`` on.
    """
    found = []

    def begin(step: int, first: int, rest: tuple[int, ...]) -> None:
        orders = factorial(len(rest) - 1)
        for place, letter in enumerate(rest):
            if failed >> letter & 1:
                found.append((step, letter, first + place * orders, orders))
            elif len(rest) > 1:
                begin(step + 1, first + place * orders, rest[:place] + rest[place + 1 :])

    if failed:
        begin(0, 0, tuple(range(filters)))
    return tuple(found)


def effects_of_orders(counts: np.ndarray, filters: int) -> dict[str, np.ndarray]:
    """Totals by (order, step), from ``counts`` by (set of failed filters, counted thing)."""
    orders = np.array(list(permutations(range(filters))))
    ends = np.zeros((counts.shape[1], filters, len(orders) + 1), dtype=np.int64)
    for failed in np.flatnonzero(counts.any(axis=1)).tolist():
        for step, _, first, length in removals(filters, failed):
            ends[:, step, first] += counts[failed]
            ends[:, step, first + length] -= counts[failed]
    removed, *lost = np.cumsum(ends, axis=2)[:, :, :-1].transpose(0, 2, 1)
    documents = counts[:, 0]
    sets = np.arange(len(documents))
    fails = np.array([documents[sets >> letter & 1 == 1].sum() for letter in range(filters)])
    alone = documents[1 << np.arange(filters)]
    shapley = np.bincount(orders.ravel(), weights=removed.ravel(), minlength=filters).astype(np.int64)
    return {
        "kept": documents.sum() - np.cumsum(removed, axis=1),
        "removed": removed,
        "redundant": fails[orders] - removed,
        "unique_fails": alone[orders],
        **dict(zip(("good_lost", "toxic_lost"), lost)),
        "shapley": shapley[orders],
    }


def filter_order_effects(failures: DataFrame, names: str) -> DataFrame:
    """One row per part, order of the filters ``names`` and step, zeros included.

    ``failures`` has the columns ``part``, ``failed`` (a bit set, the lowest bit
    for the first name) and the counts ``documents``, ``good`` and ``toxic``.
    """

    def effects(rows: pa.Table) -> pa.Table:
        counts = np.zeros((1 << len(names), len(COUNTED)), dtype=np.int64)
        for at, column in enumerate(COUNTED):
            np.add.at(counts[:, at], rows["failed"].to_numpy(), rows[column].to_numpy())
        totals = effects_of_orders(counts, len(names))
        orders = ["".join(order) for order in permutations(names)]
        columns = {
            "part": pa.array([rows["part"][0].as_py()] * len(orders) * len(names), pa.string()),
            "filter_order": pa.array(np.repeat(orders, len(names)), pa.string()),
            "step": pa.array(np.tile(np.arange(1, len(names) + 1), len(orders)), pa.int32()),
        }
        return pa.table(columns | {name: pa.array(total.ravel(), pa.int64()) for name, total in totals.items()})

    return failures.groupBy("part").applyInArrow(effects, EFFECTS)


def text_faults(text: Column) -> Column:
    """Bit set of the faults a text has by itself.

    1: under 200 words; 2: less than half of the words are distinct; 4: more
    than 2 % of the characters are capitals A-Z; 8: holds one of ``#$%&*|``.
    """
    words = F.array_remove(F.split(text, r"[ \t-\r]+"), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    faults = [
        F.size(words) < 200,
        2 * F.size(F.array_distinct(words)) < F.size(words),
        100 * capitals > 2 * F.length(text),
        text.rlike(r"[#$%&*|]"),
    ]
    return sum((F.when(fault, 1 << bit).otherwise(0) for bit, fault in enumerate(faults)), F.lit(0))


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part (their ``source``) and set of failed filters, with how many are good and toxic.

    The fifth filter fails documents whose text an earlier ``doc_id`` has, in
    any part.  Null texts count as empty, a null source as ``''``.  Of rows
    that repeat an id and its text, one counts as the first; rows without an id
    come last and have no label.  Of several labels of a document the highest
    counts.  No documents give no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    facts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("source", F.lit("")).alias("part"),
        text_faults(text).alias("faults"),
        F.xxhash64(text).alias("hash"),
        F.xxhash64(F.lit(1), text).alias("hash2"),
    )
    marks = labels.groupBy("doc_id").agg(
        (F.max("quality") == 1).cast("long").alias("good"), (F.max("toxic") == 1).cast("long").alias("toxic")
    )
    marked = facts.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    # Equal texts collapse to one row per part and label before they meet.
    copies = marked.groupBy("hash", "hash2", "part", "faults", "good", "toxic").agg(
        F.count(F.lit(1)).alias("documents"),
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id")).alias("first"),
    )
    same_text = Window.partitionBy("hash", "hash2").orderBy("first", "part", "faults", "good", "toxic")
    originals = F.when(F.row_number().over(same_text) == 1, 1).otherwise(0).cast("long")
    split = F.array(
        F.struct(F.col("faults").alias("failed"), F.col("originals").alias("n")),
        F.struct((F.col("faults") + 16).alias("failed"), (F.col("documents") - F.col("originals")).alias("n")),
    )
    return (
        copies.withColumn("originals", originals)
        .select("part", "good", "toxic", F.inline(split))
        .groupBy("part", "failed")
        .agg(
            F.sum("n").alias("documents"),
            F.sum(F.col("n") * F.col("good")).alias("good"),
            F.sum(F.col("n") * F.col("toxic")).alias("toxic"),
        )
    )


def filter_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Effects of five filters on all documents, per source, in each of their 120 orders."""
    failures = count_failures(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))
    return filter_order_effects(failures, "ABCDE")
