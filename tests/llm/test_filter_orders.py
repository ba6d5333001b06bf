"""The filter audit equals removing documents one order at a time."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import permutations

from crmfunnel.llm.filter_orders import count_failures, filter_order_effects, removals
from tests.llm.samples import no_documents, odd_documents

LABELS = "doc_id long, quality int, toxic int, source string"


def _failed(text, has_earlier_copy):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    rules = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": re.search("[#$%&*|]", text) is not None,
        "E": has_earlier_copy,
    }
    return {name for name, fails in rules.items() if fails}


def _one_order_at_a_time(docs, labels):
    first = {}
    for r in docs:
        first[r.text or ""] = min(first.get(r.text or "", r.doc_id), r.doc_id)
    marks = defaultdict(lambda: (0, 0)) | {r.doc_id: (r.quality, r.toxic) for r in labels}
    parts = defaultdict(list)
    for r in docs:
        parts[r.source or ""].append((_failed(r.text or "", first[r.text or ""] < r.doc_id), *marks[r.doc_id]))
    found = {}
    for part, rows in parts.items():
        total = Counter()
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                here = [r for r in left if name in r[0]]
                left = [r for r in left if name not in r[0]]
                total[name] += len(here)
                found[part, "".join(order), step] = [
                    len(left),
                    len(here),
                    sum(name in r[0] for r in rows) - len(here),
                    sum(r[0] == {name} for r in rows),
                    sum(r[1] == 1 for r in here),
                    sum(r[2] == 1 for r in here),
                ]
        for key in [k for k in found if k[0] == part]:
            found[key].append(total[key[1][key[2] - 1]])
    return {key: tuple(row) for key, row in found.items()}


def test_effects_equal_one_order_at_a_time(spark):
    lines = [" ".join(f"w{k * m % 211}" for k in range(260)) for m in (1, 7, 0)]
    texts = [*lines, lines[0], lines[0], lines[0] + " A#", "SHOUTED " * 250, None, "", "a | b", "a | b", lines[1] + " x"]
    rows = [(k, text, None, "ab"[k % 2] if k % 5 else None, 0) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(k, k % 2, k % 3 == 0, "x") for k in range(0, 20, 2)], "doc_id long, quality int, toxic boolean, source string")
    labels = labels.withColumn("toxic", labels.toxic.cast("int"))
    effects = filter_order_effects(count_failures(docs.repartition(3), labels), "ABCDE").collect()
    want = _one_order_at_a_time(docs.collect(), labels.collect())
    assert len(effects) == 3 * 120 * 5
    assert {tuple(r)[:3]: tuple(r)[3:] for r in effects} == want


def test_odd_rows_are_counted(spark):
    docs, labels = odd_documents(spark), spark.createDataFrame([(None, 1, 1, "x"), (1, 1, 0, "x"), (1, 0, 1, "y")], LABELS)
    counts = count_failures(docs, labels).groupBy().sum("documents", "good", "toxic").first()
    assert tuple(counts) == (docs.count(), 2, 2)
    kept = filter_order_effects(count_failures(docs, labels), "ABCDE").filter("step = 5").groupBy("part").agg({"kept": "max"})
    # Every text is too short, but for the very long one, which repeats its words.
    assert {r[0]: r[1] for r in kept.collect()} == {"": 0, "a": 0, "b": 0, "c": 0}
    assert filter_order_effects(count_failures(no_documents(spark), labels), "ABCDE").count() == 0


def test_every_order_removes_a_document_once():
    for filters in (1, 3, 5):
        orders = list(permutations(range(filters)))
        for failed in range(1, 1 << filters):
            steps = [None] * len(orders)
            for step, name, first, length in removals(filters, failed):
                for at in range(first, first + length):
                    assert steps[at] is None and orders[at][step] == name
                    steps[at] = step
            assert steps == [next(s for s, name in enumerate(order) if failed >> name & 1) for order in orders]
