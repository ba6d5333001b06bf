"""Near-duplicate groups equal those of comparing all pairs of word sequences."""

from __future__ import annotations

import random
import re

import pytest

from crmfunnel.llm.components import components
from crmfunnel.llm.near_duplicates import near_duplicate_groups, sketches, tile_members
from tests.llm.samples import no_documents, odd_documents


def _shingles(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def _groups(texts):
    sets = {k: _shingles(t) for k, t in texts.items()}
    label = {k: k for k in texts}
    for a in texts:
        for b in texts:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return {k: (len(sets[k]), label[k]) for k in texts}


@pytest.mark.parametrize("part_shingles, exact", [(2_000_000, False), (1_500, False), (2_000_000, True)])
def test_groups_equal_all_pairs(spark, part_shingles, exact):
    # Made-up texts: chains and stars of edited copies of a few bases that share one passage.
    rng = random.Random(part_shingles)
    words = [f"w{k}" for k in range(400)]
    passage = [rng.choice(words) for _ in range(40)]
    texts = {}
    for base in range(12):
        text = [rng.choice(words) for _ in range(rng.choice([3, 12, 60, 250]))] + passage
        for copy in range(rng.choice([1, 4, 25])):
            texts[len(texts)] = " ".join(text).upper() if copy % 5 == 1 else "\n".join(text)
            edited = list(text)
            for _ in range(rng.randrange(1 + len(text) // 25)):
                edited[rng.randrange(len(edited))] = rng.choice(words)
            text = edited if base % 2 else text
            if not base % 2:
                texts[len(texts)] = " ".join(edited)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs, part_shingles, exact).collect()}
    assert found == _groups(texts)


def test_short_texts_of_one_template_do_not_meet(spark):
    # Made-up notices: 14 of their 20 shingles are the same, some notices are repeated with one more word.
    template = " ".join(f"word{k}" for k in range(18))
    texts = {k: f"{template} order {k} of {k * 7} left today {k}" for k in range(600)}
    texts |= {600 + k: texts[k] + " again" for k in range(0, 60, 3)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    sets = sketches(docs).withColumnRenamed("doc_id", "node")
    assert 40 <= tile_members(sets).count() <= 40 * 7
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()} == _groups(texts)


def test_odd_rows(spark):
    rows = near_duplicate_groups(odd_documents(spark)).collect()
    assert len(rows) == 13
    group = {(r.doc_id, r.n_shingles): r.component_id for r in rows}
    assert group[(2, 16)] == 1 and group[(1, 15)] == 1
    assert group[(None, 15)] == 1 and group[(None, 0)] is None
    assert all(group[(k, 0)] == k for k in (3, 4, 5)) and group[(7, 1)] == 7
    assert near_duplicate_groups(no_documents(spark)).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    edges = [(k, k + 1) for k in range(100, 160)] + [(500, k) for k in range(300, 340)] + [(7, 7), (9, 8), (8, 9)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert {found[k] for k in range(100, 161)} == {100}
    assert {found[k] for k in [500, *range(300, 340)]} == {300}
    assert found[9] == found[8] == 8 and 7 not in found
