"""The conversation trie equals one built by listing every beginning."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from crmfunnel.llm.conversation_trie import NodeSlots, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def _listed(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for name, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(name)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * words
    for node, names in members.items():
        ends = ",".join(str(c) for c in sorted(names) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        counts = (len(names), len(children[node]), leaves[node], saved[node])
        rows.add((min(names), len(node), parent, *counts, sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("shard_nodes", [30, 400, 500_000])
def test_equals_a_listing_of_all_beginnings(spark, shard_nodes):
    # Made-up chats: a third say exactly the same, others branch off, one is very long.
    rng = random.Random(shard_nodes)
    said = [("user", "hi  there\n"), ("assistant", "hello"), ("user", ""), ("assistant", "x y z"), ("user", "1 2 3")]
    chats = {c: [rng.choice(said) for _ in range(rng.randrange(9))] for c in range(-5, 200)}
    chats |= {c: said[:3] for c in range(200, 300)}
    chats |= {300: said * 100, 301: said * 100, 302: [("user", "word " * 50_000)]}
    turns = [(c, k, *turn) for c, chat in chats.items() for k, turn in enumerate(chat)]
    rng.shuffle(turns)
    table = spark.createDataFrame(turns, SCHEMA).repartition(4)
    names = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    rows = [tuple(r) for r in prefix_trie(table, names, shard_nodes=shard_nodes).collect()]
    want = _listed(chats)
    assert len(rows) == len(want) and set(rows) == want


def test_odd_turns(spark):
    # Made-up chats with missing values, repeated turns and turns without a number or conversation.
    rows = [
        (1, None, None, "first"),
        (1, 2, "user", None),
        (1, 2, "user", None),
        (1, 2, "bot", "before the user"),
        (2, 5, "", "first"),
        (None, 1, "user", "nobody"),
    ]
    turns = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("mine") for c in ("path", "kind", "node", "ends")})
    chats = {1: [("", "first"), ("bot", "before the user"), ("user", ""), ("user", "")], 2: [("", "first")]}
    assert {tuple(r) for r in prefix_trie(turns).collect()} == _listed(chats)
    assert prefix_trie(turns.limit(0)).count() == 0


def test_slots_are_dense_and_checked():
    digests = np.random.default_rng(3).integers(0, 1 << 63, (5_000, 2)).astype(np.uint64)
    digests[:2_000, 0] = 7  # equal in their first half
    table = NodeSlots(digests)
    assert sorted(table.find(digests).tolist()) == list(range(5_000))
    with pytest.raises(ValueError):
        table.find(digests + np.uint64(1))
