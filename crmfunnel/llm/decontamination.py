"""Find benchmark passages in documents by greedy string tiling.

Documents and benchmark items are compared as words, without case and
punctuation.  Words in a row that both share are the seeds.  For each item a
document shares seeds with, the longest common run of unmarked words is found
by running Karp-Rabin hashes and marked in both; that repeats until no run of
the least length is left.  The marked share of the item is its coverage.
Because tiles may lie in any order, a passage whose sentences were moved around
is covered as well as a verbatim one.

Benchmark items travel in blocks of bounded size, and every document is read
where it lies.  A null text and a benchmark item with fewer words than the
least run match nothing; repeated items are each reported; an empty benchmark
or table gives no match; other columns are neither read nor changed.
"""

from __future__ import annotations

from collections import defaultdict, deque
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crmfunnel.llm.storage import read_table
from crmfunnel.llm.words import hash_words, mix, slice_bounds, text_bytes

MATCHES = "array<struct<item_id: long, coverage: double, tiles: int>>"
MATCH_TYPE = pa.list_(pa.struct([("item_id", pa.int64()), ("coverage", pa.float64()), ("tiles", pa.int32())]))
_BASE = 0xD1342543DE82EF95
_PUNCTUATION = np.zeros(256, dtype=bool)
_PUNCTUATION[list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")] = True


class Benchmark(NamedTuple):
    """Items as word hashes, and their seeds in ascending order with the item of each."""

    ids: list[int]
    items: list[np.ndarray]
    seeds: np.ndarray
    owners: np.ndarray


def plain_words(texts: pa.Array) -> list[np.ndarray]:
    """Word hashes of each text, without those of punctuation."""
    data, offsets = text_bytes(texts)
    words, firsts, _, rows = hash_words(data, offsets, split_punctuation=True)
    keep = ~_PUNCTUATION[data[firsts]]
    return np.split(words[keep], np.concatenate([[0], np.cumsum(keep)])[rows[1:-1]])


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """Karp-Rabin hashes of all runs of ``size`` words."""
    if len(words) < size:
        return np.zeros(0, dtype=np.uint64)
    powers = np.full(len(words), _BASE, dtype=np.uint64)
    inverse = np.full(len(words), pow(_BASE, -1, 1 << 64), dtype=np.uint64)
    powers[0] = inverse[0] = 1
    sums = np.cumsum(words * np.multiply.accumulate(powers), dtype=np.uint64)
    runs = sums[size - 1 :].copy()
    runs[1:] -= sums[:-size]
    return mix(runs * np.multiply.accumulate(inverse)[: len(runs)])


def _common(doc: np.ndarray, item: np.ndarray, free_doc: np.ndarray, free_item: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Where ``size`` unmarked words that both have start in the item and the document, each with their hashes."""

    def free(marks: np.ndarray) -> np.ndarray:
        taken = np.concatenate([[0], np.cumsum(~marks)])
        return taken[size:] == taken[:-size]

    in_doc, in_item = windows(doc, size), windows(item, size)
    places = np.flatnonzero(free(free_doc) & np.isin(in_doc, in_item))
    starts = np.flatnonzero(free(free_item))
    starts = starts[np.isin(in_item[starts], in_doc[places])]
    return starts, in_item[starts], places, in_doc[places]


def tile(doc: np.ndarray, item: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Greedy tiles of an item in a document: (place in the item, place in the document, words).

    A run that either repeats many times is tiled in one pass over its places, not over all pairs of them.
    """
    free_doc, free_item = np.ones(len(doc), dtype=bool), np.ones(len(item), dtype=bool)
    tiles, most = [], min(len(doc), len(item))
    while most >= least:
        low, high, found = least, most, None
        while low <= high:  # a common run of some length holds common runs of all smaller ones
            size = (low + high) // 2
            common = _common(doc, item, free_doc, free_item, size)
            if common[0].size:
                found, longest, low = common, size, size + 1
            else:
                high = size - 1
        if found is None:
            break
        left = defaultdict(deque)
        for place, run in zip(found[2].tolist(), found[3].tolist()):
            left[run].append(place)
        for at, run in zip(found[0].tolist(), found[1].tolist()):
            if not free_item[at : at + longest].all():
                continue
            while left[run]:  # a place that is taken by now stays taken
                place = left[run].popleft()
                if free_doc[place : place + longest].all():
                    free_item[at : at + longest] = free_doc[place : place + longest] = False
                    tiles.append((at, place, longest))
                    break
        most = longest
    return tiles


def prepare(ids: list[int], texts: pa.Array, least: int) -> Benchmark:
    """Index benchmark items by their runs of ``least`` words."""
    items = plain_words(texts)
    seeds = [windows(words, least) for words in items]
    every = np.concatenate([*seeds, np.zeros(0, np.uint64)])
    owners = np.repeat(np.arange(len(items)), [len(s) for s in seeds])
    order = np.argsort(every, kind="stable")
    return Benchmark(ids, items, every[order], owners[order])


def find_items(benchmark: Benchmark, texts: pa.Array, least: int, coverage: float) -> pa.Array:
    """For each text the items of which at least the share ``coverage`` is tiled."""
    result = []
    for start, stop in slice_bounds(texts):
        for doc in plain_words(texts.slice(start, stop - start)):
            runs = windows(doc, least)
            left = np.searchsorted(benchmark.seeds, runs)
            hit = np.flatnonzero(benchmark.seeds[np.minimum(left, len(benchmark.seeds) - 1)] == runs) if len(benchmark.seeds) else []
            shared: dict[int, set[int]] = defaultdict(set)
            for seed in np.unique(runs[hit]) if len(hit) else ():
                span = np.searchsorted(benchmark.seeds, [seed, seed + np.uint64(1)])
                for at in range(span[0], span[1]):
                    shared[int(benchmark.owners[at])].add(at)
            matches = []
            for owner in sorted(shared):
                item = benchmark.items[owner]
                if len(shared[owner]) * least < coverage * len(item):
                    continue  # even without overlap these seeds cover too little
                tiles = tile(doc, item, least)
                covered = sum(size for *_, size in tiles) / len(item)
                if covered >= coverage:
                    matches.append({"item_id": benchmark.ids[owner], "coverage": covered, "tiles": len(tiles)})
            result.append(matches)
    return pa.array(result, MATCH_TYPE)


def benchmark_matches(text: Column, benchmark: DataFrame, *, least: int = 5, coverage: float = 0.5, block_bytes: int = 16 << 20) -> Column:
    """The items of ``benchmark`` (item_id, text) that a text column contains, with their coverage.

    ``least`` is the shortest run of words that counts.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1

    def matcher(own: Benchmark) -> Column:
        def match(texts: pa.Array) -> pa.Array:
            return find_items(own, texts, least, coverage)

        return F.arrow_udf(match, MATCHES)(text.cast("string"))

    found = []
    for number in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).toArrow().combine_chunks()
        texts = rows["text"].combine_chunks()
        texts = pa.concat_arrays(texts.chunks) if isinstance(texts, pa.ChunkedArray) else texts
        found.append(matcher(prepare(rows["item_id"].to_pylist(), texts.cast(pa.string()), least)))
    return reduce(lambda a, b: F.concat(a, b), found)


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and how much of it is there."""
    docs, benchmark = (read_table(spark, source_dir, name) for name in ("documents", "benchmark"))
    matches = benchmark_matches(F.col("text"), benchmark)
    return docs.select("doc_id", matches.alias("matches")).select("doc_id", F.inline("matches"))
