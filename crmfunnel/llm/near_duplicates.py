"""Groups of near-duplicate documents by an n-gram Jaccard join.

A document is its set of distinct five-word shingles (fewer words are one
shingle), held as sorted 64-bit hashes.  Two documents link when at least 75 %
of the shingles that either has are in both.

Equal sets are joined first and go on as one.  Each set then publishes its 32
smallest hashes, which are all that a short set has.  Two sets that link share
many of them: three quarters of a short set's, and at least a quarter of a
longer one's but for a chance below one in a billion.  So some shared hash is
left when each set gives up so many of its most frequent ones, and sets meet in
tiles only behind the rarer hashes that they keep.  Short texts that share a
template, but less than three quarters, have enough words of their own and never
meet.  With ``exact``, longer sets publish and keep a quarter of their hashes,
of which two that link always share one.

In a tile, sets are compared within neighbouring size bands only.  Every set
has a bitmap of hashed bits; bits that one bitmap has and the other lacks bound
the overlap from above, and only pairs that the bound lets through are
intersected exactly.  Pairs that are already connected are skipped.

A tile larger than a task should hold is dealt out in parts, each of which also
gets the tile's smallest set.  Sets that are not connected with it by then are
the only ones left to compare with the other parts.

Documents without words have no shingle and link with nothing.  Rows that
repeat an id are judged by their own texts.  A row without an id takes the
component of its equals, or none.  Texts of any length count whole; other
columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmfunnel.llm.components import components
from crmfunnel.llm.storage import read_table, stored
from crmfunnel.llm.words import hash_words, mix, row_slices, shingle_set, text_bytes

KEYS = 32
# Sets up to this size publish all their hashes, and so does every set that may link with them.
SHORT = KEYS * 75 // 100
SKETCH = "doc_id long, n_shingles long, mark1 long, mark2 long, keys array<long>"
LINKS = "a long, b long"


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted shingle hashes of each text."""
    words, _, _, rows = hash_words(*text_bytes(texts))
    return [shingle_set(words[a:b]) for a, b in zip(rows[:-1], rows[1:])]


def fingerprint(shingles: np.ndarray) -> tuple[int, int]:
    """Two numbers that together tell one set from any other."""
    sums = [int(mix(shingles ^ np.uint64(salt)).sum(dtype=np.uint64)) for salt in (0x5BD1E995, 0x1B873593)]
    return tuple(s - (1 << 64) if s >> 63 else s for s in sums)


def sketches(docs: DataFrame, exact: bool = False) -> DataFrame:
    """Each document's set size, fingerprint and smallest hashes."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, "text"):
                sets = shingle_sets(part.column(1))
                marks = [fingerprint(s) for s in sets]
                keys = [s[: max(KEYS, len(s) // 4 + 1) if exact else KEYS].view(np.int64) for s in sets]
                offsets = np.cumsum([0, *map(len, keys)]).astype(np.int32)
                columns = [
                    part.column(0),
                    pa.array(list(map(len, sets)), pa.int64()),
                    pa.array([m[0] for m in marks], pa.int64()),
                    pa.array([m[1] for m in marks], pa.int64()),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(keys))),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=[f.split()[0] for f in SKETCH.split(", ")])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(sketch, SKETCH)


def enough(overlap: np.ndarray | int, one: np.ndarray | int, other: np.ndarray | int):
    """Whether an overlap of two set sizes is at least 75 % of the union."""
    return 100 * overlap >= 75 * (one + other - overlap)


def bitmaps(sets: list[np.ndarray], width: int) -> np.ndarray:
    """One row of ``width`` bits per set, as 64-bit words."""
    bits = np.zeros((len(sets), width), dtype=bool)
    for row, shingles in zip(bits, sets):
        row[(shingles >> np.uint64(20)) % np.uint64(width)] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def link_tile(sets: list[np.ndarray], groups: np.ndarray) -> np.ndarray:
    """Connect the sets of a tile: the group of each afterwards.

    Sets with equal ``groups`` are known to be connected and never compared.
    """
    groups = groups.copy()
    sizes = np.array([len(s) for s in sets])
    bands = np.floor(np.log(sizes) / np.log(4 / 3) + 1e-9).astype(int)
    order = np.lexsort((np.arange(len(sets)), sizes))
    for band in np.unique(bands):
        here = order[(bands[order] == band) | (bands[order] == band + 1)]
        if len(here) < 2 or (groups[here] == groups[here[0]]).all():
            continue
        width = max(256, 1 << int(sizes[here].max()).bit_length())
        maps, size = bitmaps([sets[k] for k in here], width), sizes[here]
        for at in range(int((bands[here] == band).sum())):
            last = np.searchsorted(size, size[at] * 100 // 75, side="right")
            others = at + 1 + np.flatnonzero(groups[here[at + 1 : last]] != groups[here[at]])
            if not others.size:
                continue
            lacking = np.bitwise_count(maps[at] & ~maps[others]).sum(axis=1, dtype=np.int64)
            extra = np.bitwise_count(maps[others] & ~maps[at]).sum(axis=1, dtype=np.int64)
            bound = np.minimum(size[at] - lacking, size[others] - extra)
            mine = sets[here[at]]
            for other in others[enough(bound, size[at], size[others])].tolist():
                if groups[here[other]] == groups[here[at]]:
                    continue
                theirs = sets[here[other]]
                place = np.minimum(np.searchsorted(theirs, mine), len(theirs) - 1)
                if enough(int((theirs[place] == mine).sum()), len(mine), len(theirs)):
                    groups[groups == groups[here[other]]] = groups[here[at]]
    return groups


def _compare(members: DataFrame, docs: DataFrame, keys: list[str]) -> DataFrame:
    """Links found among the members (node, mark1, known group) of each tile named by ``keys``."""

    def compare(tile: pa.Table) -> pa.Table:
        tile = tile.combine_chunks()
        sets = shingle_sets(tile["text"].chunk(0))
        own = [k for k, (s, m) in enumerate(zip(sets, tile["mark1"].to_pylist())) if len(s) and fingerprint(s)[0] == m]
        node, known = tile["node"].to_numpy()[own], tile["known"].to_numpy()[own]
        _, before = np.unique(known, return_inverse=True)
        after = link_tile([sets[k] for k in own], before) if len(own) > 1 else before
        names, first = np.unique(after, return_inverse=True)
        smallest = np.full(len(names), np.iinfo(np.int64).max)
        np.minimum.at(smallest, first, node)
        new = smallest[first] != node
        return pa.table({"a": node[new], "b": smallest[first][new]})

    texts = docs.select(F.col("doc_id").cast("long").alias("node"), F.col("text").cast("string").alias("text"))
    return members.join(texts, "node").select(*keys, "node", "mark1", "known", "text").groupBy(*keys).applyInArrow(compare, LINKS)


def tile_members(sets: DataFrame, exact: bool = False) -> DataFrame:
    """The tiles in which ``sets`` (node, mark1, n_shingles, keys) meet: a row per set and tile."""
    columns = ["node", "mark1", "n_shingles", "published"]
    postings = sets.withColumn("published", F.size("keys")).select(*columns, F.explode("keys").alias("key"))
    counts = postings.groupBy("key").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    by_rarity = F.sort_array(F.collect_list(F.struct("_n", "key")))
    shared = postings.join(stored(counts, "shared-keys"), "key").groupBy(*columns).agg(by_rarity.alias("shared"))
    # A link shares at least so many of the published hashes, so one of them is left without the most frequent ones.
    longer = F.lit(1) if exact else F.floor(F.col("published") / 4)
    common = F.when(F.col("n_shingles") <= SHORT, F.ceil(F.col("n_shingles") * 75 / 100)).otherwise(longer)
    given_up = F.greatest(common, F.lit(1)) - 1
    kept = F.slice("shared", 1, F.greatest(F.size("shared") - given_up, F.lit(0)).cast("int"))
    rare = stored(shared.select("node", "mark1", "n_shingles", F.explode(kept["key"]).alias("key")), "rare-keys")
    tiles = rare.groupBy("key").agg(F.count(F.lit(1)).alias("_n"), F.min("node").alias("tile")).filter(F.col("_n") > 1)
    return rare.join(tiles.drop("_n"), "key").select("node", "mark1", "n_shingles", "tile").distinct()


def near_duplicate_links(sets: DataFrame, docs: DataFrame, part_shingles: int = 2_000_000, exact: bool = False) -> DataFrame:
    """Links that connect all near-duplicate ``sets`` (node, n_shingles, mark1, keys).

    A part of a tile holds about ``part_shingles`` shingles.
    """
    members = stored(tile_members(sets, exact), "tile-members")
    tiles = members.groupBy("tile").agg(F.count(F.lit(1)).alias("_n"), F.sum("n_shingles").alias("_size"), F.min(F.struct("node", "mark1")).alias("first"))
    tiles = stored(tiles.filter(F.col("_n") > 1).select("tile", "first", F.ceil(F.col("_size") / part_shingles).alias("parts")), "tiles")
    placed = members.join(tiles, "tile").withColumn("part", F.pmod(F.xxhash64("node", "mark1"), F.col("parts")))
    smallest = tiles.filter("parts > 1").select("tile", "first.node", "first.mark1", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    dealt = placed.select("tile", "part", "node", "mark1").union(smallest.select("tile", "part", "node", "mark1")).distinct()
    links = stored(_compare(dealt.withColumn("known", F.xxhash64("node", "mark1")), docs, ["tile", "part"]), "links")

    # What the parts of a large tile have not connected with its first set still has to meet the other parts.
    large = stored(placed.filter("parts > 1").select("tile", "part", "parts", "node", "mark1", "n_shingles", F.col("first.node").alias("first")), "large-tiles")
    if large.isEmpty():
        return links
    group = components(links)
    grouped = large.join(group, "node", "left").withColumn("known", F.coalesce("component", "node")).drop("component")
    firsts = group.select(F.col("node").alias("first"), F.col("component").alias("_first"))
    grouped = stored(grouped.join(firsts, "first", "left").withColumn("_first", F.coalesce("_first", "first")), "large-tiles")
    strays = grouped.filter(F.col("known") != F.col("_first"))
    blocks = strays.groupBy("tile").agg(F.ceil(F.sum("n_shingles") / part_shingles).alias("blocks"))
    blocks = stored(blocks, "stray-blocks")
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    stray = strays.join(blocks, "tile").withColumn("block", F.pmod(F.xxhash64("mark1", "node"), F.col("blocks"))).withColumn("part", every("parts"))
    rest = grouped.join(blocks, "tile").withColumn("block", every("blocks"))
    columns = ["tile", "part", "block", "node", "mark1", "known"]
    met = stray.select(columns).union(rest.select(columns)).distinct()
    return links.union(stored(_compare(met, docs, ["tile", "part", "block"]), "links"))


def near_duplicate_groups(docs: DataFrame, part_shingles: int = 2_000_000, exact: bool = False) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id among a document's near duplicates."""
    sketched = stored(sketches(docs, exact), "sketches")
    mark = ["n_shingles", "mark1", "mark2"]
    classes = sketched.filter("n_shingles > 0").groupBy(mark).agg(F.min("doc_id").alias("node"), F.first("keys").alias("keys"))
    classes = stored(classes.filter("node is not null"), "classes")
    linked = components(near_duplicate_links(classes, docs, part_shingles, exact))
    named = classes.join(linked, "node", "left").select(*mark, F.coalesce("component", "node").alias("component_id"))
    return (
        sketched.drop("keys")
        .join(stored(named, "named-classes"), mark, "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, source_dir, "documents"))
