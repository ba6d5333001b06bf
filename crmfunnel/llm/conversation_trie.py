"""Count conversations by their common beginnings: the trie of all turn sequences.

A node is a distinct sequence of first turns.  Conversations that begin with it
are its members, and what it repeats is what a training run can save by
computing a shared beginning once.

Every conversation becomes a path, the digests of its beginnings one after
another.  Paths are range-sorted, so that all members of a node are neighbours,
and cut into shards.  In a shard the distinct digests get the slots of a minimal
perfect hash, each checked against the digest stored there.  Counts are scattered
into flat arrays by slot and added up through an array of parent slots, deepest
nodes first.

A node is complete in its shard unless it lies on the shard's first or last path.
The sums of those border nodes go on as two records per shard, which are sharded
again in the same way until one shard holds them all.  So no task ever holds more
than a shard, however many conversations begin alike.

A missing role or text counts as empty, turns without a number come first, and
turns of equal number are ordered by role and text.  Repeated turns count as
often as they occur.  Turns without a conversation are left out.  Other columns
are ignored.  No conversation gives no node.  Texts are hashed whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmfunnel.llm.storage import stored
from crmfunnel.llm.words import SEPARATORS, mix, row_slices, text_bytes

DIGEST = 16
NOBODY = np.iinfo(np.int64).max
NO_ENDS = sha256(b"").hexdigest()

# A path, the words of each of its turns, and either its conversation or sums for the root and each of its nodes.
PATHS = "path binary, conv_id long, words binary, sums binary"
NODES = (
    "node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, ends_sha256 string"
)
# Complete nodes, border paths with their sums, and the conversations that end at border nodes.
RECORDS = f"kind string, {NODES}, path binary, words binary, sums binary, ends string"
TYPES = {"binary": pa.large_binary(), "long": pa.int64(), "string": pa.large_string()}


def batch_of(schema: str, columns: dict[str, list | np.ndarray]) -> pa.RecordBatch:
    """A batch with the given columns of ``schema`` and nulls in the others."""
    rows = len(next(iter(columns.values())))
    fields = dict(field.split() for field in schema.split(", "))
    return pa.RecordBatch.from_pydict(
        {name: pa.array(columns[name], TYPES[t]) if name in columns else pa.nulls(rows, TYPES[t]) for name, t in fields.items()}
    )


def word_counts(column: pa.Array) -> np.ndarray:
    """Number of words per text."""
    data, offsets = text_bytes(column)
    word = np.append(~SEPARATORS[data[offsets[0] : offsets[-1]]], False)
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    rows = offsets - offsets[0]
    begins[rows] = word[rows]
    begins[-1] = False
    return np.diff(np.searchsorted(np.flatnonzero(begins), rows))


def conversation_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The path of every conversation, from its turns in order; a null text stands for no turn."""
    conversation, path, words, digest = None, [], [], b""
    done: list[tuple] = []

    def finished() -> Iterator[pa.RecordBatch]:
        nonlocal done
        if done:
            paths, names, counts = zip(*done)
            yield batch_of(PATHS, {"path": paths, "conv_id": names, "words": counts})
        done = []

    for batch in batches:
        for part in row_slices(batch, "text"):
            rows = zip(
                part["conv_id"].to_pylist(),
                part["role"].cast(pa.large_binary()).to_pylist(),
                part["text"].cast(pa.large_binary()).to_pylist(),
                word_counts(part["text"]).tolist(),
            )
            for name, role, text, count in rows:
                if name != conversation:
                    if conversation is not None:
                        done.append((b"".join(path), conversation, np.array(words, "<i8").tobytes()))
                    conversation, path, words, digest = name, [], [], b""
                if text is not None:
                    digest = blake2b(b"%s%d:%s%s" % (digest, len(role), role, text), digest_size=DIGEST).digest()
                    path.append(digest)
                    words.append(count)
            yield from finished()
    if conversation is not None:
        done.append((b"".join(path), conversation, np.array(words, "<i8").tobytes()))
        yield from finished()


class NodeSlots:
    """A minimal perfect hash of distinct digests: each gets a slot of its own from 0 to their number - 1.

    Digests that meet nobody in a table of twice their number take their slots
    there; the others try again in a smaller table.
    """

    def __init__(self, digests: np.ndarray):
        self.tables: list[tuple[np.ndarray, np.ndarray]] = []
        used, left = 0, digests
        while len(left):
            at = self._cells(left, len(self.tables), 2 * len(left))
            alone = np.bincount(at, minlength=2 * len(left)) == 1
            self.tables.append((alone, used - 1 + np.cumsum(alone)))
            used, left = used + int(alone.sum()), left[~alone[at]]
        self.digests = digests
        self.digests = digests[np.argsort(self._slots(digests))]

    @staticmethod
    def _cells(digests: np.ndarray, table: int, size: int) -> np.ndarray:
        seed = np.uint64(0x9E3779B97F4A7C15 * (table + 1) & 0xFFFFFFFFFFFFFFFF)
        return (mix(digests[:, 0] + mix(digests[:, 1] ^ seed)) % np.uint64(size)).astype(np.int64)

    def _slots(self, digests: np.ndarray) -> np.ndarray:
        slots, left = np.zeros(len(digests), dtype=np.int64), np.arange(len(digests))
        for table, (alone, ranks) in enumerate(self.tables):
            at = self._cells(digests[left], table, len(alone))
            found = alone[at]
            slots[left[found]] = ranks[at[found]]
            left = left[~found]
        return slots

    def find(self, digests: np.ndarray) -> np.ndarray:
        """The slots of digests that are all in the table."""
        slots = self._slots(digests)
        if (self.digests[slots] != digests).any():
            raise ValueError("a digest has no slot")
        return slots


class Shard:
    """The nodes of some neighbouring paths as flat arrays by slot; slot 0 is the root."""

    def __init__(self, rows: list[dict]):
        self.rows = rows
        paths = [r["path"] for r in rows]
        steps = np.array([len(p) // DIGEST for p in paths])
        digests = np.frombuffer(b"".join(paths), "<u8").reshape(-1, 2)
        starts = np.cumsum(steps) - steps
        row = np.repeat(np.arange(len(rows)), steps)
        depth = np.arange(len(row)) - starts[row]
        # A node is new unless the path before has it at the same depth.
        before = np.where((row > 0) & (depth < steps[row - 1]), starts[row - 1] + depth, -1)
        new = (before < 0) | (digests[before] != digests).any(axis=1) if len(row) else np.zeros(0, bool)
        self.table = NodeSlots(digests[new])
        slot = self.table.find(digests) + 1
        nodes = int(new.sum()) + 1
        self.depth, self.parent, self.words = (np.zeros(nodes, dtype=np.int64) for _ in range(3))
        self.depth[slot] = depth + 1
        self.parent[slot] = np.where(depth > 0, np.roll(slot, 1), 0)
        self.words[slot] = np.frombuffer(b"".join(r["words"] for r in rows), "<i8")
        self.nodes_of = [np.concatenate([[0], s]) for s in np.split(slot, starts[1:])]
        self.ends = np.array([s[-1] for s in self.nodes_of])
        # Per node: conversations, smallest conversation, children, childless nodes, repeated words.
        self.sums = np.zeros((nodes, 5), dtype=np.int64)
        self.sums[:, 1] = NOBODY
        plain = [k for k, r in enumerate(rows) if r["sums"] is None]
        np.add.at(self.sums[:, 0], self.ends[plain], 1)
        np.minimum.at(self.sums[:, 1], self.ends[plain], np.array([rows[k]["conv_id"] for k in plain], np.int64))
        for r, at in zip(rows, self.nodes_of):
            if r["sums"] is not None:
                self._add(at, np.frombuffer(r["sums"], "<i8").reshape(-1, 5))

    def _add(self, at: np.ndarray, sums: np.ndarray) -> None:
        np.add.at(self.sums, (at[:, None], [0, 2, 3, 4]), sums[:, [0, 2, 3, 4]])
        np.minimum.at(self.sums[:, 1], at, sums[:, 1])

    def add_up(self, complete: np.ndarray) -> None:
        """Finish the complete nodes from the deepest to the root, each handing its sums to its parent."""
        order = np.argsort(self.depth, kind="stable")
        levels = np.split(order, np.flatnonzero(np.diff(self.depth[order])) + 1)
        for level in reversed(levels):
            level = level[complete[level]]
            done = self.sums[level]
            done[:, 3] += done[:, 2] == 0
            done[:, 4] += (done[:, 0] - 1) * self.words[level]
            self.sums[level] = done
            if len(level) and self.depth[level[0]]:
                handed = done.copy()
                handed[:, 2] = 1
                self._add(self.parent[level], handed)

    def records(self, last: bool) -> Iterator[pa.RecordBatch]:
        """Complete nodes, border paths and unfinished ends; in the last shard every node is complete."""
        border = [] if last else [self.nodes_of[0], self.nodes_of[-1]]
        complete = np.ones(len(self.depth), dtype=bool)
        for nodes in border:
            complete[nodes] = False
        self.add_up(complete)

        names = [b"", *np.ascontiguousarray(self.table.digests).view(f"V{DIGEST}").ravel().tolist()]
        ends = {}
        plain = [k for k, r in enumerate(self.rows) if r["sums"] is None]
        cuts = np.flatnonzero(np.diff(self.ends[plain], prepend=-1)).tolist()
        for a, b in zip(cuts, [*cuts[1:], len(plain)]):
            ends[int(self.ends[plain[a]])] = [self.rows[k]["conv_id"] for k in plain[a:b]]

        found = np.flatnonzero(complete)
        if found.size:
            parent = self.parent[found]
            known = complete[parent] & (found > 0)
            listed = {at: sha256(",".join(map(str, c)).encode()).hexdigest() for at, c in ends.items() if complete[at]}
            count, smallest, children, leaves, saved = self.sums[found].T
            columns = {
                "kind": ["node"] * len(found),
                "node": [names[k] for k in found.tolist()],
                "parent": [None if k or not at else names[p] for at, p, k in zip(found.tolist(), parent.tolist(), known)],
                "conv_id": smallest,
                "depth": self.depth[found],
                "parent_conv_id": pa.array(self.sums[parent, 1], mask=~known),
                "n_convs": count,
                "n_children": children,
                "n_leaves": leaves,
                "saved_tokens": saved,
                "ends_sha256": [listed.get(k, NO_ENDS) for k in found.tolist()],
            }
            yield batch_of(RECORDS, columns)
        told = np.zeros(len(self.depth), dtype=bool)
        for nodes in border:
            sums = np.where(told[nodes, None], [0, NOBODY, 0, 0, 0], self.sums[nodes]).astype("<i8")
            if not told[nodes].all():
                told[nodes] = True
                path = b"".join(names[k] for k in nodes.tolist())
                columns = {"kind": ["border"], "path": [path], "words": [self.words[nodes[1:]].astype("<i8").tobytes()]}
                yield batch_of(RECORDS, columns | {"sums": [sums.tobytes()]})
        unfinished = [at for at in ends if not complete[at]]
        if unfinished:
            columns = {
                "kind": ["ends"] * len(unfinished),
                "node": [names[at] for at in unfinished],
                "conv_id": [ends[at][0] for at in unfinished],
                "ends": [",".join(map(str, ends[at])) for at in unfinished],
            }
            yield batch_of(RECORDS, columns)


def sharded(paths: DataFrame, shard_nodes: int, last: bool = False) -> DataFrame:
    """Records of sorted paths, a shard at a time."""

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                rows.append(row)
                held += len(row["path"]) // DIGEST + 1
                if held >= shard_nodes and len(rows) >= 16 and not last:
                    yield from Shard(rows).records(last)
                    rows, held = [], 0
        if rows:
            yield from Shard(rows).records(last)

    return stored(paths.sortWithinPartitions("path", "conv_id").mapInArrow(shards, RECORDS), "trie")


def joined_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each node's conversations, from lists of them in order."""
    node, state = None, sha256()
    for batch in batches:
        for name, ends in zip(batch["node"].to_pylist(), batch["ends"].to_pylist()):
            if name == node:
                state.update(b",")
            else:
                if node is not None:
                    yield batch_of("node binary, listed string", {"node": [node], "listed": [state.hexdigest()]})
                node, state = name, sha256()
            state.update(ends.encode())
    if node is not None:
        yield batch_of("node binary, listed string", {"node": [node], "listed": [state.hexdigest()]})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, *, shard_nodes: int = 500_000) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns``, the empty one included.

    ``conversations`` names further ones in ``conv_id``, which may have no turn.
    A node is known by its smallest member ``conv_id`` and its ``depth`` in
    turns; ``parent_conv_id`` is its parent's.  ``n_convs`` counts members,
    ``n_children`` longer beginnings by one turn, ``n_leaves`` the childless nodes
    from here on, and ``saved_tokens`` the words that members repeat from here
    on.  ``ends_sha256`` is the hash of the members that end here, in ascending
    order and joined by commas.  The hash of one node's list is computed by one
    task, from long blocks of it.
    """
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        rows = rows.unionByName(named, allowMissingColumns=True)
    rows = rows.filter(F.col("conv_id").isNotNull()).repartition("conv_id")
    ordered = rows.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text").drop("turn")
    paths = stored(ordered.mapInArrow(conversation_paths, PATHS), "paths")

    levels = [sharded(paths.repartitionByRange("path", "conv_id"), shard_nodes)]
    while True:
        borders = levels[-1].filter("kind = 'border'").select("path", "conv_id", "words", "sums")
        size = borders.agg(F.count(F.lit(1)).alias("rows"), F.sum(F.length("path") / DIGEST + 1).alias("nodes")).first()
        if (size["nodes"] or 0) <= shard_nodes:
            levels.append(sharded(borders.repartition(1), shard_nodes, last=True))
            break
        levels.append(sharded(borders.repartitionByRange(size["rows"] // 64 + 1, "path", "conv_id"), shard_nodes))

    columns = [field.split()[0] for field in NODES.split(", ")]
    early, *later = [level.filter("kind = 'node'").select(columns) for level in levels]
    late = later[0]
    for level in later[1:]:
        late = late.union(level)
    lists = levels[0].filter("kind = 'ends'").select("node", "conv_id", "ends").repartition("node")
    hashes = lists.sortWithinPartitions("node", "conv_id").mapInArrow(joined_ends, "node binary, listed string")
    late = late.join(hashes, "node", "left").withColumn("ends_sha256", F.coalesce("listed", "ends_sha256")).select(columns)
    late = stored(late, "borders")

    nodes = early.union(late)
    parents = late.select(F.col("node").alias("parent"), F.col("conv_id").alias("known"))
    waiting = nodes.filter(F.col("parent").isNotNull()).join(parents, "parent").withColumn("parent_conv_id", F.col("known"))
    return nodes.filter(F.col("parent").isNull()).union(waiting.select(columns)).drop("node", "parent")
