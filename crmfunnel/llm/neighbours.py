"""Exact nearest neighbours by a block matrix join over 8-bit codes.

Vectors are coded in 8 bits with one scale each, and the norm of what the code
leaves out is kept.  Queries and candidates meet in tiles: one matrix product
of codes gives all dot products of a tile, and the left-out norms bound their
error.  Only pairs whose smallest possible distance is within the query's
current k-th are computed again from the original vectors, and enter the
query's heap.  No true neighbour can be lost that way.

Queries travel in blocks of bounded size, one block after the other, candidates
stay where they are read, and each task hands on at most k candidates per
query.  What a block finds is stored before the next one starts, so neither the
driver nor a task ever holds more than one block.  Vectors that are null,
zero, or hold null or non-finite components take no part; vectors of different
lengths are not compared.  A query id that is repeated is searched with its
smallest vector; a repeated candidate counts as often as it occurs; ties go to
the smaller id.  No query or no candidate gives no row.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmfunnel.llm.storage import fresh_folder, read_table, stored

FOUND = "query_id long, vec_id long, score double"
TILE = 2048


class Coded(NamedTuple):
    """Vectors of one length with their 8-bit codes (held as floats, whose products are exact)."""

    ids: np.ndarray
    exact: np.ndarray
    codes: np.ndarray
    scale: np.ndarray
    norm: np.ndarray
    coded_norm: np.ndarray
    left_out: np.ndarray


def encode(ids: np.ndarray, vectors: np.ndarray) -> Coded:
    """Code the rows of a matrix."""
    exact = vectors.astype(np.float64)
    scale = np.abs(exact).max(axis=1) / 127
    codes = np.rint(exact / scale[:, None])
    coded = codes * scale[:, None]
    norm = np.linalg.norm
    # Sums of products of codes stay exact in single precision up to 2**24.
    single = exact.shape[1] * 127**2 < 1 << 24
    return Coded(
        ids,
        exact,
        codes.astype(np.float32 if single else np.float64),
        scale,
        norm(exact, axis=1),
        norm(coded, axis=1),
        norm(exact - coded, axis=1),
    )


def usable(ids: pa.Array, vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and matrix of the vectors that take part, one pair for each vector length."""
    lists = vectors.cast(pa.list_(pa.float64()))
    lengths = np.array([-1 if n is None else n for n in lists.value_lengths().to_pylist()])
    lengths[ids.is_null().to_numpy(zero_copy_only=False)] = -1
    for length in np.unique(lengths[lengths > 0]):
        pick = np.flatnonzero(lengths == length)
        flat = lists.take(pa.array(pick)).flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
        good = np.isfinite(flat).all(axis=1) & flat.any(axis=1)
        if good.any():
            yield ids.take(pa.array(pick[good])).to_numpy(), flat[good]


def search_tile(queries: Coded, tile: Coded, heaps: list[list[tuple[float, int]]], k: int) -> None:
    """Put a tile's vectors into the heaps of the queries that they are near enough to."""
    dots = (queries.codes @ tile.codes.T) * queries.scale[:, None] * tile.scale
    error = np.outer(queries.coded_norm, tile.left_out) + np.outer(queries.left_out, tile.norm)
    squares = queries.norm[:, None] ** 2 + tile.norm**2
    error = 2 * error + 1e-9 * squares
    squares -= 2 * dots
    own = queries.ids[:, None] == tile.ids
    squares[own] = np.inf
    limit = np.array([heap[0][0] ** 2 if len(heap) == k else np.inf for heap in heaps])
    if squares.shape[1] > k:
        limit = np.minimum(limit, np.partition(squares + error, k - 1, axis=1)[:, k - 1])
    rows, columns = np.nonzero((squares - error <= limit[:, None] * (1 + 1e-9)) & ~own)
    for start in range(0, len(rows), 1 << 16):
        q, c = rows[start : start + (1 << 16)], columns[start : start + (1 << 16)]
        distances = np.sqrt(((queries.exact[q] - tile.exact[c]) ** 2).sum(axis=1))
        for at, distance, vec_id in zip(q.tolist(), distances.tolist(), tile.ids[c].tolist()):
            entry = (-distance, -vec_id)
            if len(heaps[at]) < k:
                heapq.heappush(heaps[at], entry)
            elif entry > heaps[at][0]:
                heapq.heapreplace(heaps[at], entry)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, block: int = 4096) -> DataFrame:
    """The ``k`` nearest of ``vectors`` to each of ``queries`` (both vec_id, embedding) by Euclidean distance."""
    candidates = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    asked = stored(
        queries.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
        .filter(F.col("vec_id").isNotNull())
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding")),
        "queries",
    )
    blocks = max(1, -(-asked.count() // block))

    def search(own: list[Coded]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            heaps = [[[] for _ in q.ids] for q in own]
            for batch in batches:
                for ids, matrix in usable(batch.column(0), batch.column(1)):
                    for q, found in zip(own, heaps):
                        if q.exact.shape[1] == matrix.shape[1]:
                            for at in range(0, len(ids), TILE):
                                search_tile(q, encode(ids[at : at + TILE], matrix[at : at + TILE]), found, k)
            rows = [(int(i), -v, -d) for q, found in zip(own, heaps) for i, heap in zip(q.ids, found) for d, v in heap]
            if rows:
                columns = map(pa.array, zip(*rows), [pa.int64(), pa.int64(), pa.float64()])
                yield pa.RecordBatch.from_arrays(list(columns), names=["query_id", "vec_id", "score"])

        return run

    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    path = fresh_folder(vectors.sparkSession, "neighbours")
    for number in range(blocks):
        rows = asked.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).toArrow().combine_chunks()
        own = [encode(*part) for b in rows.to_batches() for part in usable(b.column(0), b.column(1))]
        found = candidates.mapInArrow(search(own), FOUND).withColumn("rank", F.row_number().over(order))
        found.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score").write.parquet(f"{path}/block={number}")
    return vectors.sparkSession.read.schema("query_id long, rank int, vec_id long, score double").parquet(f"{path}/block=*")


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest embeddings to every embedding whose id is divisible by 100."""
    vectors = read_table(spark, source_dir, "embeddings")
    return nearest(vectors, vectors.filter(F.col("vec_id") % 100 == 0))
