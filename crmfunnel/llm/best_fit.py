"""Pack tokenised documents whole into as few fixed-length sequences as best-fit decreasing needs.

Best-fit decreasing takes the longest documents first and puts each where it
leaves the least room.  Documents of equal length want the same gap, so they
are placed together in one superstep:

1. Documents are range-sorted by length.  Each task numbers its documents of a
   length, and the numbers before every task make these ranks global.
2. In a superstep the documents of one length sweep the gaps upwards from the
   smallest that holds them.  The rank decides the conflict: the first ones get
   the first gap, as many as it holds, the next ones the next.  Those left over
   open new sequences.
3. The gaps shrink, and the next shorter length follows.
4. Every document looks up its place by length and rank, in its own task.

Neighbouring sequences with equal gaps form one run, and documents of a length
move as runs of ranks.  A superstep therefore works on a few runs instead of on
rows: their number depends on the sequence length, not on the corpus, and the
placement is that of a document-by-document best-fit.  Documents cross the
network once, when they are sorted.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmfunnel.llm.encoding import default_tokenizer, encoded_rows
from crmfunnel.llm.storage import read_table, stored

PIECES = "doc_id long, piece int, start long, length int, ids binary"


class Gaps:
    """Sequences that still have room, as runs of equal room in ascending order."""

    def __init__(self, size: int):
        self.size = size
        self.sequences = 0
        self.runs: list[tuple[int, int, int]] = []  # room, first sequence, number of sequences

    def place(self, length: int, documents: int) -> Iterator[tuple[int, int, int, int]]:
        """One superstep: runs of (first rank, first sequence, offset, documents per sequence) for one length."""
        at = bisect.bisect_left(self.runs, (length, 0, 0))
        rank, changed = 0, []
        while rank < documents:
            if at < len(self.runs):
                room, first, count = self.runs.pop(at)
            else:
                room, first, count = self.size, self.sequences, -(-(documents - rank) // (self.size // length))
                self.sequences += count
            each = room // length
            full, rest = divmod(min(documents - rank, each * count), each)
            yield rank, first, self.size - room, each
            changed += [(room - each * length, first, full), (room - rest * length, first + full, int(rest > 0))]
            changed.append((room, first + full + (rest > 0), count - full - (rest > 0)))
            rank += each * full + rest
        for run in changed:
            if run[0] and run[2]:
                bisect.insort(self.runs, run)


def plan(documents: dict[int, int], size: int) -> np.ndarray:
    """Places for so many documents of each length: rows of (length, first rank, first sequence, offset, per sequence)."""
    gaps = Gaps(size)
    rows = [(n, *run) for n in sorted(documents, reverse=True) for run in gaps.place(n, documents[n])]
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def best_fit(items: DataFrame, size: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``size``.

    Other columns are carried along, whatever their names but ``_task`` and
    ``_rank``.  Sequences are numbered from 0 and filled without gaps from
    offset 0.  Equal lengths are spread over tasks by the content of their rows.
    """

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(size + 1, dtype=np.int64)
        for batch in batches:
            lengths = batch["length"].to_numpy()
            order = np.argsort(lengths, kind="stable")
            runs = lengths[order]
            ranks = np.empty(len(runs), dtype=np.int64)
            ranks[order] = np.arange(len(runs)) - np.searchsorted(runs, runs) + seen[runs]
            seen += np.bincount(runs, minlength=size + 1)
            yield batch.append_column("_task", pa.array(np.full(len(runs), task), pa.int32())).append_column(
                "_rank", pa.array(ranks)
            )

    # Sorting by ranges reads its input twice, so that is computed and stored first.
    keyed = stored(items.withColumn("length", F.col("length").cast("int")), "items")
    spread = keyed.repartitionByRange(F.desc("length"), F.xxhash64(*keyed.columns))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in keyed.schema)
    ranked = stored(spread.mapInArrow(number, f"{schema}, _task int, _rank long"), "ranked")
    # The tasks hold neighbouring ranges, so this has at most one row per task and one per length.
    counts = ranked.groupBy("length", "_task").agg(F.count(F.lit(1)).alias("n")).orderBy("length", "_task").collect()
    before: dict[tuple[int, int], int] = {}
    totals: dict[int, int] = {}
    for length, task, n in counts:
        before[length, task] = totals.get(length, 0)
        totals[length] = before[length, task] + n
    steps = plan(totals, size)
    firsts = np.searchsorted(steps[:, 0], np.arange(size + 2))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["length"].to_numpy()
            pairs, at = np.unique(np.stack([lengths, batch["_task"].to_numpy()]), axis=1, return_inverse=True)
            ranks = batch["_rank"].to_numpy() + np.array([before[a, b] for a, b in pairs.T.tolist()], np.int64)[at.ravel()]
            step = np.empty(len(ranks), dtype=np.int64)
            for length in np.unique(lengths).tolist():
                rows, (lo, hi) = lengths == length, firsts[length : length + 2]
                step[rows] = lo - 1 + np.searchsorted(steps[lo:hi, 1], ranks[rows], side="right")
            _, first, sequence, offset, each = steps[step].T
            sequence = sequence + (ranks - first) // each
            offset = offset + (ranks - first) % each * lengths
            kept = batch.drop_columns(["_task", "_rank"])
            yield kept.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    return ranked.mapInArrow(look_up, f"{schema}, sequence_id long, offset long")


def document_pieces(docs: DataFrame, tokenizer: str, *, size: int = 4096, end_id: int = 1) -> DataFrame:
    """Token ids of every document, closed by ``end_id``; only documents longer than ``size`` are cut.

    ``ids`` holds little-endian unsigned 32-bit integers.  Null and empty texts
    hold only the end token, texts of any length are encoded whole, and repeated
    rows are packed as often as they occur.
    """
    rules = Path(tokenizer).read_text(encoding="utf-8")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, ids, offsets in encoded_rows(batches, rules, end_id):
            tokens = np.diff(offsets)
            pieces = -(-tokens // size)
            row = np.repeat(np.arange(len(tokens)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            length = np.minimum(tokens[row] - piece * size, size)
            bounds = np.concatenate([[0], np.cumsum(length)]) * 4
            data = pa.py_buffer(ids.astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0).take(pa.array(row)),
                    pa.array(piece, pa.int32()),
                    pa.array(piece * size, pa.int64()),
                    pa.array(length, pa.int32()),
                    pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(bounds.astype("<i4")), data]),
                ],
                names=[field.split()[0] for field in PIECES.split(", ")],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECES)


def best_fit_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in sequences of at most 4096 tokens, each piece with the checksum of its ids."""
    pieces = document_pieces(read_table(spark, source_dir, "documents"), default_tokenizer())
    return best_fit(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), 4096)
