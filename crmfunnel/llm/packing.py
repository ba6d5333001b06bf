"""Pack tokenised documents into fixed-length training sequences of balanced cost.

A document's cost in a sequence is linear in its tokens plus quadratic in
them (attention).  Documents are placed in descending length, each into the
sequence of lowest cost that still has room for all of it; a document that
fits nowhere is cut to fill the roomiest sequences.  What a document holds
beyond whole sequences fills those alone.  Tokens left over when a window
closes go into sequences whose lengths are powers of two, which need no
padding.

Every task packs its own documents in windows of bounded size, so there is no
shuffle, no memory that grows with the input, and a lost task is simply run
again.  Null and empty texts hold only the end token.  Repeated rows are packed
as often as they occur, columns other than the id and the text are ignored,
and an empty table gives no sequence.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmfunnel.llm.encoding import default_tokenizer, encoded_rows
from crmfunnel.llm.storage import read_table

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def place(lengths: np.ndarray, size: int, quadratic: float) -> list[tuple[int, int, int, int, int]]:
    """Place documents shorter than ``size``: (document, start, length, sequence, offset) per piece.

    The first ``sum(lengths) // size`` sequences are full; those after them
    have lengths that are powers of two.
    """
    count = int(lengths.sum()) // size
    room = np.full(count, size)
    cost = np.zeros(count)
    pieces, rest = [], []

    def put(doc: int, start: int, length: int, at: int) -> None:
        pieces.append((doc, start, length, at, int(size - room[at])))
        room[at] -= length
        cost[at] += length + quadratic * length * length

    for doc in np.argsort(-lengths, kind="stable").tolist():
        start, left = 0, int(lengths[doc])
        while left:
            fits = room >= left
            if fits.any():
                put(doc, start, left, int(np.argmin(np.where(fits, cost, np.inf))))
                break
            widest = int(np.argmax(room)) if count else 0
            if not count or not room[widest]:
                rest.append((doc, start, left))
                break
            part = int(room[widest])
            put(doc, start, part, widest)
            start, left = start + part, left - part
    tail = sum(left for _, _, left in rest)
    at, offset = count, 0
    for doc, start, left in rest:
        while left:
            target = 1 << (tail.bit_length() - 1)
            part = min(left, target - offset)
            pieces.append((doc, start, part, at, offset))
            start, left, offset = start + part, left - part, offset + part
            if offset == target:
                at, offset, tail = at + 1, 0, tail - target
    return pieces


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    *,
    size: int = 2048,
    end_id: int = 1,
    quadratic: float = 1 / 4096,
    window_tokens: int = 4_000_000,
) -> DataFrame:
    """Pieces of the documents' token ids with the sequence and offset each goes to.

    ``ids`` holds a piece's ids as little-endian unsigned 32-bit integers.
    ``size`` must be a power of two; ``window_tokens`` bounds what a task holds.
    """
    rules = Path(tokenizer).read_text(encoding="utf-8")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence = TaskContext.get().partitionId() << 40

        def close(names: list, tokens: list[np.ndarray]) -> pa.RecordBatch:
            nonlocal next_sequence
            lengths = np.array([len(t) for t in tokens])
            whole = lengths // size
            rows = [
                (doc, k * size, size, at, 0)
                for at, (doc, k) in enumerate((d, k) for d in np.flatnonzero(whole).tolist() for k in range(whole[d]))
            ]
            full = len(rows)
            rows += [
                (doc, int(whole[doc]) * size + start, length, full + at, offset)
                for doc, start, length, at, offset in place(lengths % size, size, quadratic)
            ]
            doc, start, length, at, offset = map(list, zip(*rows))
            out = [
                pa.array([names[d] for d in doc], pa.int64()),
                pa.array(start, pa.int64()),
                pa.array(length, pa.int64()),
                pa.array(lengths[doc], pa.int64()),
                pa.array(np.array(at, np.int64) + next_sequence),
                pa.array(offset, pa.int64()),
                pa.array([tokens[d][s : s + n].tobytes() for d, s, n in zip(doc, start, length)], pa.binary()),
            ]
            next_sequence += max(at) + 1
            return pa.RecordBatch.from_arrays(out, names=[f.split()[0] for f in PIECES.split(", ")])

        names, tokens, held = [], [], 0
        for part, ids, offsets in encoded_rows(batches, rules, end_id):
            names += part.column(0).to_pylist()
            tokens += np.split(ids.astype("<u4"), offsets[1:-1])
            held += len(ids)
            if held >= window_tokens:
                yield close(names, tokens)
                names, tokens, held = [], [], 0
        if names:
            yield close(names, tokens)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pack, PIECES)


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, each piece with the checksum of its ids."""
    return packed_pieces(read_table(spark, source_dir, "documents"))


def packed_pieces(docs: DataFrame) -> DataFrame:
    """The pieces of the documents with a checksum in place of the ids."""
    return pack_documents(docs, default_tokenizer()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
