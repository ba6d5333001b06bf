"""A compact store of token ids: one concatenated id array with Elias-Fano coded document boundaries.

The store is a Parquet folder whose rows are segments.  A segment holds the
ids of consecutive documents one after another in the narrowest of 16 or 32
bits, and the documents' ends in an Elias-Fano code: the low bits of each end
are packed side by side, the high bits are written in unary, and a sparse
table of set-bit positions lets :meth:`EliasFano.select` find any end without
decoding the others.  That takes about two bits more per document than the
logarithm of the mean length, instead of 64.  The documents' ids, which
ascend too, are kept in the same code, so a document is found by a binary
search and read without decoding its neighbours.

Documents lie in ascending id order over the whole store.  Null and empty
texts hold only the end token; null ids come first; repeated ids are kept side
by side, ordered by text; other columns are ignored; an empty table gives an
empty store.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmfunnel.llm.encoding import default_tokenizer, encoded_rows
from crmfunnel.llm.storage import fresh_folder, read_table

SEGMENTS = (
    "shard int, shard_start long, n_docs int, n_tokens long, n_unnamed int, first_id long, last_id long, "
    "names struct<low_width: int, low: binary, high: binary, samples: binary>, "
    "ends struct<low_width: int, low: binary, high: binary, samples: binary>, id_width int, ids binary"
)
DOCUMENTS = "shard int, doc_id long, start long, n_tokens long, ids binary"
SAMPLE_EVERY = 64


class EliasFano:
    """A non-decreasing sequence of integers, of which any one can be read alone."""

    def __init__(self, count: int, low_width: int, low: bytes, high: bytes, samples: bytes):
        self.count, self.low_width = count, low_width
        self.low = np.frombuffer(low, dtype=np.uint8)
        self.high = np.frombuffer(high, dtype=np.uint8)
        self.samples = np.frombuffer(samples, dtype="<u4")

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Code ``values``, which are at least 0 and must not decrease."""
        values = np.asarray(values).astype("<u8")
        count = len(values)
        width = max(0, (int(values[-1]) // count).bit_length() - 1) if count else 0
        low = np.unpackbits(values.view(np.uint8).reshape(count, 8), axis=1, bitorder="little")[:, :width]
        ones = (values >> np.uint64(width)).astype(np.int64) + np.arange(count)
        unary = np.zeros(int(ones[-1]) + 1 if count else 0, dtype=np.uint8)
        unary[ones] = 1
        return cls(
            count,
            width,
            np.packbits(low.ravel(), bitorder="little").tobytes(),
            np.packbits(unary, bitorder="little").tobytes(),
            ones[::SAMPLE_EVERY].astype("<u4").tobytes(),
        )

    def stored(self) -> dict:
        """The code as a cell of a segment."""
        return {"low_width": self.low_width, "low": self.low.tobytes(), "high": self.high.tobytes(), "samples": self.samples.tobytes()}

    def select(self, k: int) -> int:
        """The k-th value, counted from 0."""
        at = int(self.samples[k // SAMPLE_EVERY])
        missing = k % SAMPLE_EVERY
        byte = at // 8
        bits = int(self.high[byte]) >> (at % 8) << (at % 8)
        while (ones := bits.bit_count()) <= missing:
            missing -= ones
            byte += 1
            bits = int(self.high[byte])
        for _ in range(missing):
            bits &= bits - 1
        position = byte * 8 + (bits & -bits).bit_length() - 1
        first = k * self.low_width
        chunk = int.from_bytes(self.low[first // 8 : (first + self.low_width + 7) // 8].tobytes(), "little")
        return (position - k << self.low_width) | (chunk >> first % 8 & (1 << self.low_width) - 1)

    def values(self) -> np.ndarray:
        """All values."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.count]
        bits = np.zeros((self.count, 64), dtype=np.uint8)
        low = np.unpackbits(self.low, count=self.count * self.low_width, bitorder="little")
        bits[:, : self.low_width] = low.reshape(self.count, self.low_width)
        low = np.packbits(bits, axis=1, bitorder="little").view("<u8").ravel()
        return (ones - np.arange(self.count)).astype(np.uint64) << np.uint64(self.low_width) | low


def write_token_store(
    docs: DataFrame, path: str, tokenizer: str, *, end_id: int = 1, segment_tokens: int = 1_000_000
) -> None:
    """Encode the documents in id order and write the store to the new folder ``path``."""
    rules = Path(tokenizer).read_text(encoding="utf-8")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start = TaskContext.get().partitionId(), 0

        def close(names: list, parts: list[np.ndarray], lengths: list[np.ndarray]) -> pa.RecordBatch:
            nonlocal start
            ids, ends = np.concatenate(parts), np.cumsum(np.concatenate(lengths))
            width = 2 if ids.max() < 1 << 16 else 4
            named = np.array([name for name in names if name is not None], dtype=np.int64)
            first, last = (int(named[0]), int(named[-1])) if len(named) else (None, None)
            row = {
                "shard": shard, "shard_start": start, "n_docs": len(names), "n_tokens": len(ids),
                "n_unnamed": len(names) - len(named), "first_id": first, "last_id": last,
                # As unsigned numbers, differences are right even between the smallest and the largest id.
                "names": EliasFano.encode(named.view(np.uint64) - np.uint64((first or 0) % (1 << 64))).stored(),
                "ends": EliasFano.encode(ends).stored(), "id_width": width, "ids": ids.astype(f"<u{width}").tobytes(),
            }
            start += len(ids)
            return pa.RecordBatch.from_pylist([row], schema=schema)

        names, parts, lengths, held = [], [], [], 0
        for part, ids, offsets in encoded_rows(batches, rules, end_id):
            names += part.column(0).to_pylist()
            parts.append(ids)
            lengths.append(np.diff(offsets))
            held += len(ids)
            if held >= segment_tokens:
                yield close(names, parts, lengths)
                names, parts, lengths, held = [], [], [], 0
        if names:
            yield close(names, parts, lengths)

    whole, small, blob = pa.int64(), pa.int32(), pa.binary()
    code = pa.struct([("low_width", small), ("low", blob), ("high", blob), ("samples", blob)])
    schema = pa.schema(
        [("shard", small), ("shard_start", whole), ("n_docs", small), ("n_tokens", whole), ("n_unnamed", small)]
        + [("first_id", whole), ("last_id", whole), ("names", code), ("ends", code), ("id_width", small), ("ids", blob)]
    )
    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    ordered.mapInArrow(encode, SEGMENTS).write.parquet(path)


def _codes(segment: dict) -> tuple[EliasFano, EliasFano]:
    """A segment's document ids, less the first of them, and its documents' ends."""
    return EliasFano(segment["n_docs"] - segment["n_unnamed"], **segment["names"]), EliasFano(segment["n_docs"], **segment["ends"])


def _all_documents(segment: dict) -> tuple[list, np.ndarray, np.ndarray, np.ndarray]:
    """Ids, starts and ends of a segment's documents, and all their token ids."""
    names, ends = _codes(segment)
    named = (names.values() + np.uint64((segment["first_id"] or 0) % (1 << 64))).view(np.int64)
    ends = ends.values().astype(np.int64)
    tokens = np.frombuffer(segment["ids"], dtype=f"<u{segment['id_width']}")
    return [None] * segment["n_unnamed"] + named.tolist(), np.concatenate([[0], ends[:-1]]), ends, tokens


def _some_documents(segment: dict, wanted: list[int]) -> tuple[list, np.ndarray, np.ndarray, np.ndarray]:
    """The same for the wanted documents alone, each found by :meth:`EliasFano.select`."""
    names, ends = _codes(segment)
    found, starts, stops = [], [], []
    for doc_id in wanted:
        at = bisect_left(range(names.count), doc_id - segment["first_id"], key=names.select)
        while at < names.count and names.select(at) == doc_id - segment["first_id"]:
            place = at + segment["n_unnamed"]
            found.append(doc_id)
            starts.append(ends.select(place - 1) if place else 0)
            stops.append(ends.select(place))
            at += 1
    width = segment["id_width"]
    parts = [np.frombuffer(segment["ids"], f"<u{width}", stop - start, start * width) for start, stop in zip(starts, stops)]
    return found, np.array(starts, np.int64), np.array(stops, np.int64), np.concatenate([*parts, np.zeros(0, f"<u{width}")])


def read_token_store(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Every stored document: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and its ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers.  Given ``doc_ids``,
    only segments that may hold one of them are read, and only those
    documents are decoded; ids that the store lacks give no row.
    """
    wanted = None if doc_ids is None else sorted(set(doc_ids))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                s = {name: batch.column(k)[row].as_py() for k, name in enumerate(batch.schema.names)}
                names, starts, ends, ids = _all_documents(s) if wanted is None else _some_documents(s, wanted)
                offsets = np.concatenate([[0], np.cumsum(ends - starts) * 4]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(ends), s["shard"], np.int32)),
                        pa.array(names, pa.int64()),
                        pa.array(starts + s["shard_start"]),
                        pa.array(ends - starts),
                        pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))]),
                    ],
                    names=[f.split()[0] for f in DOCUMENTS.split(", ")],
                )

    segments = spark.read.schema(SEGMENTS).parquet(path)
    # One row per shard, of which there are as many as the writing job had tasks.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (
        segments.groupBy("shard")
        .agg(F.sum("n_tokens").alias("_tokens"))
        .select("shard", F.coalesce(F.sum("_tokens").over(before), F.lit(0)).alias("_before"))
    )
    if wanted is not None:
        within = F.exists(F.lit(wanted).cast("array<long>"), lambda doc_id: doc_id.between(F.col("first_id"), F.col("last_id")))
        segments = segments.filter(within)
    return (
        segments.mapInArrow(decode, DOCUMENTS)
        .join(F.broadcast(shards), "shard")
        .select("doc_id", (F.col("start") + F.col("_before")).alias("start"), "n_tokens", "ids")
    )


def stored_token_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents to a new token store, read it back and describe each document's ids."""
    path = fresh_folder(spark, "token-store")
    write_token_store(read_table(spark, source_dir, "documents"), path, default_tokenizer())
    return read_token_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
