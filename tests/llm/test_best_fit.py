"""Best-fit packing needs as many sequences as placing one document after another, and loses no token."""

from __future__ import annotations

import bisect
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crmfunnel.llm.best_fit import best_fit, document_pieces
from tests.llm.samples import no_documents, odd_documents, tokenizer_path


def _one_after_another(lengths, size):
    rooms, sequences = [], 0
    for length in sorted(lengths, reverse=True):
        at = bisect.bisect_left(rooms, length)
        room = rooms.pop(at) if at < len(rooms) else size
        sequences += at == len(rooms) and room == size
        if room > length:
            bisect.insort(rooms, room - length)
    return sequences


def _check_places(rows, size):
    """Sequences are filled from offset 0 without gaps or overlaps; returns their number."""
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= size
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


@pytest.mark.parametrize("size, mean", [(50, 3), (50, 40), (1000, 200)])
def test_as_few_sequences_as_one_after_another(spark, size, mean):
    # A third of all rows share one length.
    lengths = np.minimum(np.random.default_rng(size + mean).geometric(1 / mean, 3_000), size)
    lengths[:1_000] = 17
    items = spark.createDataFrame([(k, n, "mine") for k, n in enumerate(lengths.tolist())], "id long, length int, rank string")
    rows = best_fit(items.repartition(5), size).collect()
    assert {(r.id, r.length, r["rank"]) for r in rows} == {(k, n, "mine") for k, n in enumerate(lengths.tolist())}
    fewest = _one_after_another(lengths.tolist(), size)
    assert _check_places(rows, size) == fewest


def test_documents_keep_every_token(spark):
    tokenizer, size = Tokenizer.from_file(tokenizer_path()), 1024
    docs = odd_documents(spark)
    rows = best_fit(document_pieces(docs, tokenizer_path(), size=size), size).collect()
    _check_places(rows, size)
    want = Counter()
    for r in docs.collect():
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]
        want.update((r.doc_id, at // size, at, tuple(ids[at : at + size])) for at in range(0, len(ids), size))
    assert want == Counter((r.doc_id, r.piece, r.start, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in rows)
    assert all(len(r.ids) == 4 * r.length for r in rows)


def test_nothing_and_repeated_rows(spark):
    assert best_fit(document_pieces(no_documents(spark), tokenizer_path()), 4096).count() == 0
    same = spark.range(40).select(F.lit(3).alias("length"))
    assert _check_places(best_fit(same, 10).collect(), 10) == 14
