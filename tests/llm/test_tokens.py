"""Token ids equal the tokenizer's own, and packing and storing them loses nothing."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from crmfunnel.llm.encoding import WordEncoder
from crmfunnel.llm.packing import pack_documents, place
from crmfunnel.llm.storage import fresh_folder
from crmfunnel.llm.token_store import EliasFano, read_token_store, write_token_store
from tests.llm.samples import no_documents, odd_documents, tokenizer_path


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path())


def _ids(tokenizer, text):
    return tuple(tokenizer.encode(text or "", add_special_tokens=False).ids) + (1,)


def test_encoder_equals_the_library(tokenizer):
    rng = random.Random(5)
    letters = "ab'A,. 1é́<|'s\x01ßΣ\x0b\x1c\x85"
    texts = ["".join(rng.choice(letters) for _ in range(50)) for _ in range(2_000)]
    texts += [None, "", "<|endoftext|> it's A'S", "日本語 text,mixed'd", "«a», b…"]
    for part in (texts, texts[:2_000]):  # with and without the string of a special token
        ids, offsets = WordEncoder(tokenizer.to_str(), most_words=500).encode(pa.array(part))
        for k, text in enumerate(part):
            assert ids[offsets[k] : offsets[k + 1]].tolist() == list(_ids(tokenizer, text)[:-1])


def test_sequences_hold_every_token_once(spark, tokenizer):
    docs = odd_documents(spark)
    pieces = pack_documents(docs, tokenizer_path(), window_tokens=20_000).collect()
    whole, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4")
        assert len(ids) == p.length > 0
        whole[p.doc_id].append((p.doc_tokens, p.start, ids))
        sequences[p.sequence_id].append((p.offset, p.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048 and end & (end - 1) == 0
    want = Counter(i for r in docs.collect() for i in _ids(tokenizer, r.text))
    assert want == Counter(i for parts in whole.values() for _, _, ids in parts for i in ids.tolist())
    text = docs.filter("doc_id = 6").first().text
    assert tuple(i for _, _, ids in sorted(whole[6], key=lambda p: p[1]) for i in ids.tolist()) == _ids(tokenizer, text)
    assert pack_documents(no_documents(spark), tokenizer_path()).count() == 0


def test_placing_balances_cost():
    lengths = np.random.default_rng(1).integers(1, 600, 2_000)
    pieces = place(lengths, 2048, 1 / 4096)
    cost = defaultdict(float)
    for _, _, length, at, _ in pieces:
        cost[at] += length + length**2 / 4096
    full = [cost[k] for k in range(int(lengths.sum()) // 2048)]
    assert max(full) < 1.1 * min(full)
    assert len(pieces) < 1.2 * len(lengths)


def test_any_boundary_can_be_selected():
    for values in (np.array([1]), np.array([0, 1 << 63, (1 << 64) - 1], np.uint64), np.array([3, 3, 3, 900_000]), np.cumsum(np.random.default_rng(2).integers(0, 5_000, 700))):
        code = EliasFano.encode(values)
        assert code.values().tolist() == values.tolist()
        assert [code.select(k) for k in range(len(values))] == values.tolist()
    assert len(code.low.tobytes() + code.high.tobytes()) * 8 < 700 * 16


def test_token_store_round_trip(spark, tokenizer):
    docs = odd_documents(spark)
    path = fresh_folder(spark, "test-tokens")
    write_token_store(docs, path, tokenizer_path(), segment_tokens=5_000)
    found = sorted(read_token_store(spark, path).collect(), key=lambda r: r.start)
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in found) == Counter(
        (r.doc_id, _ids(tokenizer, r.text)) for r in docs.collect()
    )
    assert [r.start for r in found] == np.cumsum([0, *[r.n_tokens for r in found]])[:-1].tolist()
    order = [-1 if r.doc_id is None else r.doc_id for r in found]
    assert order == sorted(order)
    for wanted in ([9, 4, 1, 77, -(1 << 63)], []):
        some = read_token_store(spark, path, wanted).collect()
        assert sorted(map(tuple, some)) == sorted(tuple(r) for r in found if r.doc_id in wanted)
    far = spark.createDataFrame([(-(1 << 63), "a"), ((1 << 63) - 1, "b"), (0, "c")], "doc_id long, text string")
    apart = fresh_folder(spark, "test-tokens")
    write_token_store(far.coalesce(1), apart, tokenizer_path())
    assert {r.doc_id for r in read_token_store(spark, apart).collect()} == {-(1 << 63), 0, (1 << 63) - 1}
    assert [r.doc_id for r in read_token_store(spark, apart, [(1 << 63) - 1]).collect()] == [(1 << 63) - 1]
    empty = fresh_folder(spark, "test-tokens")
    write_token_store(no_documents(spark), empty, tokenizer_path())
    assert read_token_store(spark, empty).count() == 0
