"""Token ids of whole text columns, from a tokenizer file of the ``tokenizers`` library.

For a tokenizer that drops white space and never joins text across it, a
text's ids are the ids of its words in order.  Each task therefore encodes a
distinct word once, remembers it by its 64-bit hash, and assembles the ids of
whole texts by array lookups.  Texts that hold the string of a special token
go through the library as a whole.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

from crmfunnel.llm.words import hash_words, row_slices, text_bytes

MARK = "\x01"


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder:
    """Encodes text columns; keeps the ids of at most about ``most_words`` distinct words between calls."""

    def __init__(self, tokenizer_json: str, most_words: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.specials = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.most_words = most_words
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[int, int] = {}
        self.ids = np.zeros(1 << 16, dtype=np.uint32)
        self.starts = np.zeros(1 << 14, dtype=np.int64)
        self.starts_used = 0

    def _learn(self, keys: list[int], words: list[str]) -> None:
        parts = []
        for at in range(0, len(words), 64):
            some = words[at : at + 64]
            ids = np.array(
                self.tokenizer.encode(f" {MARK} ".join([*some, ""]), add_special_tokens=False).ids, dtype=np.uint32
            )
            ends = np.flatnonzero(ids == self.mark[0])
            if len(self.mark) == 1 and len(ends) == len(some):
                parts += np.split(ids, np.stack([ends, ends + 1], axis=1).ravel())[:-1:2]
            else:  # a word holds the mark itself
                parts += [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch(some, add_special_tokens=False)]
        used = int(self.starts[self.starts_used])
        ends = used + np.cumsum([len(p) for p in parts])
        if ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), int(ends[-1])), np.uint32)])
        self.ids[used : ends[-1]] = np.concatenate(parts)
        last = self.starts_used + len(parts)
        if last >= len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros(max(len(self.starts), len(parts)), np.int64)])
        self.starts[self.starts_used + 1 : last + 1] = ends
        self.slots.update(zip(keys, range(self.starts_used, last)))
        self.starts_used = last

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows one after another, and the offsets of the rows in them."""
        data, offsets = text_bytes(column)
        view = data[offsets[0] : offsets[-1]].tobytes()
        if any(s in view for s in self.specials):
            rows = self.tokenizer.encode_batch(column.fill_null("").to_pylist(), add_special_tokens=False)
            ids = [np.array(r.ids, dtype=np.uint32) for r in rows]
            return np.concatenate(ids), np.cumsum([0, *map(len, ids)])
        hashes, firsts, lasts, rows = hash_words(data, offsets, split_punctuation=True)
        if not hashes.size:
            return np.zeros(0, dtype=np.uint32), rows
        distinct, example, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.slots) > self.most_words:
            self._forget()
        keys = distinct.tolist()
        new = [k for k, key in enumerate(keys) if key not in self.slots]
        if new:
            at = example[new]
            base = int(offsets[0])
            words = [view[a - base : b - base].decode() for a, b in zip(firsts[at].tolist(), lasts[at].tolist())]
            self._learn([keys[k] for k in new], words)
        slots = np.array([self.slots[k] for k in keys], dtype=np.int64)[inverse]
        starts = self.starts[slots]
        ends = np.cumsum(self.starts[slots + 1] - starts)
        shift = starts - np.concatenate([[0], ends[:-1]])
        ids = self.ids[np.repeat(shift, np.diff(ends, prepend=0)) + np.arange(ends[-1])]
        return ids, np.concatenate([[0], ends])[rows]


@cache
def encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder per Python worker, so that its word memory serves all of the worker's tasks."""
    return WordEncoder(tokenizer_json)


def encoded_rows(
    batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int, column: str = "text"
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with their rows' ids, each row closed by ``end_id``, and the rows' offsets."""
    words = encoder(tokenizer_json)
    for batch in batches:
        for part in row_slices(batch, column):
            ids, offsets = words.encode(part.column(part.schema.get_field_index(column)))
            closed = np.insert(ids, offsets[1:], end_id)
            yield part, closed, offsets + np.arange(len(offsets))
