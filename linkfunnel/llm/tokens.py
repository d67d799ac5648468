"""Token ids of many texts at once, encoding each distinct word of a corpus about once per worker.

A tokenizer that splits text with the usual byte-level pattern never joins
what stands before a run of white space with what follows it, nor a letter with
a digit or mark after it. Texts are cut at those places, each distinct piece is encoded once by the ``tokenizers``
library, and the ids are put together in text order. The result equals
encoding the whole text.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from linkfunnel.llm.words import IS_SPACE, hash_runs, text_bytes

# Distinct pieces that a worker remembers between chunks before it starts afresh.
REMEMBERED = 500_000
BATCH_BYTES = 1 << 17
_BYTE = np.arange(256)
_LETTER = ((_BYTE | 32) >= 97) & ((_BYTE | 32) <= 122)
_MARK = (_BYTE > 32) & (_BYTE < 127) & ~_LETTER
_ANY_BYTE = np.arange(1, 257, dtype=np.uint64)
# Last bytes of the white-space characters outside ASCII, by their leading bytes.
_WIDE_SPACES = [chr(c).encode() for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]

_encoders: dict[str, Encoder] = {}


def gather(first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Indexes of the runs ``first[i] .. first[i] + length[i]``, one after another."""
    begin = np.cumsum(length) - length
    return np.arange(int(length.sum())) + np.repeat(first - begin, length)


def _after_wide_space(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character that ends before each position is white space outside ASCII."""
    found = np.zeros(len(at), bool)
    wide = np.flatnonzero(data[at - 1] >= 0x80)
    for space in _WIDE_SPACES:
        hit = at[wide] >= len(space)
        for back, byte in enumerate(reversed(space), 1):
            hit &= data[np.maximum(at[wide] - back, 0)] == byte
        found[wide[hit]] = True
    return found


class Encoder:
    """Encodes columns of text with one byte-level tokenizer file."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        settings = json.loads(self.tokenizer.to_str())
        splitter = settings["pre_tokenizer"] or {}
        if splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space") or settings["normalizer"]:
            raise ValueError("the tokenizer must be byte-level, without a prefix space or normalizer")
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.n_bytes[i] = len(token)
        self.added = [token["content"].encode() for token in settings["added_tokens"]]
        self.forget()

    def forget(self) -> None:
        self.known = np.empty(0, np.uint64)
        self.first = np.empty(0, np.int64)
        self.count = np.empty(0, np.int64)
        self.pool = np.empty(0, np.uint32)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows, one after another, and the n + 1 offsets of the rows; null reads as empty."""
        data, offsets = text_bytes(column)
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(offsets), np.int64)
        space = IS_SPACE[data]
        begins = np.zeros(len(data) + 1, bool)
        begins[offsets] = True
        cut = np.flatnonzero(space[1:] & ~space[:-1]) + 1
        begins[cut[~_after_wide_space(data, cut)]] = True
        mark = np.flatnonzero(_MARK[data[1:]] & _LETTER[data[:-1]]) + 1
        for token in self.added:
            for found in re.finditer(re.escape(token), data.tobytes()):
                mark = mark[(mark <= found.start()) | (mark >= found.end())]
        begins[mark] = True
        start = np.flatnonzero(begins[:-1])
        end = np.append(start[1:], len(data))
        h = hash_runs(data, start, end, _ANY_BYTE)
        distinct, example, inverse = np.unique(h, return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self.forget()
        at = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != distinct[inside]
        if new.any():
            self._learn(data, start[example[new]], end[example[new]], distinct[new], at[new])
            at = np.searchsorted(self.known, distinct)
        at = at[inverse]
        count = self.count[at]
        ids = self.pool[gather(self.first[at], count)]
        total = np.concatenate(([0], np.cumsum(count)))
        return ids, total[np.searchsorted(start, offsets)]

    def _learn(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, h: np.ndarray, at: np.ndarray) -> None:
        """Encode pieces not met before and remember their ids."""
        # Pieces that begin with white space and end without can stand in one text.
        joined = IS_SPACE[data[start]] & ~IS_SPACE[data[end - 1]] & ~_after_wide_space(data, end)
        count = np.zeros(len(start), np.int64)
        parts: list[np.ndarray] = []
        order: list[np.ndarray] = []
        members = np.flatnonzero(joined)
        size = np.cumsum(end[members] - start[members])
        i = 0
        while i < len(members):
            j = max(i + 1, int(np.searchsorted(size, (size[i - 1] if i else 0) + BATCH_BYTES, "right")))
            some = members[i:j]
            length = end[some] - start[some]
            text = data[gather(start[some], length)].tobytes().decode()
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
            ends = np.searchsorted(np.cumsum(self.n_bytes[ids]), np.cumsum(length), "right")
            count[some] = np.diff(ends, prepend=0)
            parts.append(ids)
            order.append(some)
            i = j
        alone = np.flatnonzero(~joined)
        texts = [data[start[k] : end[k]].tobytes().decode() for k in alone]
        for k, found in zip(alone, self.tokenizer.encode_batch(texts, add_special_tokens=False), strict=True):
            parts.append(np.array(found.ids, np.uint32))
            count[k] = len(found.ids)
        order.append(alone)
        order = np.concatenate(order)
        first = np.empty(len(start), np.int64)
        first[order] = len(self.pool) + np.cumsum(count[order]) - count[order]
        self.pool = np.concatenate([self.pool, *parts])
        self.known = np.insert(self.known, at, h)
        self.first = np.insert(self.first, at, first)
        self.count = np.insert(self.count, at, count)


def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def with_end(ids: np.ndarray, offsets: np.ndarray, end_id: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Append an end id to every row."""
    rows = np.arange(len(offsets))
    out = np.full(len(ids) + len(offsets) - 1, end_id, np.uint32)
    keep = np.ones(len(out), bool)
    offsets = offsets + rows
    keep[offsets[1:] - 1] = False
    out[keep] = ids
    return out, offsets
