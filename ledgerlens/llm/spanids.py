"""Token ids of whole texts, where every distinct span is encoded once per worker.

A text is cut into spans that a tokenizer treats independently: before white
space that follows another character, and between an ASCII letter or digit and
ASCII punctuation. Special tokens written in a text are spans of their own,
with their own ids. Natural text repeats most of its spans, so a worker keeps
the ids of the spans it has met in a bounded table and hands only new ones to
the tokenizer.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa

from ledgerlens.llm.textbytes import hand_back_memory, hash_spans, mix, ranges, text_slices

# Split pattern of the byte-level vocabulary.
BYTE_BPE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Spans are Python objects while a tokenizer works on them, so only some are taken at a time.
_SPANS_AT_ONCE = 1 << 15

Encode = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class SpanTable:
    """Ids by span hash: open addressing in numpy arrays, emptied when half full.

    ``special``: texts that the tokenizer takes for special tokens.
    """

    def __init__(self, encode: Encode, bits: int = 22, special: Iterable[str] = ()):
        self.encode, self.bits = encode, bits
        # Where several begin at the same place, the longest counts.
        longest_first = sorted((re.escape(t.encode()) for t in special), key=len, reverse=True)
        self.special = re.compile(b"|".join(longest_first)) if longest_first else None
        self._clear()

    def release(self) -> None:
        """Forget all spans at the end of a task, since the worker may go on with other work."""
        self._clear()
        hand_back_memory()

    def _clear(self) -> None:
        self.keys = np.zeros(1 << self.bits, dtype=np.uint64)
        self.entry = np.zeros(1 << self.bits, dtype=np.int32)
        self.start = np.zeros(1 << 16, dtype=np.int64)
        self.count = np.zeros(1 << 16, dtype=np.int32)
        self.pool = np.zeros(1 << 18, dtype=np.uint16)
        self.n = self.used = 0

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        slot = self._slot(keys)
        held = self.keys[slot]
        found = np.where(held == keys, self.entry[slot], -1)
        left = np.flatnonzero((held != keys) & (held != 0))
        while len(left):
            slot[left] = (slot[left] + 1) & ((1 << self.bits) - 1)
            held = self.keys[slot[left]]
            same = held == keys[left]
            found[left[same]] = self.entry[slot[left[same]]]
            left = left[~same & (held != 0)]
        return found

    def _add(self, keys: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> None:
        for name, size in (("start", self.n + len(keys)), ("count", self.n + len(keys)), ("pool", self.used + len(ids))):
            old = getattr(self, name)
            if size > len(old):
                grown = np.zeros(max(size, len(old) * 3 // 2), dtype=old.dtype)
                grown[: len(old)] = old
                setattr(self, name, grown)
        entry = np.arange(self.n, self.n + len(keys), dtype=np.int32)
        self.start[entry] = self.used + np.cumsum(counts) - counts
        self.count[entry] = counts
        self.pool[self.used : self.used + len(ids)] = ids
        self.n, self.used = self.n + len(keys), self.used + len(ids)
        slot, left = self._slot(keys), np.arange(len(keys))
        while len(left):
            free = left[self.keys[slot[left]] == 0]
            self.keys[slot[free]] = keys[free]
            won = free[self.keys[slot[free]] == keys[free]]
            self.entry[slot[won]] = entry[won]
            left = left[self.keys[slot[left]] != keys[left]]
            slot[left] = (slot[left] + 1) & ((1 << self.bits) - 1)

    def ids(self, keys: np.ndarray, span: Callable[[np.ndarray], list]) -> tuple[np.ndarray, np.ndarray]:
        """Counts per span and all ids in order; ``span`` gives the tokenizer's input for new spans."""
        keys = np.maximum(keys, np.uint64(1))
        found = self._find(keys)
        if len(missing := np.flatnonzero(found < 0)):
            new, first = np.unique(keys[missing], return_index=True)
            if self.n and self.n + len(new) > 1 << (self.bits - 1):
                self._clear()
                return self.ids(keys, span)
            while len(new) > 1 << (self.bits - 1):
                self.bits += 1
                self._clear()
            for at in range(0, len(new), _SPANS_AT_ONCE):
                part = slice(at, at + _SPANS_AT_ONCE)
                self._add(new[part], *self.encode(span(missing[first[part]])))
            found[missing] = self._find(keys[missing])
        counts = self.count[found].astype(np.int64)
        return counts, self.pool[ranges(self.start[found], counts)]


# 0 other byte, 1 white space, 2 letter or digit, 3 punctuation; ASCII only.
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[[9, 10, 11, 12, 13, 32]] = 1
for _c in range(33, 127):
    _KIND[_c] = 2 if chr(_c).isalnum() else 3
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


# Told apart from ordinary spans that differ from a special token only in case.
_SPECIAL = np.uint64(0x9E3779B97F4A7C15)


def _span_starts(data: np.ndarray, starts: np.ndarray, special: list[tuple[int, int]]) -> np.ndarray:
    kind = _KIND[data[: starts[-1]]]
    before, here = kind[:-1], kind[1:]
    cut = (here == 1) & (before >= 2) | (here == 3) & (before == 2)
    # After a non-ASCII character, cut only if it cannot be white space itself
    # (U+0085 and U+00A0 start with byte C2, the others with E1 to E3).
    if len(data) > 11:
        lead2, lead3 = data[: len(kind) - 3], data[1 : len(kind) - 2]
        safe = (lead3 != 0xC2) & ((lead2 < 0xE1) | (lead2 > 0xE3))
        cut[2:] |= (here[2:] == 1) & (before[2:] == 0) & safe
    first = np.zeros(len(kind), dtype=bool)
    first[1:] = cut
    # The newline after each text is a span of its own, dropped later.
    first[starts[:-1]] = True
    first[starts[1:] - 1] = True
    for begin, end in special:
        first[begin:end] = False
        first[[begin, end]] = True
    return np.flatnonzero(first)


def encode_texts(table: SpanTable, texts: pa.Array, fold_case: bool) -> Iterator[tuple[int, np.ndarray]]:
    """(row, ids) of every text, in order. ``fold_case``: the tokenizer ignores ASCII case."""
    for lo, hi, data, starts in text_slices(texts):
        raw = data.tobytes()
        special = [m.span() for m in table.special.finditer(raw)] if table.special else []
        begin = _span_starts(data, starts, special)
        end = np.concatenate([begin[1:], starts[-1:]])
        ends_text = np.zeros(len(begin), dtype=bool)
        ends_text[np.searchsorted(begin, starts[1:] - 1)] = True
        begin_in, end_in = begin[~ends_text], end[~ends_text]
        keys = hash_spans(_LOWER[data] if fold_case else data, begin_in, end_in)
        keys[np.searchsorted(begin_in, [b for b, _ in special]).astype(np.int64)] ^= _SPECIAL
        counts, ids = table.ids(
            keys, lambda at, b=begin_in, e=end_in, r=raw: [r[i:j] for i, j in zip(b[at].tolist(), e[at].tolist())]
        )
        total = np.concatenate([[0], np.cumsum(counts)])
        bounds = total[np.searchsorted(begin_in, starts)]
        for row in range(lo, hi):
            yield row, ids[bounds[row - lo] : bounds[row - lo + 1]]


def _ragged(parts: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    counts = np.fromiter(map(len, parts), dtype=np.int32, count=len(parts))
    return counts, np.fromiter((i for p in parts for i in p), dtype=np.uint16, count=int(counts.sum()))


@cache
def byte_bpe(path: str) -> SpanTable:
    """The byte-level vocabulary of a rank file.

    Rank files do not list special tokens; those of the ``tokenizers`` file of
    the same name beside it count, if there is one.
    """
    import tiktoken

    special, full = {}, os.path.splitext(path)[0] + ".json"
    if os.path.exists(full):
        with open(full, encoding="utf-8") as f:
            special = {t["content"]: t["id"] for t in json.load(f)["added_tokens"]}

    with open(path, "rb") as f:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, f)}
    encoding = tiktoken.Encoding(
        os.path.basename(path), pat_str=BYTE_BPE_PATTERN, mergeable_ranks=ranks, special_tokens=special
    )

    def encode(spans: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        texts = [s.decode() for s in spans]
        return _ragged([[special[t]] if t in special else encoding.encode_ordinary(t) for t in texts])

    return SpanTable(encode, special=special)


@cache
def word_bpe(path: str) -> SpanTable:
    """A ``tokenizers`` file whose pieces mark word ends and which ignores case and white space."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    closes = np.zeros(tokenizer.get_vocab_size(), dtype=bool)
    closes[[i for piece, i in tokenizer.get_vocab().items() if piece.endswith("</w>")]] = True

    def encode(spans: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        texts = [s.decode().strip(" \t\n\r\x0b\x0c") for s in spans]
        # Words of letters alone are encoded as one text and parted at word ends.
        plain = np.fromiter((t.isalpha() for t in texts), dtype=bool, count=len(texts))
        joined = " ".join(t for t, p in zip(texts, plain) if p)
        ids = np.array(tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, dtype=np.uint16)
        ends = np.flatnonzero(closes[ids]) + 1
        if len(ends) != plain.sum():
            return _ragged([e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
        counts = np.zeros(len(texts), dtype=np.int32)
        counts[plain] = np.diff(ends, prepend=0)
        others = [t for t, p in zip(texts, plain) if not p]
        rest_counts, rest = _ragged([e.ids for e in tokenizer.encode_batch_fast(others, add_special_tokens=False)])
        counts[~plain] = rest_counts
        out = np.empty(int(counts.sum()), dtype=np.uint16)
        from_plain = np.repeat(plain, counts)
        out[from_plain], out[~from_plain] = ids, rest
        return counts, out

    return SpanTable(encode, special=special)
