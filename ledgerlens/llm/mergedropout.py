"""SentencePiece segmentation with seeded merge dropout, and its inverse.

Byte-pair merging keeps an agenda of adjacent pieces that could merge, best
score first. With dropout, some candidates are skipped when they come up. A
hash keyed by seed, document and place in the text decides which, so every
occurrence of a word is segmented on its own, every seed gives another
segmentation, and the same seed gives the same one on any cluster. Decoding
restores the text exactly, whatever was skipped.

Merges never cross a space that follows another character, so texts are cut
there. The candidates of a chunk come up in a fixed order, so its segmentation
follows from which of them are skipped, counted in that order. A worker keeps
the segmentation of each chunk and list of skips that it has met, and makes new
ones together: short chunks as rows of a matrix, long ones with a heap.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlens.llm.spanids import SpanTable, tokenizer_file
from ledgerlens.llm.textbytes import hash_spans, mix, ranges, text_slices

_SPACE = "▁"
_SHORT = 48
_NONE = np.int32(1 << 30)
ENCODED = "doc_id long, ids binary"


@dataclass(frozen=True)
class Dropout:
    """``rate``: share of merge candidates skipped."""

    rate: float = 0.1
    seed: int = 1


def _open_model(path: str):
    """A SentencePiece model and the ids of its ordinary pieces."""
    import sentencepiece

    sp = sentencepiece.SentencePieceProcessor(model_file=path)
    special = (sp.is_control, sp.is_unknown, sp.is_byte, sp.is_unused)
    return sp, [i for i in range(sp.get_piece_size()) if not any(test(i) for test in special)]


class Decoder:
    """The bytes of every piece, which is all that decoding needs."""

    def __init__(self, path: str):
        sp, normal = _open_model(path)
        raw = [b""] * sp.get_piece_size()
        for i in normal:
            raw[i] = sp.id_to_piece(i).replace(_SPACE, " ").encode()
        for b in range(256):
            raw[sp.piece_to_id(f"<0x{b:02X}>")] = bytes([b])
        self.size = np.fromiter(map(len, raw), dtype=np.int64, count=len(raw))
        self.start = np.cumsum(self.size) - self.size
        self.raw = np.frombuffer(b"".join(raw), dtype=np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        """The UTF-8 text of a document's ids."""
        ids = np.asarray(ids, dtype=np.int64)
        return self.raw[ranges(self.start[ids], self.size[ids])][1:].tobytes()


class Pieces:
    """The vocabulary of a SentencePiece BPE model and its merges, as arrays."""

    def __init__(self, path: str):
        sp, normal = _open_model(path)
        n = sp.get_piece_size()
        self.id_of = {sp.id_to_piece(i): i for i in normal}
        self.byte_id = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        # Characters that occur only inside longer pieces get numbers past the vocabulary.
        symbols = dict(self.id_of)
        for piece in self.id_of:
            for char in piece:
                symbols.setdefault(char, len(symbols) + n)
        self.n, self.symbols = n, symbols
        by_score = sorted(normal, key=lambda i: (-sp.get_score(i), i))
        scores = [sp.get_score(i) for i in by_score]
        rank, self.rank = 0, np.full(n, _NONE, dtype=np.int32)
        for k, i in enumerate(by_score):
            rank = rank if k and scores[k] == scores[k - 1] else k
            self.rank[i] = rank
        self.pairs = {
            (symbols[p[:k]], symbols[p[k:]]): i
            for p, i in self.id_of.items()
            for k in range(1, len(p))
            if p[:k] in symbols and p[k:] in symbols
        }
        self.pair_bits = max(len(self.pairs) * 8, 2).bit_length()
        self.pair_key = np.zeros(1 << self.pair_bits, dtype=np.uint64)
        self.pair_id = np.zeros(1 << self.pair_bits, dtype=np.int32)
        for (a, b), i in self.pairs.items():
            key = a << 32 | b | 1 << 63
            slot = int(self._slot(np.array([key], dtype=np.uint64))[0])
            while self.pair_key[slot]:
                slot = (slot + 1) % len(self.pair_key)
            self.pair_key[slot], self.pair_id[slot] = key, i

    def _slot(self, key: np.ndarray) -> np.ndarray:
        return (mix(key) >> np.uint64(64 - self.pair_bits)).astype(np.int64)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair merges into, or -1."""
        key = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64) | np.uint64(1 << 63)
        slot = self._slot(key)
        held = self.pair_key[slot]
        out = np.where(held == key, self.pair_id[slot], -1)
        left_over = np.flatnonzero((held != key) & (held != 0))
        while len(left_over):
            slot[left_over] = (slot[left_over] + 1) % len(self.pair_key)
            held = self.pair_key[slot[left_over]]
            same = held == key[left_over]
            out[left_over[same]] = self.pair_id[slot[left_over[same]]]
            left_over = left_over[~same & (held != 0)]
        return out


def skip_gaps(keys: np.ndarray, nth: np.ndarray | int, rate: float) -> np.ndarray:
    """How many candidates pass before the ``nth`` skip of each key, counted from the skip before it."""
    if not rate:
        return np.full(len(keys), _NONE, dtype=np.int64)
    drawn = mix(keys + mix(np.atleast_1d(nth).astype(np.uint64) + np.uint64(1))) >> np.uint64(11)
    gaps = np.log((drawn.astype(np.float64) + 0.5) / (1 << 53)) / np.log1p(-rate)
    return np.minimum(gaps, _NONE).astype(np.int64)


def merge_rows(
    pieces: Pieces, rows: np.ndarray, sizes: np.ndarray, skips: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the symbols of many short chunks, one merge a chunk and round; sizes are changed in place.

    ``skips`` has the numbers of the skipped candidates of each chunk. Returns
    the rows and how many candidates came up in each.
    """
    n, width = rows.shape
    seen = np.zeros(n, dtype=np.int64)
    joined = np.full((n, width), -1, dtype=np.int32)

    def look(row: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The merges of pairs given in order of row and place."""
        found = pieces.merged(rows[row, at], rows[row, at + 1])
        ok = np.flatnonzero(found >= 0)
        r = row[ok]
        number = seen[r] + np.arange(len(r)) - np.searchsorted(r, r)
        seen[:] += np.bincount(r, minlength=n)
        found[ok[(skips[r] == number[:, None]).any(axis=1)]] = -1
        return found

    row, at = np.nonzero(np.arange(width - 1) < sizes[:, None] - 1)
    joined[row, at] = look(row, at)
    rank = np.where(joined >= 0, pieces.rank[joined], _NONE)
    live = np.arange(n)
    place = np.arange(width)
    while True:
        part = rank[live]
        best = part.argmin(axis=1)
        going = part[np.arange(len(live)), best] < _NONE
        live, best = live[going], best[going]
        if not len(live):
            return rows, seen
        rows[live, best] = joined[live, best]
        # Close the gap that the right-hand piece leaves.
        take = np.minimum(place + (place > best[:, None]), width - 1)
        rows[live] = np.take_along_axis(rows[live], take, axis=1)
        joined[live] = np.take_along_axis(joined[live], take, axis=1)
        rank[live] = np.take_along_axis(rank[live], take, axis=1)
        sizes[live] -= 1
        joined[live, sizes[live] - 1] = -1
        rank[live, sizes[live] - 1] = _NONE
        for r, a in ((live[best > 0], best[best > 0] - 1), (live[best < sizes[live] - 1], best[best < sizes[live] - 1])):
            found = look(r, a)
            joined[r, a] = found
            rank[r, a] = np.where(found >= 0, pieces.rank[found], _NONE)


def merge_long(pieces: Pieces, symbols: list[int], skips: set[int]) -> list[int]:
    """Merge one chunk of any length with a heap as its agenda; ``skips`` has the numbers of the skipped candidates."""
    n = len(symbols)
    piece, after, before = list(symbols), list(range(1, n + 1)), list(range(-1, n - 1))
    end = list(range(1, n + 1))
    agenda: list[tuple] = []
    number = count()

    def offer(a: int) -> None:
        b = after[a]
        if b >= n or (found := pieces.pairs.get((piece[a], piece[b]))) is None:
            return
        if next(number) in skips:
            return
        heapq.heappush(agenda, (int(pieces.rank[found]), a, b, end[b], found))

    for i in range(n - 1):
        offer(i)
    gone = [False] * n
    while agenda:
        _, a, b, stop, found = heapq.heappop(agenda)
        if gone[a] or gone[b] or after[a] != b or end[b] != stop:
            continue
        piece[a], end[a], after[a], gone[b] = found, stop, after[b], True
        if after[a] < n:
            before[after[a]] = a
        if before[a] >= 0:
            offer(before[a])
        offer(a)
    return [p for p, g in zip(piece, gone) if not g]


class Encoder:
    """Encodes texts with one model and one dropout setting."""

    def __init__(self, path: str, dropout: Dropout):
        self.pieces, self.dropout = Pieces(path), dropout
        # Characters of the chunks met so far; those that no piece knows are numbered by code point past 2^24.
        self.symbol = np.arange(0x110000, dtype=np.int32) + (1 << 24)
        for text, i in self.pieces.symbols.items():
            if len(text) == 1 and text != _SPACE:
                self.symbol[ord(text)] = i
        self.symbol[ord(" ")] = self.pieces.symbols.get(_SPACE, ord(" ") + (1 << 24))
        # Segmentations with skips are many and rare; in a table of their own they do not displace the common ones.
        self.whole = SpanTable(self._segment, bits=20)
        self.skipping = SpanTable(self._segment, bits=21)

    def _segment(self, chunks: list[tuple[bytes, int, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """For each chunk, key and its first skips: how many candidates came up, and then the ids.

        Chunks too long for a matrix take all skips that their key gives.
        """
        texts = [c.decode() for c, _, _ in chunks]
        skips = np.array([s for _, _, s in chunks], dtype=np.int64).reshape(len(chunks), -1)
        seen = np.zeros(len(chunks), dtype=np.int64)
        sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        symbols = self.symbol[np.frombuffer("".join(texts).encode("utf-32-le"), dtype="<u4")]
        first = np.cumsum(sizes) - sizes
        counts = sizes.copy()
        edges = [0, 4, 8, 12, 16, 24, _SHORT]
        flat, owner = [], []
        for low, high in zip(edges, edges[1:]):
            for group in np.array_split(chosen := np.flatnonzero((sizes > low) & (sizes <= high)), len(chosen) // 20000 + 1):
                if not len(group):
                    continue
                rows = np.zeros((len(group), high + 1), dtype=np.int32)
                filled = np.arange(high + 1) < sizes[group, None]
                rows[filled] = symbols[ranges(first[group], sizes[group])]
                left = sizes[group].copy()
                rows, seen[group] = merge_rows(self.pieces, rows, left, skips[group])
                counts[group] = left
                flat.append(rows[np.arange(high + 1) < left[:, None]])
                owner.append(np.repeat(group, left))
        for i in np.flatnonzero(sizes > _SHORT):
            # Each of the merges, fewer than the symbols, brings up two candidates at most.
            draws = np.arange(3 * sizes[i] if self.dropout.rate else 0)
            gaps = skip_gaps(np.full(len(draws), chunks[i][1], dtype=np.uint64), draws, self.dropout.rate)
            places = np.cumsum(gaps + 1) - 1
            skipped = set(places[places < len(draws)].tolist())
            merged = merge_long(self.pieces, symbols[first[i] : first[i] + sizes[i]].tolist(), skipped)
            counts[i] = len(merged)
            flat.append(np.array(merged, dtype=np.int32))
            owner.append(np.full(len(merged), i))
        flat, owner = np.concatenate(flat), np.concatenate(owner)
        flat = flat[np.argsort(owner, kind="stable")]
        counts, ids = self._with_bytes(flat, counts)
        return counts + 1, np.insert(ids, np.cumsum(counts) - counts, seen.astype(np.uint16))

    def _with_bytes(self, flat: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Write characters without a piece of their own as the ids of their bytes."""
        odd = np.flatnonzero(flat >= self.pieces.n)
        if not len(odd):
            return counts, flat.astype(np.uint16)
        chars = {v: k for k, v in self.pieces.symbols.items() if v >= self.pieces.n}
        spelled = [
            self.pieces.byte_id[list((chr(s - (1 << 24)) if s >= 1 << 24 else chars[s]).encode())]
            for s in flat[odd].tolist()
        ]
        size = np.ones(len(flat), dtype=np.int64)
        size[odd] = [len(s) for s in spelled]
        out = np.repeat(flat, size)
        out[np.repeat(np.isin(np.arange(len(flat)), odd, assume_unique=True), size)] = np.concatenate(spelled)
        total = np.concatenate([[0], np.cumsum(size)])
        bounds = np.concatenate([[0], np.cumsum(counts)])
        return np.diff(total[bounds]), out.astype(np.uint16)

    def _chunk_ids(
        self, data: np.ndarray, begin: np.ndarray, end: np.ndarray, own: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Counts per chunk and all ids in order; ``own`` is the key of each occurrence.

        Chunks are looked up without skips first. Those where the next skip
        comes before the last candidate are looked up again with that skip.
        """
        raw = data.tobytes()
        keys = hash_spans(data, begin, end)
        if self.dropout.rate:
            # Long chunks hardly ever take the same skips twice.
            keys = np.where(end - begin > _SHORT, keys ^ own, keys)
        counts = np.zeros(len(begin), dtype=np.int64)
        left, skips = np.arange(len(begin)), np.empty((len(begin), 0), dtype=np.int64)
        after = np.zeros(len(begin), dtype=np.int64)
        done = []
        while len(left):

            def chunk(at, left=left, skips=skips):
                i = left[at]
                return [(raw[a:b], k, s) for a, b, k, s in zip(begin[i].tolist(), end[i].tolist(), own[i].tolist(), skips[at])]

            table = self.skipping if skips.shape[1] else self.whole
            size, ids = table.ids(keys, chunk)
            head = np.cumsum(size) - size
            skip = after + skip_gaps(own[left], skips.shape[1], self.dropout.rate)
            more = skip < ids[head]
            whole = ~more
            counts[left[whole]] = size[whole] - 1
            done.append((left[whole], ids[ranges(head[whole] + 1, size[whole] - 1)]))
            left, after, keys = left[more], skip[more] + 1, mix(keys[more] + skip[more].astype(np.uint64) + np.uint64(1))
            skips = np.column_stack([skips[more], skip[more]])
        start = np.cumsum(counts) - counts
        out = np.empty(int(counts.sum()), dtype=np.uint16)
        for i, ids in done:
            out[ranges(start[i], counts[i])] = ids
        return counts, out

    def encode(self, texts: pa.Array, names: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """(row, ids) of every text; the skips of a text depend on its name, an integer."""
        seed = mix(np.array([self.dropout.seed], dtype=np.uint64))
        salt = mix(mix(names.astype(np.int64).view(np.uint64)) + seed)
        for lo, hi, data, starts in text_slices(texts, prefix=b" ", size=1 << 20):
            body = data[: starts[-1]]
            space = body == 32
            first = np.zeros(len(body), dtype=bool)
            first[1:] = space[1:] & ~space[:-1]
            line = body == 10
            first |= line
            first[1:] |= line[:-1]
            first[starts[:-1]] = True
            begin = np.flatnonzero(first)
            end = np.append(begin[1:], starts[-1])
            inner = np.ones(len(begin), dtype=bool)
            inner[np.searchsorted(begin, starts[1:] - 1)] = False
            begin, end = begin[inner], end[inner]
            bounds = np.searchsorted(begin, starts)
            place = np.arange(len(begin)) - np.repeat(bounds[:-1], np.diff(bounds))
            own = mix(np.repeat(salt[lo:hi], np.diff(bounds)) + place.astype(np.uint64))
            counts, ids = self._chunk_ids(data, begin, end, own)
            total = np.concatenate([[0], np.cumsum(counts)])[bounds]
            for row in range(lo, hi):
                yield row, ids[total[row - lo] : total[row - lo + 1]]


@cache
def _encoder(path: str, dropout: Dropout) -> Encoder:
    return Encoder(path, dropout)


@cache
def _decoder(path: str) -> Decoder:
    return Decoder(path)


def _names(column: pa.Array) -> np.ndarray:
    return column.cast(pa.int64()).fill_null(-1).to_numpy(zero_copy_only=False)


def encode_documents(docs: DataFrame, dropout: Dropout = Dropout(), model: str | None = None) -> DataFrame:
    """(doc_id, ids): the piece ids of every whole text as little-endian unsigned 16-bit integers.

    Null texts count as empty and have no text to restore but "". Repeated
    rows get equal ids; other columns are ignored.
    """
    path = model or tokenizer_file("piece_bpe_32k.model")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(path, dropout)
        for batch in batches:
            held, ids_of = 0, []
            first = 0
            for row, ids in encoder.encode(batch.column(1), _names(batch.column(0))):
                ids_of.append(ids.astype("<u2").tobytes())
                held += len(ids_of[-1])
                if held > 8 << 20 or row + 1 == batch.num_rows:
                    doc = batch.column(0).slice(first, len(ids_of))
                    yield pa.RecordBatch.from_arrays([doc, pa.array(ids_of, pa.binary())], names=["doc_id", "ids"])
                    first, held, ids_of = row + 1, 0, []

    return docs.select("doc_id", "text").mapInArrow(run, ENCODED)


def decode_documents(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """(doc_id, ids, text) from the ids that :func:`encode_documents` gives, with any dropout."""
    path = model or tokenizer_file("piece_bpe_32k.model")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _decoder(path)
        for batch in batches:
            for lo in range(0, batch.num_rows, 512):
                part = batch.slice(lo, 512)
                texts = [decoder.decode(np.frombuffer(i, "<u2")) for i in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.binary()).cast(pa.string())],
                    names=["doc_id", "ids", "text"],
                )

    return encoded.select("doc_id", "ids").mapInArrow(run, ENCODED + ", text string")
