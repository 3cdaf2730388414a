"""Byte-level helpers that turn Arrow batches of texts into words, spans and hashes.

Everything works on whole texts in slices of about a megabyte, so the memory a
task needs does not depend on how many texts a batch holds. Hashes are 64 bits
wide; two different words share one with a chance of about 5e-20.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_PAD = 8
_K1 = np.uint64(0x9E3779B97F4A7C15)
_K2 = np.uint64(0xD6E8FEB86659FD93)
_S = np.uint64(32)
_LANE = np.array([(1 << (8 * i)) - 1 for i in range(9)], dtype=np.uint64)

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    h = (h ^ (h >> _S)) * _K2
    h = (h ^ (h >> _S)) * _K2
    return h ^ (h >> _S)


def hand_back_memory() -> None:
    """Return freed memory to the machine: Spark reuses its Python workers, and their C library and Arrow would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def text_slices(
    texts: pa.Array, prefix: bytes = b"", size: int = SLICE_BYTES
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive rows of ``texts``, about ``size`` bytes at a time, as (first row, end row, bytes, text starts).

    Each text is preceded by ``prefix`` and followed by one newline, which its
    start offsets leave out of account: text ``i`` is
    ``bytes[starts[i] : starts[i + 1] - 1]``. Null texts are empty. The byte
    array carries eight spare bytes at its end.
    """
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64) + len(prefix) + 1
    ends = np.cumsum(lengths)
    lo = 0
    while lo < len(texts):
        base = ends[lo - 1] if lo else 0
        hi = max(lo + 1, int(np.searchsorted(ends, base + size, side="right")))
        joined = (b"\n" + prefix).join(texts.slice(lo, hi - lo).to_pylist())
        data = np.frombuffer(prefix + joined + b"\n" + bytes(_PAD), dtype=np.uint8)
        yield lo, hi, data, np.concatenate([[0], ends[lo:hi] - base])
        lo = hi
    hand_back_memory()


def words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes other than space and \\t to \\r."""
    space = SPACE[data[:-_PAD]]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    if len(space) and not space[0]:
        edges = np.concatenate([[0], edges])
    return edges[0::2], edges[1::2]


def lines(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the newline-terminated lines."""
    ends = np.flatnonzero(data[:-_PAD] == 10)
    return np.concatenate([[0], ends[:-1] + 1]).astype(np.int64), ends


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span."""
    window = np.ndarray((len(data) - _PAD + 1,), dtype="<u8", buffer=data, strides=(1,))
    size = ends - starts
    h = mix((window[starts] & _LANE[np.minimum(size, 8)]) + size.astype(np.uint64) * _K1)
    done, left = 8, np.flatnonzero(size > 8)
    while len(left):
        lane = window[starts[left] + done] & _LANE[np.minimum(size[left] - done, 8)]
        h[left] = mix(h[left] * _K1 + lane)
        done += 8
        left = left[size[left] > done]
    return h


def chain(h: np.ndarray, width: int) -> np.ndarray:
    """Hashes of ``width`` consecutive hashes, one per position where they start."""
    n = len(h) - width + 1
    out = h[:n].copy()
    for k in range(1, width):
        out = mix(out * _K1 + h[k : k + n])
    return out


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The integers of all ranges [start, start + count), one range after another."""
    total = int(counts.sum())
    first = np.cumsum(counts) - counts
    return np.repeat(starts - first, counts) + np.arange(total, dtype=np.int64)
