"""Quality rules: text statistics and a learned verdict.

The verdict comes from a logistic regression on hashed word and character
n-grams. It is fitted on labelled texts, its scores are turned into
probabilities on labelled texts kept apart, and a text is kept if its
probability of good quality reaches a fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.staging import bounded_sample
from ledgerlens.llm.textbytes import SPACE, chain, hash_spans, lines, mix, text_slices, words

BITS = 17
GRAM = 4
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 50
    max_repeat_percent: int = 50
    keep_from: float = 0.3


@dataclass(frozen=True)
class QualityModel:
    """Weights of the hashed words and character n-grams, and the calibration line."""

    word: np.ndarray
    gram: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Masks of the keys that occur more than once, and of those that occurred before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    again = np.zeros(len(keys), dtype=bool)
    again[order[1:]] = same
    any_ = again.copy()
    any_[order[:-1]] |= same
    return any_, again


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def text_statistics(data, starts, begin, end, keys) -> dict[str, np.ndarray]:
    """Per text: words, their characters, symbols, repeated lines, words in repeated three-word windows."""
    body = data[: starts[-1]]
    bounds = np.searchsorted(begin, starts)
    n_words = np.diff(bounds)
    text_of = np.repeat(np.arange(len(n_words)), n_words)
    salt = mix(np.arange(1, len(starts), dtype=np.uint64))

    covered = np.zeros(len(keys), dtype=bool)
    if len(keys) >= 3:
        inside = text_of[2:] == text_of[:-2]
        windows = np.flatnonzero(inside)
        often, _ = _repeats(chain(keys, 3)[windows] ^ salt[text_of[windows]])
        for k in range(3):
            covered[windows[often] + k] = True

    line_begin, line_end = lines(data)
    worded = np.searchsorted(begin, line_end) > np.searchsorted(begin, line_begin)
    line_begin, line_end = line_begin[worded], line_end[worded]
    line_text = np.searchsorted(starts, line_begin, side="right") - 1
    _, again = _repeats(hash_spans(data, line_begin, line_end) ^ salt[line_text])
    return {
        "n_words": n_words,
        "word_chars": _per_text(((body & 0xC0) != 0x80) & ~SPACE[body], starts),
        "n_symbols": _per_text(_SYMBOL[body], starts),
        "n_dup_lines": np.bincount(line_text[again], minlength=len(n_words)),
        "n_repeat_words": _per_text(covered, bounds),
    }


def _gram_buckets(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The bucket of the four bytes from each position; those that cross a text's end get the spare last bucket."""
    window = np.ndarray((starts[-1],), dtype="<u4", buffer=data, strides=(1,))
    out = ((window * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)).astype(np.int32)
    for k in range(GRAM):
        out[np.maximum(starts[1:] - 1 - k, starts[:-1])] = 1 << BITS
    return out


def _word_buckets(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - BITS)).astype(np.int32)


def _sums(weights: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(weights, dtype=np.float64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def probabilities(model: QualityModel, data, starts, begin, keys) -> np.ndarray:
    """The calibrated probability of good quality of each text."""
    bounds = np.searchsorted(begin, starts)
    word = _sums(model.word[_word_buckets(keys)], bounds) / np.maximum(np.diff(bounds), 1)
    gram = _sums(model.gram[_gram_buckets(data, starts)], starts) / np.maximum(np.diff(starts) - GRAM, 1)
    z = model.slope * (word + gram + model.bias) + model.shift
    return 1 / (1 + np.exp(-np.clip(z, -500, 500)))


def _fit(rows, column, value, labels, size: int, steps: int, rate: float, decay: float) -> np.ndarray:
    """Logistic regression on sparse features (row, column, value) by full-batch Adam."""
    w, m, v = np.zeros(size), np.zeros(size), np.zeros(size)
    balance = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9))
    for t in range(1, steps + 1):
        z = np.bincount(rows, w[column] * value, minlength=len(labels))
        error = balance * (1 / (1 + np.exp(-np.clip(z, -500, 500))) - labels) / len(labels)
        g = np.bincount(column, error[rows] * value, minlength=size) + decay * w
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-12)
    return w


def train(texts: list[str], labels: list[int], steps: int = 60) -> QualityModel | None:
    """Fit on four fifths of the texts and calibrate on the rest; None unless both labels occur."""
    labels = np.asarray(labels, dtype=np.float64)
    if len(set(labels.tolist())) < 2:
        return None
    row, column, value = [], [], []
    for lo, hi, data, starts in text_slices(pa.array(texts, pa.string())):
        begin, end = words(data)
        bounds = np.searchsorted(begin, starts)
        word, gram = _word_buckets(hash_spans(data, begin, end)), _gram_buckets(data, starts)
        for i in range(hi - lo):
            for part, base in ((word[bounds[i] : bounds[i + 1]], 0), (gram[starts[i] : starts[i + 1]], 1 << BITS)):
                bucket, n = np.unique(part[part < 1 << BITS], return_counts=True)
                row.append(np.full(len(bucket), lo + i, dtype=np.int32))
                column.append((bucket + base).astype(np.int32))
                value.append((n / max(n.sum(), 1)).astype(np.float32))
    n = len(texts)
    bias = 2 << BITS
    row = np.concatenate([*row, np.arange(n, dtype=np.int32)])
    column = np.concatenate([*column, np.full(n, bias, dtype=np.int32)])
    value = np.concatenate([*value, np.ones(n, dtype=np.float32)])
    apart = np.arange(n) % 5 == 4
    used = ~apart[row]
    fitted = np.where(apart, 0, 1).cumsum() - 1
    w = _fit(fitted[row[used]], column[used], value[used], labels[~apart], bias + 1, steps, 0.3, 1e-7)
    model = QualityModel(
        word=w[: 1 << BITS].astype(np.float32),
        gram=np.append(w[1 << BITS : bias], 0).astype(np.float32),
        bias=float(w[bias]),
    )
    z = np.bincount(row, w[column] * value, minlength=n)[apart]
    if len(set(labels[apart].tolist())) < 2:
        return model
    scale = max(float(np.abs(z).max()), 1e-9)
    k = len(z)
    line = _fit(
        np.concatenate([np.arange(k)] * 2),
        np.repeat([0, 1], k),
        np.concatenate([z / scale, np.ones(k)]),
        labels[apart],
        2,
        400,
        0.1,
        1e-4,
    )
    return QualityModel(model.word, model.gram, model.bias, slope=float(max(line[0], 1e-3) / scale), shift=float(line[1]))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int, max_chars: int) -> tuple[list[str], list[int]]:
    """At most ``rows`` labelled texts of up to ``max_chars`` characters, chosen by a hash of their id."""
    quality = labels.select("doc_id", F.col("quality").alias("__quality")).filter("__quality IN (0, 1)")
    short = docs.filter(F.length("text") <= max_chars)
    picked = bounded_sample(short, short.select("doc_id").join(quality, on="doc_id"), "__quality", rows)
    return [r["text"] for r in picked], [r["__quality"] for r in picked]


def score_quality(
    docs: DataFrame,
    model: QualityModel | None,
    rules: QualityRules = QualityRules(),
    columns: tuple[str, ...] = ("doc_id",),
    text_in: str | None = None,
) -> DataFrame:
    """The given columns with each text's statistics, ``base_failed``, ``probability`` and ``kept``.

    Null and empty texts have no words and fail. Without a model the base
    rules alone decide and the probability is null. To keep rows whole whatever
    their columns are called, pass them as one struct column. If ``text_in``
    names it, the text is read from there and each row moves with one copy of it.
    """
    source = docs.select(*columns, *([] if text_in else [F.col("text").alias("__text")]))
    shape = source.select(*columns).schema
    ddl = ", ".join(
        [f"`{f.name}` {f.dataType.simpleString()}" for f in shape]
        + [f"`{s}` long" for s in STATISTICS]
        + ["base_failed boolean", "probability double", "kept boolean"]
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(columns.index(text_in)).field("text") if text_in else batch.column(len(columns))
            for lo, hi, data, starts in text_slices(texts):
                begin, end = words(data)
                keys = hash_spans(data, begin, end)
                found = text_statistics(data, starts, begin, end, keys)
                n = found["n_words"]
                failed = (n < rules.min_words) | (100 * found["n_repeat_words"] > rules.max_repeat_percent * n)
                if model is None:
                    good, kept = pa.nulls(hi - lo, pa.float64()), ~failed
                else:
                    p = probabilities(model, data, starts, begin, keys)
                    good, kept = pa.array(p), ~failed & (p >= rules.keep_from)
                same = [batch.column(i).slice(lo, hi - lo) for i in range(len(columns))]
                new = [pa.array(found[s].astype(np.int64)) for s in STATISTICS]
                yield pa.RecordBatch.from_arrays(
                    [*same, *new, pa.array(failed), good, pa.array(kept)],
                    names=[*columns, *STATISTICS, "base_failed", "probability", "kept"],
                )

    return source.mapInArrow(score, ddl)
