"""Language identification with a small byte-level convolutional network.

Every text is cut into windows of a fixed number of bytes. A window's bytes
are embedded and convolved with filters of several widths; each filter's
largest response over the window feeds a softmax over the languages. A text
gets the language with the highest mean probability, weighted by the bytes in
each window. The network is trained in numpy on labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.staging import bounded_sample
from ledgerlens.llm.textbytes import text_slices

WINDOW = 512
WIDTHS = (2, 3, 4)
FILTERS = 8
EMBEDDING = 8
UNKNOWN = "und"
_BATCH = 256


@dataclass
class LanguageModel:
    """``taps[width]`` maps a byte and its place in a filter to that place's part of each response."""

    languages: list[str]
    taps: dict[int, np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _pooled(windows: np.ndarray, taps: dict[int, np.ndarray]) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """The largest response of each filter in each window, before bias, and the responses."""
    best, responses = [], {}
    for width, table in taps.items():
        n = windows.shape[1] - width + 1
        r = np.take(table[0], windows[:, :n], axis=0)
        for k in range(1, width):
            r += np.take(table[k], windows[:, k : k + n], axis=0)
        best.append(r.max(axis=1))
        responses[width] = r
    return np.concatenate(best, axis=1), responses


def window_probabilities(model: LanguageModel, windows: np.ndarray) -> np.ndarray:
    hidden = np.maximum(_pooled(windows, model.taps)[0] + model.bias, 0)
    return _softmax(hidden @ model.out + model.out_bias)


def cut_windows(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fixed-length windows over all texts, zero-padded at text ends; their texts and byte counts."""
    sizes = np.diff(starts) - 1
    count = np.maximum(-(-sizes // WINDOW), 1)
    text_of = np.repeat(np.arange(len(sizes)), count)
    nth = np.arange(len(text_of)) - np.repeat(np.cumsum(count) - count, count)
    begin = starts[text_of] + nth * WINDOW
    length = np.minimum(starts[text_of + 1] - 1 - begin, WINDOW)
    padded = np.concatenate([data, np.zeros(WINDOW, dtype=np.uint8)])
    windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[begin]
    partial = np.flatnonzero(length < WINDOW)
    windows[partial] *= np.arange(WINDOW) < length[partial, None]
    return windows, text_of, length


def train(texts: list[str], languages: list[str], passes: int = 4, seed: int = 7) -> LanguageModel | None:
    """Fit the network with Adam on windows of the texts, some cut short; None without texts."""
    if not texts:
        return None
    names = sorted(set(languages))
    rng = np.random.default_rng(seed)
    target_of = np.array([names.index(x) for x in languages])
    windows, target = [], []
    for lo, _, data, starts in text_slices(pa.array(texts, pa.string())):
        w, text_of, length = cut_windows(data, starts)
        # A few windows a text are enough, since long texts would outweigh the others: its first, middle and last.
        first, last = np.searchsorted(text_of, text_of), np.searchsorted(text_of, text_of, side="right") - 1
        place = np.arange(len(text_of))
        few = ((place == first) | (place == (first + last) // 2) | (place == last)) & (length > 0)
        windows.append(w[few])
        target.append(target_of[lo + text_of[few]])
    windows, target = np.concatenate(windows), np.concatenate(target)

    f32 = np.float32
    embed = rng.normal(0, 0.5, (256, EMBEDDING)).astype(f32)
    embed[0] = 0
    p = {f"w{w}": rng.normal(0, (w * EMBEDDING) ** -0.5, (w, EMBEDDING, FILTERS)).astype(f32) for w in WIDTHS}
    p |= {
        "embed": embed,
        "bias": np.zeros(FILTERS * len(WIDTHS), f32),
        "out": rng.normal(0, 0.2, (FILTERS * len(WIDTHS), len(names))).astype(f32),
        "out_bias": np.zeros(len(names), f32),
    }
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in p.items()}
    share = np.bincount(target, minlength=len(names)) / len(target)
    step = 0
    for _ in range(passes):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), 64):
            chosen = order[at : at + 64]
            x, y = windows[chosen].copy(), target[chosen]
            # Short inputs are common, so a third of the windows lose their tail.
            short = np.flatnonzero(rng.random(len(x)) < 0.35)
            x[short] *= np.arange(WINDOW) < rng.integers(8, 160, len(short))[:, None]
            taps = {w: np.einsum("be,kef->kbf", p["embed"], p[f"w{w}"]) for w in WIDTHS}
            pooled, responses = _pooled(x, taps)
            hidden = np.maximum(pooled + p["bias"], 0)
            error = _softmax(hidden @ p["out"] + p["out_bias"])
            error[np.arange(len(y)), y] -= 1
            error *= (1 / (len(names) * share[y]))[:, None].astype(f32) / len(y)
            back = (error @ p["out"].T) * (hidden > 0)
            g = {"out": hidden.T @ error, "out_bias": error.sum(0), "bias": back.sum(0), "embed": np.zeros_like(embed)}
            for j, w in enumerate(WIDTHS):
                peak = responses[w].argmax(axis=1)
                part = back[:, j * FILTERS : (j + 1) * FILTERS]
                kernel = np.zeros_like(p[f"w{w}"])
                for k in range(w):
                    byte = x[np.arange(len(x))[:, None], peak + k]
                    kernel[k] = np.einsum("nfe,nf->ef", p["embed"][byte], part)
                    np.add.at(g["embed"], byte, part[:, :, None] * p[f"w{w}"][k].T[None])
                g[f"w{w}"] = kernel
            g["embed"][0] = 0
            step += 1
            for k, grad in g.items():
                m, v = moments[k]
                m += 0.1 * (grad - m)
                v += 0.001 * (grad * grad - v)
                p[k] = p[k] - f32(0.01) * (m / f32(1 - 0.9**step)) / (np.sqrt(v / f32(1 - 0.999**step)) + f32(1e-8))
    taps = {w: np.einsum("be,kef->kbf", p["embed"], p[f"w{w}"]).astype(f32) for w in WIDTHS}
    return LanguageModel(names, taps, p["bias"], p["out"], p["out_bias"])


def training_sample(docs: DataFrame, usable: Column, rows: int, max_chars: int) -> tuple[list[str], list[str]]:
    """At most ``rows`` texts of up to ``max_chars`` characters with their languages, chosen by a hash of their id.

    Each language has an equal share of the rows, so that a rare one is learned from all that it has.
    """
    short = docs.filter(usable & F.col("lang").isNotNull() & (F.length("text") <= max_chars))
    share = -(-rows // max(short.select("lang").distinct().count(), 1))
    in_language = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    drawn = short.select("doc_id", "lang", F.row_number().over(in_language).alias("nth")).filter(F.col("nth") <= share)
    picked = bounded_sample(short, drawn.select("doc_id", "lang"), "lang", rows)
    return [r["text"] for r in picked], [r["lang"] for r in picked]


def predict_language(docs: DataFrame, model: LanguageModel | None, columns: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The given columns with ``lang_pred`` and ``score``, the mean probability of that language.

    A text that is null, has no letter, or meets no model is ``und`` with score 0.
    """
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    source = docs.select(*columns, letters.alias("__letters"), F.col("text").alias("__text"))
    shape = source.select(*columns).schema
    ddl = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in shape] + ["lang_pred string", "score double"])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*(model.languages if model else []), UNKNOWN], dtype=object)
        for batch in batches:
            worded = batch.column(len(columns)).to_numpy(zero_copy_only=False).astype(bool)
            for lo, hi, data, starts in text_slices(batch.column(len(columns) + 1)):
                best, score = np.full(hi - lo, len(names) - 1), np.zeros(hi - lo)
                if model:
                    windows, text_of, length = cut_windows(data, starts)
                    p = np.concatenate(
                        [window_probabilities(model, windows[i : i + _BATCH]) for i in range(0, len(windows), _BATCH)]
                    )
                    weight = np.maximum(length, 1)
                    first = np.searchsorted(text_of, np.arange(hi - lo))
                    mean = np.add.reduceat(p * weight[:, None], first) / np.add.reduceat(weight, first)[:, None]
                    known = worded[lo:hi]
                    best[known] = mean[known].argmax(axis=1)
                    score[known] = np.clip(mean[known].max(axis=1), 0, 1)
                same = [batch.column(i).slice(lo, hi - lo) for i in range(len(columns))]
                yield pa.RecordBatch.from_arrays(
                    [*same, pa.array(names[best], pa.string()), pa.array(score)], names=[*columns, "lang_pred", "score"]
                )

    return source.mapInArrow(predict, ddl)
