"""The best documents for each query by weighted terms, found with pair-bound MaxScore.

Spark deals the documents out in blocks. For every block a task builds posting
lists of the queries' terms, with the highest score that each term gives there,
and intersection lists of its frequent term pairs, with the highest score that
both terms give together. A query then works through its terms from the
strongest down. Terms whose summed bounds cannot lift a document into the best
``k`` found so far are only looked up for documents that other terms brought
up. The pairs make that sum smaller than single maxima do: few documents have
the best of two terms at once. Each task returns its best ``k`` documents per
query, of which Spark ranks the best.

All scores are integers; the order of documents never depends on rounding.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.staging import staged
from ledgerlens.llm.textbytes import hash_spans, text_slices

# Queries answered in one pass over the documents; more take further passes.
QUERIES_AT_ONCE = 2000
# Terms of a block, the most frequent ones, whose pairs have intersection lists.
PAIRED_TERMS = 24
RESULT = "item_id long, rank int, doc_id long, score long"
_POSTINGS = "doc_id long, n long, terms array<int>, counts array<int>"
_FOUND = "query int, doc_id long, score long"
_NO_ID = np.iinfo(np.int64).max
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_TERM = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def terms_of(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, term hashes, where each row's terms begin) for slices of ``texts``.

    Terms are runs of ASCII letters and digits and of all other characters
    beyond ASCII; only A to Z are lower-cased.
    """
    for lo, hi, data, starts in text_slices(texts):
        inside = _TERM[data[: starts[-1]]]
        # Every text ends with a newline, so the last run is closed.
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        begin, end = edges[0::2], edges[1::2]
        yield lo, hi, hash_spans(_LOWER[data], begin, end), np.searchsorted(begin, starts)


def _postings(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document its number of terms, and those in the sorted ``vocabulary`` with their counts."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, keys, bounds in terms_of(batch.column(1)):
                place = np.minimum(np.searchsorted(vocabulary, keys), max(len(vocabulary) - 1, 0))
                known = np.flatnonzero(vocabulary[place] == keys) if len(vocabulary) else place[:0]
                row = np.searchsorted(bounds, known, side="right") - 1
                pairs, counts = np.unique(row * len(vocabulary) + place[known], return_counts=True)
                row, term = np.divmod(pairs, max(len(vocabulary), 1))
                offsets = pa.array(np.searchsorted(row, np.arange(hi - lo + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(lo, hi - lo).cast(pa.int64()),
                        pa.array(np.diff(bounds).astype(np.int64)),
                        pa.ListArray.from_arrays(offsets, pa.array(term.astype(np.int32))),
                        pa.ListArray.from_arrays(offsets, pa.array(counts.astype(np.int32))),
                    ],
                    names=["doc_id", "n", "terms", "counts"],
                )

    return docs.select("doc_id", "text").mapInArrow(tokenize, _POSTINGS)


@dataclass
class Block:
    """Posting lists of a block of documents; ``start[t]`` to ``start[t + 1]`` are those of term ``t``."""

    ids: np.ndarray
    start: np.ndarray
    doc: np.ndarray
    score: np.ndarray
    best: np.ndarray
    # Place among the paired terms, or -1; then per pair the documents with both and the highest joint score.
    paired: np.ndarray
    both: list[list[np.ndarray]]
    joint: np.ndarray

    def postings(self, term: int) -> slice:
        return slice(self.start[term], self.start[term + 1])


def _block(batch: pa.RecordBatch, weights: np.ndarray, documents: int, length: int) -> Block:
    ids = batch.column(0).fill_null(_NO_ID).to_numpy(zero_copy_only=False)
    n = batch.column(1).to_numpy(zero_copy_only=False)
    terms = batch.column(2).flatten().to_numpy(zero_copy_only=False)
    tf = batch.column(3).flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    sizes = batch.column(2).value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    doc = np.repeat(np.arange(len(ids)), sizes)
    pressure = 100 - 50 + (50 * n * documents) // max(length, 1)
    score = weights[terms] * ((1_000_000_000 * tf) // (1000 * tf + 20 * pressure[doc]))

    order = np.argsort(terms, kind="stable")
    terms, doc, score = terms[order], doc[order], score[order]
    start = np.searchsorted(terms, np.arange(len(weights) + 1))
    best = np.zeros(len(weights), dtype=np.int64)
    np.maximum.at(best, terms, score)

    frequent = np.argsort(-np.diff(start), kind="stable")[:PAIRED_TERMS]
    paired = np.full(len(weights), -1)
    paired[frequent] = np.arange(len(frequent))
    dense = np.zeros((len(frequent), len(ids)), dtype=np.int64)
    for at, term in enumerate(frequent):
        here = slice(start[term], start[term + 1])
        dense[at, doc[here]] = score[here]
    both = [[np.flatnonzero((a > 0) & (b > 0)) for b in dense] for a in dense]
    joint = np.array([[(a + b)[d].max(initial=0) for b, d in zip(dense, row)] for a, row in zip(dense, both)])
    return Block(ids, start, doc, score, best, paired, both, joint.reshape(len(frequent), len(frequent)))


def _search(block: Block, terms: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """(documents, scores) of all documents of a block with a score of at least ``least``."""
    terms = terms[block.best[terms] > 0]
    terms = terms[np.argsort(block.best[terms], kind="stable")]
    best = block.best[terms]

    # Neighbouring frequent terms form pairs. A pair's bound counts from its stronger term on.
    frequent = np.flatnonzero(block.paired[terms] >= 0)
    first, second = frequent[0 : len(frequent) // 2 * 2 : 2], frequent[1::2]
    a, b = block.paired[terms[first]], block.paired[terms[second]]
    together = np.maximum(block.joint[a, b], best[second])
    step = best.copy()
    step[second] = together - best[first]
    weak = int(np.searchsorted(np.cumsum(step), least))
    if weak == len(terms):
        return terms[:0], terms[:0]

    lists = [block.postings(t) for t in terms[weak:]]
    # Sums stay far below 2 ** 53, so doubles hold them exactly.
    total = np.bincount(
        np.concatenate([block.doc[s] for s in lists]),
        weights=np.concatenate([block.score[s] for s in lists]),
        minlength=len(block.ids),
    ).astype(np.int64)
    # What the weak terms can still add to each document: a pair's joint bound only where both terms occur.
    room = np.full(len(block.ids), best[:weak].sum())
    for x, y, i, j, most in zip(first, second, a, b, together):
        if y < weak:
            room -= best[x]
            room[block.both[i][j]] += most - best[y]
    found = np.flatnonzero((total > 0) & (total + room >= least))
    for term in terms[:weak]:
        here = block.postings(term)
        place = np.minimum(np.searchsorted(block.doc[here], found), here.stop - here.start - 1)
        total[found] += np.where(block.doc[here][place] == found, block.score[here][place], 0)
    found = found[total[found] >= least]
    return found, total[found]


def _best_documents(postings: DataFrame, queries: list[np.ndarray], weights: np.ndarray, stats: tuple[int, int], k: int):
    """The best ``k`` documents of each task for every query."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, dtype=np.int64)
        kept = [(none, none)] * len(queries)
        for batch in batches:
            if not batch.num_rows:
                continue
            block = _block(batch, weights, *stats)
            for q, terms in enumerate(queries):
                ids, scores = kept[q]
                docs, more = _search(block, terms, int(scores[-1]) if len(scores) == k else 1)
                if len(docs):
                    ids, scores = np.concatenate([ids, block.ids[docs]]), np.concatenate([scores, more])
                    order = np.lexsort((ids, -scores))[:k]
                    kept[q] = ids[order], scores[order]
        ids = np.concatenate([none, *[i for i, _ in kept]])
        columns = [
            pa.array(np.repeat(np.arange(len(kept), dtype=np.int32), [len(i) for i, _ in kept])),
            pa.array(ids, mask=ids == _NO_ID),
            pa.array(np.concatenate([none, *[s for _, s in kept]])),
        ]
        yield pa.RecordBatch.from_arrays(columns, names=["query", "doc_id", "score"])

    return postings.mapInArrow(search, _FOUND)


def _answer(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    spark = docs.sparkSession
    asked = items.select(F.col("item_id").cast("long").alias("item_id"), "text").collect()
    queries: list[np.ndarray] = []
    for lo, hi, keys, bounds in terms_of(pa.array([r["text"] for r in asked], pa.string())):
        queries += [np.unique(keys[bounds[i] : bounds[i + 1]]) for i in range(hi - lo)]
    vocabulary = np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *queries]))

    postings = staged(_postings(docs, vocabulary), "query-term-postings")
    documents, length = postings.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = np.zeros(len(vocabulary), dtype=np.int64)
    for term, n in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        df[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in df], dtype=np.int64)

    places = [np.searchsorted(vocabulary, q) for q in queries]
    found = _best_documents(postings, places, weights, (documents, length), k)
    in_order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(in_order)).filter(F.col("rank") <= k)
    names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(asked)], "query int, item_id long")
    return ranked.join(F.broadcast(names), on="query").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` highest-scoring documents (``doc_id``, ``text``) for each item (``item_id``, ``text``).

    Equal scores rank by document id, a null id last. Documents without any of
    an item's terms are left out, so an item without text has no rows. Null
    texts have no terms. Repeated documents and items count as often as they
    occur. With no documents or items the result is empty.
    """
    items = items.select("item_id", "text")
    passes = -(-items.count() // QUERIES_AT_ONCE)
    if not passes:
        return docs.sparkSession.createDataFrame([], RESULT)
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    answers = [_answer(docs, items.filter(part == p), k) for p in range(passes)]
    result = answers[0]
    for more in answers[1:]:
        result = result.unionByName(more)
    return result
