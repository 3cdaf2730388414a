"""Packing of tokenized documents into fixed-length training sequences.

Vector best-fit: every open sequence has a residual capacity in three
dimensions (tokens, documents, attention cost as the sum of squared piece
lengths). Pieces are taken longest first; each goes to the open sequence that
can hold it in every dimension and scores best, and a new sequence is opened
only when none can.

Where a piece can go depends only on its length, so the packing is planned on
the number of pieces of each length in the whole corpus. That table has at most
as many rows as a sequence has tokens. Sequences filled alike are kept as one
group with a count, and pieces find their places by their number among those of
the same length. So all documents are packed together, however they are spread
over files and tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.spanids import byte_bpe, encode_texts, tokenizer_file
from ledgerlens.llm.staging import light, staged

PIECES = "doc_id long, piece int, start long, length long, part int, nth long, ids binary"
PACKED = "doc_id long, piece int, start long, length long, sequence_id long, offset long, ids binary"
PLACES = "length long, runs array<struct<first:long,each:long,sequence_id:long,offset:long>>"


@dataclass(frozen=True)
class Capacity:
    """What one sequence can hold, and how much each dimension counts in the score."""

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048
    weights: tuple[float, float, float] = (1.0, 1e-3, 1e-3)
    score: str = "norm"


def plan_places(counts: dict[int, int], capacity: Capacity) -> dict[int, list[tuple[int, int, int, int]]]:
    """Places for ``counts[length]`` pieces of each length, as runs (first, each, sequence, offset).

    From piece number ``first`` of that length on, ``each`` pieces in turn go
    to one sequence, starting at ``offset``, and the next ones to the sequence
    after it. Sequences are counted from 0.

    ``score="norm"`` leaves the smallest weighted norm of residuals, ``"dot"``
    takes the residual with the smallest weighted dot product with the piece's
    demand. Ties go to the sequence opened first.
    """
    full = np.array([capacity.tokens, capacity.documents, capacity.attention], dtype=np.int64)
    weights = np.array(capacity.weights)
    # Groups of sequences with equal residuals: tokens, documents, attention, first sequence, number of sequences.
    groups = np.empty((0, 5), dtype=np.int64)
    opened, least = 0, min(counts, default=0)
    places: dict[int, list[tuple[int, int, int, int]]] = {}
    for length in sorted(counts, reverse=True):
        need = np.array([length, 1, length**2])
        if (need > full).any():
            raise ValueError("a piece exceeds the capacity of an empty sequence")
        groups = groups[(groups[:, :3] >= [least, 1, least**2]).all(axis=1)]
        fits = np.flatnonzero((groups[:, :3] >= need).all(axis=1))
        before, demand = groups[fits, :3] / full, need / full
        rated = (weights * ((before - demand) ** 2 if capacity.score == "norm" else before * demand)).sum(axis=1)
        left, placed, changed = counts[length], 0, []
        runs = places[length] = []

        def fill(residual: np.ndarray, sequence: int, number: int) -> int:
            """Put pieces into alike sequences, each as full as it gets; returns how many sequences took some."""
            nonlocal left, placed
            each = int((residual // need).min())
            whole = min(number, left // each)
            rest = left - whole * each if whole < number else 0
            runs.append((placed, each, sequence, int(full[0] - residual[0])))
            if whole:
                changed.append([*(residual - each * need), sequence, whole])
            if rest:
                changed.append([*(residual - rest * need), sequence + whole, 1])
            left, placed = left - whole * each - rest, placed + whole * each + rest
            return whole + (rest > 0)

        for i in fits[np.lexsort((groups[fits, 3], rated))]:
            if not left:
                break
            taken = fill(groups[i, :3].copy(), int(groups[i, 3]), int(groups[i, 4]))
            groups[i, 3:] += [taken, -taken]
        if left:
            opened += fill(full, opened, left)
        groups = np.concatenate([groups[groups[:, 4] > 0], np.array(changed, dtype=np.int64).reshape(-1, 5)])
    return places


def best_fit(lengths: np.ndarray, capacity: Capacity) -> np.ndarray:
    """The sequence number of each piece, counted from 0."""
    lengths = np.asarray(lengths, dtype=np.int64)
    chosen = np.empty(len(lengths), dtype=np.int64)
    found, counts = np.unique(lengths, return_counts=True)
    for length, runs in plan_places(dict(zip(found.tolist(), counts.tolist())), capacity).items():
        first, each, sequence, _ = np.array(runs).T
        number = np.arange((lengths == length).sum())
        run = np.searchsorted(first, number, side="right") - 1
        chosen[lengths == length] = sequence[run] + (number - first[run]) // each[run]
    return chosen


def _cut(total: int, size: int) -> list[tuple[int, int]]:
    """Starts and lengths of a document's pieces: full ones, after a shorter first one."""
    first = total % size or size
    return [(0, first)] + [(at, size) for at in range(first, total, size)]


def _widen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids of 16 bits, as they are stored and moved, as ids of 32 bits."""
    for batch in batches:
        at = batch.schema.get_field_index("ids")
        for lo in range(0, batch.num_rows, 1024):
            part = batch.slice(lo, 1024)
            ids = [np.frombuffer(i, "<u2").astype("<u4").tobytes() for i in part.column(at).to_pylist()]
            yield part.set_column(at, "ids", pa.array(ids, pa.binary()))


def pack_documents(
    docs: DataFrame,
    capacity: Capacity = Capacity(),
    tokenizer: str | None = None,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per piece of a document with its sequence, its place there and its token ids.

    A document is its token ids and ``end_id``; only documents longer than a
    sequence are cut. ``ids`` holds little-endian unsigned 32-bit integers. A
    null or empty text is a piece of one id. Repeated rows are packed once
    each; other columns are ignored; no documents give no rows. The rows of a
    sequence follow each other in the order of their offsets.
    """
    path = tokenizer or tokenizer_file("byte_bpe_50k.tiktoken")

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        table = byte_bpe(path)
        met = np.zeros(capacity.tokens + 1, dtype=np.int64)
        pieces: list[tuple] = []

        def leave() -> pa.RecordBatch:
            columns = [pa.array(x, f.type) for x, f in zip(zip(*pieces), schema)]
            pieces.clear()
            return pa.RecordBatch.from_arrays(columns, schema=schema)

        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for row, ids in encode_texts(table, batch.column(1), fold_case=False):
                ids = np.append(ids, np.uint16(end_id))
                for k, (start, length) in enumerate(_cut(len(ids), capacity.tokens)):
                    data = ids[start : start + length].astype("<u2").tobytes()
                    pieces.append((doc_ids[row], k, start, length, part, int(met[length]), data))
                    met[length] += 1
                    if len(pieces) == 1024:
                        yield leave()
        if pieces:
            yield leave()
        table.release()

    types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary())
    schema = pa.schema(list(zip(("doc_id", "piece", "start", "length", "part", "nth", "ids"), types)))
    pieces = staged(docs.select(id_column, text_column).mapInArrow(tokenize, PIECES), "pieces")

    # Pieces are numbered within their task; the tasks before it have the lower numbers.
    so_far = Window.partitionBy("length").orderBy("part")
    by_part = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    by_part = staged(by_part.withColumn("before", F.sum("n").over(so_far) - F.col("n")), "piece-counts")
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = docs.sparkSession.createDataFrame(list(plan_places(counts, capacity).items()), PLACES)

    number = F.col("before") + F.col("nth")
    run = F.element_at(F.filter("runs", lambda r: r["first"] <= number), -1)
    nth = number - F.col("run.first")
    each = F.col("run.each")
    return (
        pieces.join(light(by_part.drop("n")), on=["length", "part"])
        .join(F.broadcast(places), on="length")
        .withColumn("run", run)
        .select(
            "doc_id",
            "piece",
            "start",
            "length",
            (F.col("run.sequence_id") + (nth - nth % each) / each).cast("long").alias("sequence_id"),
            (F.col("run.offset") + nth % each * F.col("length")).alias("offset"),
            "ids",
        )
        .repartition("sequence_id")
        .sortWithinPartitions("sequence_id", "offset")
        .mapInArrow(_widen, PACKED)
    )
