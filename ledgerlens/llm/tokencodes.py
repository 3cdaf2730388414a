"""Token ids as directly addressable codes in Parquet files.

An id is split into chunks of eight bits. Level 0 holds the lowest chunk of
every id; a bitmap marks the ids that continue, and level 1 holds the next
chunk of those alone, and so on. A rank directory with the count of set bits
before every 512th position leads from a place in one level to its place in
the next, so any token is read without decoding its neighbours.

Layout of a code (little-endian): the number of ids, the number of levels and
the length of each level as unsigned 32-bit integers; then for each level its
chunks, and for each but the last its bitmap (least significant bit first,
padded to 64 bytes) and its rank directory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.spanids import encode_texts, tokenizer_file, word_bpe

_RANK_BITS = 512
BLOCKS = "part int, part_start long, doc_ids array<long>, doc_lengths array<long>, codes binary"
DOCUMENTS = "doc_id long, part int, start long, n_tokens long, ids binary"


def encode_ids(ids: np.ndarray) -> bytes:
    rest = np.asarray(ids, dtype=np.uint32)
    sizes, body = [], []
    while True:
        sizes.append(len(rest))
        body.append((rest & 0xFF).astype(np.uint8).tobytes())
        more = rest > 0xFF
        if not more.any():
            break
        bits = np.zeros(-(-len(rest) // _RANK_BITS) * _RANK_BITS, dtype=np.uint8)
        bits[: len(rest)] = more
        ones = bits.reshape(-1, _RANK_BITS).sum(axis=1, dtype=np.uint32)
        body.append(np.packbits(bits, bitorder="little").tobytes())
        body.append((np.cumsum(ones) - ones).astype("<u4").tobytes())
        rest = rest[more] >> 8
    return np.array([len(ids), len(sizes), *sizes], dtype="<u4").tobytes() + b"".join(body)


class TokenCodes:
    """Reads a code made by :func:`encode_ids`."""

    def __init__(self, code: bytes):
        self.n, levels = (int(x) for x in np.frombuffer(code, "<u4", 2))
        sizes = np.frombuffer(code, "<u4", levels, 8)
        at = 8 + 4 * levels
        self.chunks, self.bitmaps, self.ranks = [], [], []
        for k, size in enumerate(sizes.tolist()):
            self.chunks.append(np.frombuffer(code, np.uint8, size, at))
            at += size
            if k + 1 < levels:
                groups = -(-size // _RANK_BITS)
                self.bitmaps.append(np.frombuffer(code, np.uint8, groups * _RANK_BITS // 8, at))
                at += groups * _RANK_BITS // 8
                self.ranks.append(np.frombuffer(code, "<u4", groups, at))
                at += groups * 4

    def __len__(self) -> int:
        return self.n

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.n:
            raise IndexError(i)
        value = int(self.chunks[0][i])
        for k, (bitmap, ranks) in enumerate(zip(self.bitmaps, self.ranks), start=1):
            if not bitmap[i >> 3] >> (i & 7) & 1:
                break
            first = i // _RANK_BITS * _RANK_BITS
            before = np.unpackbits(bitmap[first // 8 : (i >> 3) + 1], bitorder="little")[: i - first]
            i = int(ranks[i // _RANK_BITS]) + int(before.sum())
            value |= int(self.chunks[k][i]) << (8 * k)
        return value

    def all(self) -> np.ndarray:
        out = self.chunks[0].astype(np.uint32)
        place = np.arange(self.n)
        for k, bitmap in enumerate(self.bitmaps, start=1):
            more = np.unpackbits(bitmap, count=len(place), bitorder="little").astype(bool)
            place = place[more]
            out[place] |= self.chunks[k].astype(np.uint32) << np.uint32(8 * k)
        return out


def write_token_codes(
    docs: DataFrame,
    path: str,
    tokenizer: str | None = None,
    end_id: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_tokens: int = 1 << 20,
) -> None:
    """Encode whole texts and write their ids to ``path`` in ascending order of ``id_column``.

    Each document is its ids and ``end_id``; a null or empty text is
    ``end_id`` alone. Files hold consecutive ranges of documents, rows hold
    blocks of whole documents. Rows that repeat an id are written once each,
    next to each other; documents without an id come first; other columns are
    ignored; no documents give an empty table.
    """
    source = tokenizer or tokenizer_file("word_bpe_49k.json")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        table = word_bpe(source)
        doc_ids: list = []
        parts: list[np.ndarray] = []
        written = held = 0

        def block() -> pa.RecordBatch:
            columns = [
                pa.array([part], pa.int32()),
                pa.array([written], pa.int64()),
                pa.array([doc_ids], pa.list_(pa.int64())),
                pa.array([[len(p) for p in parts]], pa.list_(pa.int64())),
                pa.array([encode_ids(np.concatenate(parts))], pa.binary()),
            ]
            return pa.RecordBatch.from_arrays(
                columns, names=["part", "part_start", "doc_ids", "doc_lengths", "codes"]
            )

        for batch in batches:
            names = batch.column(0).to_pylist()
            for row, ids in encode_texts(table, batch.column(1), fold_case=True):
                doc_ids.append(names[row])
                parts.append(np.append(ids, np.uint16(end_id)))
                held += len(parts[-1])
                if held >= block_tokens:
                    yield block()
                    written, held, doc_ids, parts = written + held, 0, [], []
        if parts:
            yield block()
        table.release()

    ordered = docs.select(id_column, text_column).repartitionByRange(id_column).sortWithinPartitions(id_column)
    ordered.mapInArrow(encode, BLOCKS).write.option("compression", "zstd").parquet(path)


def read_token_codes(spark, path: str) -> DataFrame:
    """The written documents with their ids (little-endian unsigned 32-bit) and the count of ids before them.

    The totals of the files, one number each, are summed on the driver.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    totals = (
        blocks.groupBy("part")
        .agg(F.sum(F.aggregate("doc_lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
        .orderBy("part")
        .collect()
    )
    before, total = {}, 0
    for row in totals:
        before[row["part"]] = total
        total += row["n"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, at, doc_ids, lengths, code = (batch.column(k)[row].as_py() for k in range(5))
                ids = TokenCodes(code).all().astype("<u4", copy=False)
                ends = np.cumsum(lengths)
                for lo in range(0, len(ends), 256):
                    hi = min(lo + 256, len(ends))
                    begin = ends[lo:hi] - lengths[lo:hi]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(doc_ids[lo:hi], pa.int64()),
                            pa.array([part] * (hi - lo), pa.int32()),
                            pa.array(before[part] + at + begin, pa.int64()),
                            pa.array(lengths[lo:hi], pa.int64()),
                            pa.array([ids[a:b].tobytes() for a, b in zip(begin, ends[lo:hi])], pa.binary()),
                        ],
                        names=["doc_id", "part", "start", "n_tokens", "ids"],
                    )

    return blocks.mapInArrow(decode, DOCUMENTS)
