"""Sharding of records through a fixed set of virtual slots.

Records are hashed into a few thousand slots that never change. The bytes of
each slot are counted, and a stored map says which shard holds which slot.
Rebalancing edits the map, under a new version, and moves only whole slots.
The map has one row per slot, so planning it on the driver and broadcasting
it costs the same for any number of records.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096
SLOT_MAP = "version int, slot int, shard int"


def with_slot(docs: DataFrame, id_column: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """Add ``virtual_slot``, which depends on the record's id alone."""
    return docs.withColumn("virtual_slot", F.pmod(F.xxhash64(id_column), F.lit(slots)).cast("int"))


def slot_bytes(docs: DataFrame, text_column: str = "text", slots: int = SLOTS) -> list[int]:
    """Bytes per slot: the UTF-8 length of each text (null: none) plus one per record."""
    size = F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long") + 1
    out = [0] * slots
    for row in docs.select("virtual_slot", size.alias("size")).groupBy("virtual_slot").agg(F.sum("size")).collect():
        out[row[0]] = row[1]
    return out


def plan(sizes: Sequence[int], shards: int) -> list[int]:
    """A first map: the largest slots first, each to the shard with the fewest bytes."""
    load = [(0, shard) for shard in range(shards)]
    out = [0] * len(sizes)
    for slot in sorted(range(len(sizes)), key=lambda s: (-sizes[s], s)):
        held, shard = heapq.heappop(load)
        out[slot] = shard
        heapq.heappush(load, (held + sizes[slot], shard))
    return out


def rebalance(slot_map: Sequence[int], sizes: Sequence[int], shards: int, tolerance: float = 0.01) -> list[int]:
    """Edit a map for new sizes or another number of shards, moving few slots.

    Slots of shards that no longer exist are placed first. Then slots move
    from the fullest shard to the emptiest, until the two differ by at most
    ``tolerance`` times a shard's mean size or no slot brings them closer.
    """
    out = list(slot_map)
    load = [0] * shards
    members: list[set[int]] = [set() for _ in range(shards)]
    homeless = []
    for slot, shard in enumerate(out):
        if shard < shards:
            load[shard] += sizes[slot]
            members[shard].add(slot)
        else:
            homeless.append(slot)

    def move(slot: int, to: int) -> None:
        out[slot] = to
        load[to] += sizes[slot]
        members[to].add(slot)

    for slot in sorted(homeless, key=lambda s: (-sizes[s], s)):
        move(slot, load.index(min(load)))
    while True:
        low, high = load.index(min(load)), load.index(max(load))
        if load[high] - load[low] <= tolerance * sum(load) / shards:
            return out
        half = (load[high] - load[low]) / 2
        fitting = [s for s in members[high] if 0 < sizes[s] <= half]
        if not fitting:
            return out
        slot = max(fitting, key=lambda s: (sizes[s], -s))
        members[high].remove(slot)
        load[high] -= sizes[slot]
        move(slot, low)


def save_map(spark: SparkSession, path: str, slot_map: Sequence[int], version: int) -> None:
    """Store a map as a new version; earlier versions stay readable."""
    rows = [(version, slot, shard) for slot, shard in enumerate(slot_map)]
    spark.createDataFrame(rows, SLOT_MAP).coalesce(1).write.parquet(f"{path}/version={version:06d}")


def load_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.schema("slot int, shard int").parquet(f"{path}/version={version:06d}")


def assign(docs: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Add ``shard`` to records that have a ``virtual_slot``."""
    by_slot = slot_map.select(F.col("slot").alias("virtual_slot"), "shard")
    return docs.join(F.broadcast(by_slot), on="virtual_slot", how="left")


def number_in_shard(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Add ``slot``, the record's place in its shard, gapless from 0.

    Places run through the shard's virtual slots in turn, so a task numbers
    one virtual slot at a time and never a whole shard.
    """
    counts = docs.groupBy("shard", "virtual_slot").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("virtual_slot", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("__first"))
    within = Window.partitionBy("virtual_slot").orderBy(id_column)
    return (
        docs.withColumn("__place", F.row_number().over(within) - 1)
        .join(F.broadcast(first), on="virtual_slot")
        .withColumn("slot", F.col("__first") + F.col("__place"))
        .drop("__first", "__place")
    )
