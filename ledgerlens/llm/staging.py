"""Intermediate tables of the corpus jobs, kept in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ledgerlens.workspace import new_run_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back.

    Later steps then start from files that survive a lost executor, and Spark
    knows the table's size when it chooses a join.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def light(table: DataFrame, rows: int = 1_000_000, array: str | None = None) -> DataFrame:
    """Mark a staged table of narrow rows for broadcasting, if it has at most ``rows`` of them.

    If a column holds arrays, name it: their elements then count instead of the
    rows. Beyond the limit the table is returned as it is, and a join with it
    shuffles both sides.
    """
    size = F.count(F.lit(1)) if array is None else F.sum(F.size(array) + 1)
    return F.broadcast(table) if (table.agg(size).first()[0] or 0) <= rows else table


def bounded_sample(docs: DataFrame, candidates: DataFrame, value: str, rows: int) -> list[Row]:
    """``text`` and ``value`` of at most ``rows`` documents, in the order of a hash of their id.

    ``candidates`` holds ``doc_id`` and ``value``. Ids are chosen before texts
    are fetched, so only the sample's texts are shuffled or sent to the driver.
    A repeated id counts once, with its smallest value and text.
    """
    at = F.xxhash64("doc_id")
    chosen = candidates.groupBy("doc_id").agg(F.min(value).alias(value)).orderBy(at, "doc_id").limit(rows)
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), on="doc_id")
    texts = found.groupBy("doc_id", value).agg(F.min("text").alias("text")).withColumn("at", at).collect()
    return sorted(texts, key=lambda r: (r["at"], r["doc_id"]))
