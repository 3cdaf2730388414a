"""Column profiles and sketch-based summaries.

Sketches (theta sketches, the quantile sketch) merge per partition, so they
cost one pass and a tiny shuffle regardless of input size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Theta sketches keep 2^14 hashes: exact up to that many distinct values, and
# within about 1% beyond.
SKETCH_BITS = 14


def distinct_count(df: DataFrame, column: str) -> Column:
    """Aggregate: the number of distinct non-NULL values, by one mergeable sketch.

    The sketch takes numbers and text. Other types, and text that may be
    empty, are passed as text with a mark in front.
    """
    value = F.col(f"`{column}`")
    if not isinstance(df.schema[column].dataType, (T.IntegerType, T.LongType)):
        value = F.concat(F.lit("="), value.cast("string"))
    return F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(value, SKETCH_BITS)), F.lit(0)).cast("long")


def column_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: non-NULL count, NULL count and estimated distinct values, in one pass."""
    cols = list(columns or df.columns)
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(F.col(f"`{c}`")).alias(f"__filled{i}") for i, c in enumerate(cols)],
        *[distinct_count(df, c).alias(f"__distinct{i}") for i, c in enumerate(cols)],
    )
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"__filled{i}").alias("non_null"),
            (F.col("__rows") - F.col(f"__filled{i}")).alias("nulls"),
            F.col(f"__distinct{i}").alias("approx_distinct"),
        )
        for i, c in enumerate(cols)
    ]
    return counts.select(F.inline(F.array(*entries)))


def approx_quantiles(
    df: DataFrame, group: str, value: str, probs: Sequence[float], names: Sequence[str], accuracy: int = 10000
) -> DataFrame:
    """Sketch quantiles of ``value`` per ``group`` over non-NULL, non-NaN values."""
    v = F.col(value)
    finite = df.filter(v.isNotNull() & ~F.isnan(v))
    q = F.percentile_approx(v, list(probs), accuracy)
    agg = finite.groupBy(group).agg(F.count(v).alias("values_counted"), q.alias("__q"))
    return agg.select(group, "values_counted", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, key: str, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of the non-NULL-key rows.

    Counting per key is a partially aggregated ``groupBy``, so it is exact and
    its shuffle carries one row per key and partition; the threshold comes
    from the total in the same plan.
    """
    rows = df.filter(F.col(key).isNotNull())
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("approx_rows"))
    total = rows.agg(F.count(F.lit(1)).alias("__n"))
    return (
        counts.crossJoin(F.broadcast(total))
        .filter(F.col("approx_rows") >= F.lit(share) * F.col("__n"))
        .select(key, "approx_rows", (F.col("approx_rows") / F.col("__n")).alias("share"))
    )
