"""Row-level cleansing: quarantine of invalid rows and id deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, PipelineConfig


def row_rules(cfg: PipelineConfig = DEFAULT_CONFIG) -> list[tuple[str, F.Column]]:
    """Named row rules on raw values, in reporting order; each true means failing."""
    direction = F.col("transaction_direction")
    fraud = F.col("is_fraud")
    credit = F.col("credit_score")
    return [
        ("null_id", F.col("transaction_id").isNull()),
        ("negative_amount", F.col("transaction_amount") < 0),
        ("invalid_direction", direction.isNotNull() & ~direction.isin(*cfg.valid_directions)),
        ("invalid_fraud_flag", fraud.isNotNull() & ~fraud.isin(*cfg.valid_fraud_flags)),
        ("credit_out_of_range", credit.isNotNull() & ((credit < cfg.credit_min) | (credit > cfg.credit_max))),
    ]


def with_reasons(raw: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add ``reasons``: names of the failed row rules, in rule order."""
    tagged = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in row_rules(cfg)])
    return raw.withColumn("reasons", F.filter(tagged, lambda x: x.isNotNull()))


def latest_version_per_id(raw: DataFrame, key: str = "transaction_id", posted: str = "posted_at") -> DataFrame:
    """One row per non-NULL key: the row with the latest ``posted`` (NULL earliest).

    A single aggregate takes the maximum of a struct led by ``posted``, so
    partial aggregation bounds the work of a hot key; rows tied on
    ``posted`` are decided by the remaining columns, deterministically.
    """
    others = [c for c in raw.columns if c not in (key, posted)]
    best = F.max(F.struct(F.col(posted), *[F.col(c) for c in others])).alias("__best")
    grouped = raw.filter(F.col(key).isNotNull()).groupBy(key).agg(best, F.count(F.lit(1)).alias("__n"))
    return grouped.select(
        *[F.col(key) if c == key else F.col(f"__best.{c}").alias(c) for c in raw.columns],
        (F.col("__n") - 1).cast("long").alias("dropped_copies"),
    )
