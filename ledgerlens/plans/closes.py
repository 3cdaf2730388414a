"""Monthly figures as published at each month-end close.

Rows count from the close of the month in which they were posted; rows without
a posting time come with the first. A figure is published again when a close
changes it, and what was published stays as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions import money
from ledgerlens.functions.timeutil import utc_date
from ledgerlens.operators.features import enrich
from ledgerlens.operators.reports import MONTHLY_KEYS, clean_transactions
from ledgerlens.plans.core import raw_transactions
from ledgerlens.sources.readers import table_path
from ledgerlens.streaming.store import path_exists
from ledgerlens.workspace import input_store, new_run_dir

PUBLISHED_SCHEMA = (
    "txn_year int, txn_month int, channel string, transaction_direction string, version int, close_month date, "
    "total_amount double, total_count bigint, fraud_count int, amount_change double"
)
PUBLISHED_COLUMNS = tuple(c.split()[0] for c in PUBLISHED_SCHEMA.split(", "))


def due_versions(clean: DataFrame, published: DataFrame, first_close: F.Column, next_close: F.Column) -> DataFrame:
    """The versions to publish from ``next_close`` on, given what earlier closes published.

    ``clean``: successful rows with ``posted_at``. Rows are first reduced to one
    per group and close, so the windows over closes hold months, not
    transactions. Rows of a closed month that arrived after its close count from
    the next one.
    """
    month = F.coalesce(F.trunc(utc_date(F.col("posted_at")), "month"), first_close)
    posted = clean.groupBy(*MONTHLY_KEYS, F.greatest(month, next_close).alias("close_month")).agg(
        money.decimal_sum("transaction_amount").alias("amount"),
        F.max(F.isnan("transaction_amount")).alias("nan"),
        F.count("transaction_amount").alias("count"),
        F.sum("is_fraud").alias("fraud"),
    )
    in_order = Window.partitionBy(*MONTHLY_KEYS).orderBy("close_month")
    exact = F.round(F.sum("amount").over(in_order), 2).cast("double")
    has_nan = F.coalesce(F.max("nan").over(in_order), F.lit(False))
    figures = F.struct("total_amount", "total_count", "fraud_count")
    totals = posted.select(
        *MONTHLY_KEYS,
        "close_month",
        F.when(has_nan, F.lit(float("nan"))).otherwise(exact).alias("total_amount"),
        F.sum("count").over(in_order).alias("total_count"),
        F.sum("fraud").over(in_order).cast("int").alias("fraud_count"),
    ).withColumn("figures", figures)
    latest = published.groupBy(*[F.col(k).alias(f"__{k}") for k in MONTHLY_KEYS]).agg(
        F.max("version").alias("last_version"), F.max_by(figures, "version").alias("last_figures")
    )
    same_group = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in MONTHLY_KEYS]
    before = totals.join(latest, same_group, "left").withColumn(
        "before", F.coalesce(F.lag("figures").over(in_order), "last_figures")
    )
    changed = before.filter(F.col("before").isNull() | ~F.col("figures").eqNullSafe(F.col("before")))
    return changed.withColumns(
        {
            "version": F.row_number().over(in_order) + F.coalesce("last_version", F.lit(0)),
            "amount_change": F.round(F.col("total_amount") - F.col("before.total_amount"), 2),
        }
    ).select(*PUBLISHED_COLUMNS)


def publish_closes(versions: DataFrame, closes: list, path: str) -> None:
    """Append the versions of each close in order, each in its own folder."""
    for close in closes:
        new = versions.filter(F.col("close_month") == F.lit(close)).drop("close_month")
        new.coalesce(1).write.mode("overwrite").parquet(f"{path}/close_month={close.isoformat()}")


def publish_due(spark: SparkSession, raw: DataFrame, path: str) -> None:
    """Publish the closes that the rows of ``raw`` make due and that ``path`` does not hold yet.

    Closes are published in order, so a stopped run goes on at the first
    unfinished one; what was published is never touched.
    """
    months = raw.select(F.trunc(utc_date(F.col("posted_at")), "month").alias("m")).dropna().distinct()
    closes = sorted(r["m"] for r in months.collect())
    done = [c for c in closes if path_exists(spark, f"{path}/close_month={c.isoformat()}/_SUCCESS")]
    due = [c for c in closes if not done or c > done[-1]]
    if not due:
        return
    published = spark.createDataFrame([], PUBLISHED_SCHEMA)
    if done:
        # Leaves out a close that was stopped half-way.
        published = spark.read.schema(PUBLISHED_SCHEMA).parquet(path).filter(F.col("close_month") <= F.lit(done[-1]))
    versions = due_versions(clean_transactions(enrich(raw)), published, F.lit(closes[0]), F.lit(due[0]))
    # The figures have a row per group and close; each close then reads them from files.
    ready = new_run_dir(spark, "monthly_figures_ready")
    versions.write.parquet(ready)
    publish_closes(spark.read.schema(versions.schema).parquet(ready), due, path)


def monthly_figures_published(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table of published figures, after all closes present in the input."""
    path = f"{input_store(spark, 'monthly_figures', table_path(tables_dir, 'bank_txns'))}/published"
    publish_due(spark, raw_transactions(spark, tables_dir), path)
    if not path_exists(spark, path):
        return spark.createDataFrame([], PUBLISHED_SCHEMA)
    return spark.read.schema(PUBLISHED_SCHEMA).parquet(path).select(*PUBLISHED_COLUMNS)
