"""Incremental maintenance of the clean table and the monthly summary.

The transaction export is read as a stream of its files, so a run takes up
only files that arrived since the last one. A load (one micro-batch) costs what
it brings:

* ``history/`` keeps the raw rows per customer in order. It gives each new row
  its previous amount, and names the stored rows that a late row now precedes;
* ``clean/state=.../period=.../batch_id=N`` is the clean table. A load writes
  its own partitions and rewrites those of earlier loads that hold a row with
  a new predecessor;
* ``monthly/`` holds partial figures per posting day (the UTC date of
  ``posted_at``), so the summary after any posting day can be read, and late
  rows restate a month by adding to it;
* ``loaded/`` records the posting days and row counts of every load.

A load that was stopped is repeated under its own number, which replaces the
same partitions with the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.config import DEFAULT_CONFIG, PipelineConfig
from ledgerlens.functions.money import SUM_DECIMAL, decimal_sum
from ledgerlens.functions.timeutil import utc_date
from ledgerlens.operators import reports
from ledgerlens.operators.features import (
    CUSTOMER_ORDER,
    amount_threshold,
    compare_with_previous,
    enrich,
    flag_large,
    row_features,
)
from ledgerlens.sources import writers
from ledgerlens.sources.readers import stream_transactions, table_path
from ledgerlens.sources.schema import ENRICHED_COLUMNS, TRANSACTION_COLUMNS, TRANSACTION_SCHEMA
from ledgerlens.streaming.history import CustomerHistory, CustomerOrder
from ledgerlens.streaming.store import RunningTotals, overwrite_partitions
from ledgerlens.workspace import input_store

# Posting day given to rows without ``posted_at``: before every real day.
FIRST_BATCH_DAY = dt.date(1, 1, 1)
MONTHLY_KEYS = {"txn_year": "int", "txn_month": "int", "channel": "string", "transaction_direction": "string"}
MONTHLY_PARTS = {
    "amount": (SUM_DECIMAL, "sum"),
    "finite": ("bigint", "sum"),
    "nans": ("bigint", "sum"),
    "total_count": ("bigint", "sum"),
    "max_amount": ("double", "max"),
    "fraud_count": ("bigint", "sum"),
}


def posting_day(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "post_day", F.coalesce(utc_date(F.col("posted_at")), F.lit(FIRST_BATCH_DAY.isoformat()).cast("date"))
    )


class IncrementalStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.clean = f"{self.root}/clean"
        quarter = F.year("transaction_date") * 4 + F.quarter("transaction_date")
        order = CustomerOrder(
            # Rows alike in all else follow each other as they arrived.
            order_by=(*CUSTOMER_ORDER, "transaction_amount", "batch_id", "row_no"),
            value="transaction_amount",
            period=F.coalesce(quarter, F.lit(-1)),
            segments=[("__month", F.trunc("transaction_date", "month"))],
        )
        columns = StructType(list(TRANSACTION_SCHEMA.fields)).add("row_no", "long")
        self.history = CustomerHistory(spark, f"{self.root}/history", columns, order)
        self.monthly = RunningTotals(spark, f"{self.root}/monthly", {"post_day": "date", **MONTHLY_KEYS}, MONTHLY_PARTS)
        self.loaded = RunningTotals(spark, f"{self.root}/loaded", {"post_day": "date"}, {"rows": ("bigint", "sum")})

    def loaded_days(self) -> dict[dt.date, int]:
        """Rows loaded per posting day."""
        return {r["post_day"]: r["rows"] for r in self.loaded.read().collect()}

    def _clean_schema(self) -> StructType:
        columns = enrich(self.spark.createDataFrame([], TRANSACTION_SCHEMA)).drop("is_large_transaction").schema
        return StructType(list(columns.fields)).add("row_no", "long").add("period", "integer").add("batch_id", "long")

    def clean_rows(self) -> DataFrame:
        """The stored clean table, without the large-amount flag, whose threshold moves with every load."""
        return self.spark.read.schema(self._clean_schema()).parquet(self.clean)

    def read_clean(self, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
        threshold = amount_threshold(self.history.rows(), cfg)
        return flag_large(self.clean_rows(), threshold).select(*ENRICHED_COLUMNS)

    def read_monthly(self, after: dt.date | None = None) -> DataFrame:
        """The monthly summary of all loaded rows, or as it was after the posting day ``after``."""
        parts = self.monthly.read()
        if after is not None:
            parts = parts.filter(F.col("post_day") <= F.lit(after.isoformat()).cast("date"))
        total = parts.groupBy(*MONTHLY_KEYS).agg(
            *[(F.max if how == "max" else F.sum)(m).alias(m) for m, (_, how) in MONTHLY_PARTS.items()]
        )
        mean = F.round(F.col("amount") / F.when(F.col("finite") > 0, F.col("finite")), 2)

        def unless_nan(value):
            return F.when(F.col("nans") > 0, F.lit(float("nan"))).otherwise(value.cast("double"))

        return total.select(
            *MONTHLY_KEYS,
            unless_nan(F.col("amount")).alias("total_amount"),
            "total_count",
            unless_nan(mean).alias("average_amount"),
            "max_amount",
            F.col("fraud_count").cast("int").alias("fraud_count"),
        )


def monthly_parts(batch: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """What a batch's successful rows add to the monthly summary, per posting day."""
    amount = F.col("transaction_amount")
    rows = posting_day(row_features(batch, cfg)).filter(reports.is_success(cfg))
    return rows.groupBy("post_day", *MONTHLY_KEYS).agg(
        decimal_sum(amount).alias("amount"),
        F.count_if(F.abs(amount) < float("inf")).alias("finite"),
        F.count_if(F.isnan(amount)).alias("nans"),
        F.count(amount).alias("total_count"),
        F.max(amount).alias("max_amount"),
        F.sum("is_fraud").alias("fraud_count"),
    )


def _restate(store: IncrementalStore, corrected: DataFrame, staging: str, cfg: PipelineConfig) -> None:
    """Give stored clean rows their new previous amounts, rewriting only the partitions that hold them."""
    place = [F.nullif("state", F.lit("")).alias("__state"), F.col("period").alias("__period"), F.col("batch_id").alias("__batch")]
    corrected = corrected.select(*place, F.col("row_no").alias("__row"), F.struct("previous").alias("__corrected"))
    stored = store.clean_rows()
    here = (
        (stored["period"] == F.col("__period"))
        & (stored["batch_id"] == F.col("__batch"))
        & stored["state"].eqNullSafe(F.col("__state"))
    )
    touched = stored.join(corrected.select("__state", "__period", "__batch").distinct(), here, "left_semi")
    rows = touched.join(
        corrected.select("__batch", "__row", "__corrected"),
        (F.col("batch_id") == F.col("__batch")) & (F.col("row_no") == F.col("__row")),
        "left",
    )
    previous = F.when(F.col("__corrected").isNull(), F.col("previous_amount")).otherwise(F.col("__corrected.previous"))
    rows = compare_with_previous(rows.withColumn("previous_amount", previous), cfg).select(*stored.columns)
    writers.write_table(rows, staging)
    ready = store.spark.read.schema(stored.schema).parquet(staging)
    overwrite_partitions(ready.hint("rebalance", "state", "period"), store.clean, "state", "period", "batch_id")


def _with_previous(rows: DataFrame, previous: DataFrame) -> DataFrame:
    """Stored rows with their ``previous`` amount, brought to the task that writes their partition.

    Both tables go there in one move and meet by row number; a join would move
    the wide rows twice. Rows of 16 neighbouring input splits stay together,
    so a large partition is written by several tasks.
    """
    home = ["state", "period", "batch_id"]
    both = rows.withColumn("__stored", F.lit(True)).unionByName(previous, allowMissingColumns=True)
    # An empty state and none share a partition, so they must not be sorted apart.
    both = both.withColumns({"state": F.nullif("state", F.lit("")), "__splits": F.shiftright("row_no", 33 + 4)})
    both = both.repartition(*home, "__splits")
    same_row = Window.partitionBy(*home, "__splits", "row_no")
    return both.withColumn("previous", F.max("previous").over(same_row)).filter("__stored").drop("__stored", "__splits")


def load_batch(batch: DataFrame, store: IncrementalStore, batch_id: int, cfg: PipelineConfig = DEFAULT_CONFIG) -> None:
    """Load newly arrived rows of the export. Loading a batch again under its number changes nothing."""
    batch = batch.select(*TRANSACTION_COLUMNS)
    staging = f"{store.root}/staging/batch_id={batch_id}"
    changed = store.history.add(batch.withColumn("row_no", F.monotonically_increasing_id()), batch_id)
    changed = changed.filter(F.upper("transaction_status") == cfg.success_status)
    late = store.history.has_rows_before(batch_id)
    if late:
        writers.write_table(changed, f"{staging}/changed")
        changed = store.spark.read.schema(changed.schema).parquet(f"{staging}/changed")
        # Rows move to their partition's task before they get more columns.
        arrived = changed.filter("is_new").hint("rebalance", "state", "period")
    else:
        # Only the columns that order a customer's rows are needed to find the previous amounts.
        stored = store.history.rows().filter(F.col("batch_id") == batch_id)
        stored = stored.filter(F.upper("transaction_status") == cfg.success_status)
        arrived = _with_previous(stored, changed.select("state", "period", "batch_id", "row_no", "previous"))
    new = row_features(arrived, cfg).withColumn("previous_amount", F.col("previous"))
    new = compare_with_previous(reports.clean_transactions(new, cfg), cfg).select(*store._clean_schema().names)
    overwrite_partitions(new, store.clean, "state", "period", "batch_id")
    if late:
        corrected = changed.filter(~F.col("is_new"))
        if not corrected.isEmpty():
            _restate(store, corrected, f"{staging}/restated", cfg)

    store.monthly.add(monthly_parts(batch, cfg), batch_id)
    store.loaded.add(posting_day(batch).groupBy("post_day").agg(F.count(F.lit(1)).alias("rows")), batch_id)


def load_new_files(spark: SparkSession, path: str, store: IncrementalStore, cfg: PipelineConfig = DEFAULT_CONFIG) -> None:
    """Load the export files that no earlier run loaded; a stopped run goes on at its unfinished batch."""
    stream = stream_transactions(spark, path).writeStream.foreachBatch(
        lambda batch, batch_id: load_batch(batch, store, batch_id, cfg)
    )
    stream.option("checkpointLocation", f"{store.root}/_checkpoint").trigger(availableNow=True).start().awaitTermination()


def _current_store(spark: SparkSession, tables_dir: str) -> IncrementalStore:
    """The store that both jobs over an export share, after loading what is new."""
    export = table_path(tables_dir, "bank_txns")
    store = IncrementalStore(spark, input_store(spark, "export_loads", export))
    load_new_files(spark, export, store)
    return store


def incremental_clean_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _current_store(spark, tables_dir).read_clean()


def incremental_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sort_monthly(_current_store(spark, tables_dir).read_monthly())
