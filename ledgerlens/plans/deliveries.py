"""Quality of every daily delivery of the transaction export, by itself and against all earlier ones.

A delivery is the rows of one posting day. The export is read as a stream of
its files, so a run checks only what is new. ``ids/`` keeps, for every
transaction id and status, the first delivery that held it; a delivery is
compared with that index instead of with all earlier rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, PipelineConfig
from ledgerlens.functions.timeutil import utc_date
from ledgerlens.operators.cleansing import row_rules
from ledgerlens.operators.quality import transaction_rules
from ledgerlens.sources.readers import stream_transactions, table_path
from ledgerlens.sources.schema import TRANSACTION_COLUMNS
from ledgerlens.streaming.store import RunningTotals, overwrite_partitions, path_exists
from ledgerlens.workspace import input_store

FIGURES = (
    "delivery_day date, total_rows bigint, status string, issue_count bigint, invalid_rows bigint, "
    "repeated_rows bigint, known_ids bigint, changed_ids bigint"
)


def with_delivery_day(batch: DataFrame, last: dt.date | None) -> DataFrame:
    """Add ``delivery_day``: the UTC date of posting.

    Rows without one come with the batch's first new day. So do rows of days up
    to ``last``, which were checked before; if a batch brings no new day, they
    count as the delivery of the day after it.
    """
    posted = utc_date(F.col("posted_at"))
    if last is not None:
        posted = F.when(posted > F.lit(last.isoformat()).cast("date"), posted)
    first = batch.agg(F.min(posted)).first()[0]
    if first is None and last is not None:
        first = last + dt.timedelta(days=1)
    return batch.withColumn("delivery_day", F.coalesce(posted, F.lit(first and first.isoformat()).cast("date")))


def own_figures(rows: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """The figures that judge each day's rows alone, in one pass and one row per id and day."""
    checks = {f"null_{c}": F.col(c).isNull() for c in TRANSACTION_COLUMNS}
    checks |= {r.check: r.violates(F.col(r.column)) for r in transaction_rules(cfg) if r.blocking}
    invalid = F.lit(False)
    for _, fails in row_rules(cfg):
        invalid = invalid | F.coalesce(fails, F.lit(False))
    per_id = rows.groupBy("delivery_day", "transaction_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(invalid).alias("invalid"),
        *[F.count_if(fails).alias(name) for name, fails in checks.items()],
    )
    per_day = per_id.groupBy("delivery_day").agg(
        F.sum("rows").alias("total_rows"),
        F.sum("invalid").alias("invalid_rows"),
        F.sum(F.col("rows") - 1).alias("repeated_rows"),
        *[F.sum(name).alias(name) for name in checks],
    )
    issues = (F.col("repeated_rows") > 0).cast("bigint")
    for name in checks:
        issues = issues + (F.col(name) > 0).cast("bigint")
    return per_day.withColumn("issue_count", issues).withColumn("status", F.when(issues > 0, "FAIL").otherwise("PASS"))


def resent_ids(statuses: DataFrame, first_seen: DataFrame) -> DataFrame:
    """Per day, the ids that an earlier day holds, and those of them with a status no earlier day holds for them.

    ``statuses``: distinct (delivery_day, transaction_id, transaction_status);
    ``first_seen``: the first day of each id and status.
    """
    first = first_seen.withColumnsRenamed({"transaction_id": "__id", "transaction_status": "__status"})
    same_id = F.col("transaction_id") == F.col("__id")
    pairs = statuses.join(first.filter("__id IS NOT NULL"), same_id)
    per_id = pairs.groupBy("delivery_day", "transaction_id", "transaction_status").agg(
        F.max(F.col("first_day") < F.col("delivery_day")).alias("known"),
        F.max(
            F.col("transaction_status").eqNullSafe(F.col("__status")) & (F.col("first_day") < F.col("delivery_day"))
        ).alias("status_known"),
    )
    per_id = per_id.groupBy("delivery_day", "transaction_id").agg(
        F.max("known").alias("known"), F.max(F.col("known") & ~F.col("status_known")).alias("changed")
    )
    return per_id.groupBy("delivery_day").agg(
        F.count_if("known").alias("known_ids"), F.count_if("changed").alias("changed_ids")
    )


def check_deliveries(batch: DataFrame, root: str, batch_id: int, cfg: PipelineConfig = DEFAULT_CONFIG) -> None:
    """Check the newly arrived rows and append a row per delivery. Repeating a batch changes nothing."""
    spark = batch.sparkSession
    last = read_history(spark, root).filter(F.col("batch_id") < batch_id).agg(F.max("delivery_day")).first()[0]
    rows = with_delivery_day(batch.select(*TRANSACTION_COLUMNS), last)
    statuses = rows.filter("transaction_id IS NOT NULL").select("delivery_day", "transaction_id", "transaction_status").distinct()
    keys = {"transaction_id": "bigint", "transaction_status": "string"}
    ids = RunningTotals(spark, f"{root}/ids", keys, {"first_day": ("date", "min")})
    ids.add(statuses.groupBy(*keys).agg(F.min("delivery_day").alias("first_day")), batch_id)
    figures = own_figures(rows, cfg).join(
        resent_ids(statuses, ids.read(before=batch_id + 1)).withColumnRenamed("delivery_day", "__day"),
        F.col("delivery_day").eqNullSafe(F.col("__day")),
        "left",
    )
    columns = [c.split()[0] for c in FIGURES.split(", ")]
    figures = figures.fillna(0, ["known_ids", "changed_ids"]).select(*columns, F.lit(batch_id).cast("bigint").alias("batch_id"))
    overwrite_partitions(figures.coalesce(1), f"{root}/history", "batch_id")


def read_history(spark: SparkSession, root: str) -> DataFrame:
    schema = f"{FIGURES}, batch_id bigint"
    path = f"{root}/history"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def delivery_quality_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per delivery of the export, after checking those that are new."""
    export = table_path(tables_dir, "bank_txns")
    root = input_store(spark, "delivery_quality", export)
    stream = stream_transactions(spark, export).writeStream.foreachBatch(
        lambda batch, batch_id: check_deliveries(batch, root, batch_id)
    )
    stream.option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start().awaitTermination()
    return read_history(spark, root).drop("batch_id").orderBy(F.asc_nulls_first("delivery_day"))


# Reference SQL (DuckDB dialect).
_ISSUES = " + ".join(
    [f"CAST(count(*) FILTER (WHERE {c} IS NULL) > 0 AS BIGINT)" for c in TRANSACTION_COLUMNS]
    + [
        f"CAST(count(*) FILTER (WHERE {fails}) > 0 AS BIGINT)"
        for fails in (
            "transaction_amount < 0",
            "transaction_direction NOT IN ('Debit', 'Credit')",
            "credit_score < 300 OR credit_score > 850",
        )
    ]
)
DELIVERY_QUALITY_HISTORY_SQL = f"""
WITH r AS (
  SELECT coalesce(CAST(timezone('UTC', posted_at) AS DATE),
                  (SELECT min(CAST(timezone('UTC', posted_at) AS DATE)) FROM bank_txns)) AS delivery_day, *
  FROM bank_txns),
own AS (
  SELECT delivery_day, count(*) AS total_rows, {_ISSUES} AS issues,
    count(*) FILTER (WHERE transaction_id IS NULL OR transaction_amount < 0
      OR transaction_direction NOT IN ('Debit', 'Credit') OR is_fraud NOT IN (0, 1)
      OR credit_score < 300 OR credit_score > 850) AS invalid_rows,
    count(*) - count(DISTINCT transaction_id) - CAST(bool_or(transaction_id IS NULL) AS BIGINT) AS repeated_rows
  FROM r GROUP BY 1),
s AS (
  SELECT delivery_day, transaction_id,
    min(delivery_day) OVER (PARTITION BY transaction_id) < delivery_day AS known,
    min(delivery_day) OVER (PARTITION BY transaction_id, transaction_status) = delivery_day AS fresh
  FROM r WHERE transaction_id IS NOT NULL),
resent AS (
  SELECT delivery_day, count(DISTINCT transaction_id) FILTER (WHERE known) AS known_ids,
    count(DISTINCT transaction_id) FILTER (WHERE known AND fresh) AS changed_ids
  FROM s GROUP BY 1)
SELECT delivery_day, total_rows, CASE WHEN issues + CAST(repeated_rows > 0 AS BIGINT) > 0 THEN 'FAIL' ELSE 'PASS' END AS status,
  issues + CAST(repeated_rows > 0 AS BIGINT) AS issue_count, invalid_rows, repeated_rows,
  coalesce(known_ids, 0) AS known_ids, coalesce(changed_ids, 0) AS changed_ids
FROM own LEFT JOIN resent USING (delivery_day)
ORDER BY delivery_day
"""
