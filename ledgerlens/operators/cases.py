"""Fraud alerts grouped into investigation cases.

Alerts of one customer (or one device) whose dates follow each other within a
few days form a run. An alert belongs to at most one run of its customer, one
of its device, and the group of its transaction id; cases are the connected
components of alerts through these. Runs are found on distinct dates, so a
busy customer's window holds days, not alerts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import money
from ledgerlens.operators.graph import connected_components, star_edges


def _runs(alerts: DataFrame, key: str, gap_days: int) -> DataFrame:
    """(alert_no, via): the run of each alert with a date and a value of ``key``."""
    days = alerts.select(key, "transaction_date").dropna().distinct()
    by_date = Window.partitionBy(key).orderBy("transaction_date")
    since = F.date_diff("transaction_date", F.lag("transaction_date").over(by_date))
    first = F.when(since.isNull() | (since > gap_days), F.col("transaction_date"))
    runs = days.withColumn("__first", first).withColumn("__run", F.last("__first", ignorenulls=True).over(by_date))
    via = F.struct(F.lit(key).alias("kind"), F.col(key).cast("string").alias("value"), F.col("__run").alias("run"))
    return alerts.join(runs, on=[key, "transaction_date"]).select("alert_no", via.alias("via"))


def number_cases(alerts: DataFrame, gap_days: int = 7) -> DataFrame:
    """``alerts`` with ``case_no``, the smallest ``alert_no`` of the case, and ``case_id``, its smallest transaction id.

    ``alert_no`` must be unique and stored, not computed anew on each read.
    """
    same_id = F.struct(
        F.lit("transaction_id").alias("kind"),
        F.col("transaction_id").cast("string").alias("value"),
        F.lit("1970-01-01").cast("date").alias("run"),
    )
    repeated = alerts.filter(F.col("transaction_id").isNotNull()).select("alert_no", same_id.alias("via"))
    pairs = repeated.unionByName(_runs(alerts, "customer_id", gap_days)).unionByName(_runs(alerts, "device_id", gap_days))
    nodes = alerts.select(F.col("alert_no").alias("id"))
    labels = connected_components(nodes, star_edges(pairs, "alert_no", "via"))
    numbered = alerts.join(labels.select(F.col("id").alias("alert_no"), F.col("label").alias("case_no")), on="alert_no")
    ids = numbered.groupBy("case_no").agg(F.min("transaction_id").alias("case_id"))
    return numbered.join(ids, on="case_no")


def summarize_cases(numbered: DataFrame) -> DataFrame:
    """One row per case."""
    return (
        numbered.groupBy("case_no")
        .agg(
            F.min("transaction_id").alias("case_id"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
            F.count(F.lit(1)).alias("alerts"),
            F.countDistinct("customer_id").alias("customers"),
            F.countDistinct("device_id").alias("devices"),
            F.count_if(F.col("is_fraud") == 1).alias("confirmed_fraud"),
            money.amount_sum("transaction_amount").alias("amount"),
            F.max("risk_score").alias("max_risk_score"),
        )
        .drop("case_no")
    )
