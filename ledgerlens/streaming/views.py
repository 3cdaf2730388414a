"""Final views of the ingested feed, read from the stored tables.

Additive views come from the running totals. Previous amounts come from the
``changes`` table: a transaction's own row, corrected by the latest later row
about it. Alerts are a log of their own, to which a correction appends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, PipelineConfig
from ledgerlens.functions import rules
from ledgerlens.functions.timeutil import MICROS_PER_HOUR
from ledgerlens.streaming.ingest import FeedStore, follow_changes, read_accepted_with_partition, read_changes
from ledgerlens.streaming.store import path_exists

_NAN = float("nan")


def _amount(prefix: str = "amount") -> F.Column:
    return F.when(F.col(f"{prefix}_nan") > 0, F.lit(_NAN)).otherwise(F.col(f"{prefix}_sum").cast("double"))


def redelivery_report(spark: SparkSession, store: FeedStore) -> DataFrame:
    d = store.totals(spark, "delivery").read()
    return d.select(
        "partition_id", "messages", "quarantined", "accepted", (F.col("valid") - F.col("accepted")).alias("redelivered")
    )


LATENESS_BANDS: tuple[tuple[str, int | None], ...] = (
    ("<1m", 60),
    ("1m-1h", 3600),
    ("1h-1d", 86400),
    (">=1d", None),
)


def lateness_report(spark: SparkSession, store: FeedStore) -> DataFrame:
    acc = read_accepted_with_partition(spark, store)
    micros = F.unix_micros("ingested_at") - F.unix_micros("event_time")
    band = None
    for name, upper in LATENESS_BANDS:
        if upper is None:
            band = band.otherwise(F.lit(name))
        else:
            cond = micros < F.lit(upper * 1_000_000)
            band = F.when(cond, F.lit(name)) if band is None else band.when(cond, F.lit(name))
    return (
        acc.withColumn("__late", micros)
        .withColumn("band", band)
        .groupBy("partition_id", "band")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.floor(F.max("__late") / F.lit(1_000_000)).cast("long").alias("max_lateness_seconds"),
        )
    )


def spike_flags(spark: SparkSession, store: FeedStore, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Accepted transactions with the customer's previous live amount by (event_time, transaction_id)."""
    changes = read_changes(spark, store)
    corrected = (
        changes.filter("NOT is_new")
        .groupBy("transaction_id")
        .agg(F.max_by(F.struct("previous_amount"), "batch_id").alias("__corrected"))
    )
    rows = changes.filter("is_new").join(corrected, on="transaction_id", how="left")
    amt = F.col("amount")
    prev = F.when(F.col("__corrected").isNull(), F.col("previous_amount")).otherwise(F.col("__corrected.previous_amount"))
    rows = rows.withColumn("previous_amount", prev)
    return rows.withColumns(
        {
            "amount_delta": amt - F.col("previous_amount"),
            "spike_flag": rules.spike_flag(amt, F.col("previous_amount"), cfg.spike_multiplier),
        }
    ).drop("__corrected", "replaced_amount", "is_new", "batch_id")


def stream_spike_flags(spark: SparkSession, store: FeedStore) -> DataFrame:
    return spike_flags(spark, store).select(
        "transaction_id", "customer_id", "event_time", "amount", "previous_amount", "amount_delta", "spike_flag"
    )


ALERT_SCHEMA = (
    "transaction_id bigint, customer_id bigint, event_time timestamp, amount double, direction string, status string, "
    "kyc_status string, credit_score int, account_balance double, is_fraud int, risk_score int, risk_label string, "
    "spike_flag boolean, previous_amount double"
)


def alert_entries(changes: DataFrame, master: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """What changed rows add to the alert log.

    A new transaction adds an entry if it is an alert. One whose previous
    amount was replaced adds an entry if it is an alert now or was one before;
    ``withdrawn`` marks those that no longer are.
    """
    attrs = master.select("customer_id", "kyc_status", "credit_score", "account_balance")
    rows = changes.join(attrs, on="customer_id", how="left").withColumns(
        {c: F.upper(c) for c in ("direction", "status", "kyc_status")}
    )
    amount, kyc = F.col("amount"), F.col("kyc_status")
    score = rules.risk_score(F.col("is_fraud"), F.col("credit_score"), F.col("account_balance"), kyc, amount, cfg.risk)
    rows = rows.withColumn("risk_score", score).withColumns(
        {
            "risk_label": rules.risk_label(F.col("risk_score"), cfg.risk),
            "spike_flag": rules.spike_flag(amount, F.col("previous_amount"), cfg.spike_multiplier),
        }
    )

    def alert(spike):
        return rules.is_alert(F.col("is_fraud"), spike, F.col("risk_label"), kyc, amount, cfg.risk)

    was_alert = ~F.col("is_new") & alert(rules.spike_flag(amount, F.col("replaced_amount"), cfg.spike_multiplier))
    now = alert(F.col("spike_flag"))
    columns = [c.split()[0] for c in ALERT_SCHEMA.split(", ")]
    return rows.filter(now | was_alert).select(*columns, (~now).alias("withdrawn"), "batch_id")


def stream_fraud_alerts(spark: SparkSession, store: FeedStore, master: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Append alerts for what the feed brought since the last call; return the alerts that stand."""
    table = follow_changes(spark, store, "alerts", lambda rows: alert_entries(rows, master, cfg))
    schema = f"{ALERT_SCHEMA}, withdrawn boolean, batch_id bigint, run bigint"
    log = spark.read.schema(schema).parquet(table) if path_exists(spark, table) else spark.createDataFrame([], schema)
    others = [c for c in log.columns if c not in ("transaction_id", "run")]
    latest = log.groupBy("transaction_id").agg(F.max_by(F.struct(*others), "batch_id").alias("entry"))
    standing = latest.select("transaction_id", "entry.*").filter("NOT withdrawn")
    return standing.drop("withdrawn", "batch_id")


def hourly_channel_totals(spark: SparkSession, store: FeedStore) -> DataFrame:
    h = store.totals(spark, "hourly_channel").read()
    return h.select(
        "window_start",
        F.timestamp_micros(F.unix_micros("window_start") + F.lit(MICROS_PER_HOUR)).alias("window_end"),
        "channel",
        F.col("txn_count").cast("long").alias("txn_count"),
        _amount().alias("total_amount"),
        F.col("fraud_count").cast("long").alias("fraud_count"),
    )


def monthly_summary(spark: SparkSession, store: FeedStore) -> DataFrame:
    m = store.totals(spark, "monthly").read()
    mean = F.round(F.col("amount_sum") / F.col("amount_count"), 2).cast("double")
    return m.select(
        "txn_year",
        "txn_month",
        "channel",
        "transaction_direction",
        _amount().alias("total_amount"),
        F.col("amount_count").cast("long").alias("total_count"),
        F.when(F.col("amount_nan") > 0, F.lit(_NAN)).otherwise(mean).alias("average_amount"),
        F.col("amount_max").alias("max_amount"),
        F.col("fraud_sum").cast("int").alias("fraud_count"),
    )


def customer_daily_spend(spark: SparkSession, store: FeedStore) -> DataFrame:
    d = store.totals(spark, "daily_debits").read()
    return d.select(
        "customer_id",
        "event_date",
        F.col("debit_count").cast("long").alias("debit_count"),
        _amount().alias("debit_amount"),
        "max_amount",
    )


def customer_totals(spark: SparkSession, store: FeedStore) -> DataFrame:
    t = store.totals(spark, "customer_totals").read()
    # A late transaction can correct the spikes of a customer without successful ones.
    return t.filter("txn_count > 0").select(
        "customer_id",
        "txn_count",
        _amount().alias("total_amount"),
        "fraud_count",
        "spike_count",
        "last_event_time",
    )
