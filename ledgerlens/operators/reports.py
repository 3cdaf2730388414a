"""Filters and aggregates over the enriched transactions.

Clean rows, fraud alerts, the monthly summary, customer risk profiles and
their count tables. Aggregations are plain ``groupBy`` so Spark combines
map-side before the shuffle, which keeps a hot customer or month cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, PipelineConfig
from ledgerlens.functions import money, rules
from ledgerlens.operators.features import alert_flag, row_features, spike_counts
from ledgerlens.sources.schema import ALERT_COLUMNS, ENRICHED_COLUMNS

MONTHLY_KEYS: tuple[str, ...] = ("txn_year", "txn_month", "channel", "transaction_direction")


def is_success(cfg: PipelineConfig = DEFAULT_CONFIG):
    return F.col("transaction_status") == cfg.success_status


def clean_transactions(enriched: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows whose upper-cased status is exactly the success status."""
    return enriched.filter(is_success(cfg))


def fraud_alerts(enriched: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Alert rows of any status, projected to the alert columns (unordered)."""
    return enriched.filter(alert_flag(enriched, cfg)).select(*ALERT_COLUMNS)


def sort_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.orderBy(F.col("risk_score").desc_nulls_last(), F.col("transaction_id").asc_nulls_first())


def monthly_summary(clean: DataFrame) -> DataFrame:
    """Amount totals per year, month, channel and direction (unordered)."""
    amt = F.col("transaction_amount")
    return clean.groupBy(*MONTHLY_KEYS).agg(
        money.amount_sum(amt).alias("total_amount"),
        F.count(amt).alias("total_count"),
        money.amount_mean(amt, 2).alias("average_amount"),
        F.max(amt).alias("max_amount"),
        F.sum("is_fraud").cast("int").alias("fraud_count"),
    )


def sort_monthly(monthly: DataFrame) -> DataFrame:
    return monthly.orderBy(*[F.col(c).asc_nulls_first() for c in MONTHLY_KEYS])


def sort_monthly_single(monthly: DataFrame) -> DataFrame:
    """The monthly summary in key order in one partition (it has one row per
    month, channel and direction, so it is small); no range-sampling pass."""
    return monthly.repartition(1).sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in MONTHLY_KEYS])


def profile_measures() -> dict[str, Column]:
    """The aggregates of a risk profile, in output order."""
    amt = F.col("transaction_amount")
    return {
        "total_transactions": F.count("transaction_id"),
        "total_amount": money.amount_sum(amt, 2),
        "avg_amount": money.amount_mean(amt, 2),
        "max_single_txn": F.max(amt),
        "fraud_incidents": F.sum(F.col("is_fraud").cast("long")),
        "avg_credit_score": money.rounded_mean("credit_score", 0),
        "avg_balance": money.amount_mean("account_balance", 2),
        "max_risk_score": F.max("risk_score"),
        "spike_count": F.sum(F.col("spike_flag").cast("long")),
        # Both columns have few values; two distinct counts would triple the rows instead.
        "unique_merchants": F.size(F.collect_set("merchant_category")).cast("long"),
        "unique_states": F.size(F.collect_set("state")).cast("long"),
        "last_txn_date": F.max("transaction_date"),
    }


def customer_measures(clean: DataFrame, keys: list[str], cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """The profile measures and tier per group of ``keys``."""
    agg = clean.groupBy(*keys).agg(*[measure.alias(name) for name, measure in profile_measures().items()])
    tier = rules.customer_tier(
        F.col("fraud_incidents"),
        F.col("max_risk_score"),
        F.col("spike_count"),
        F.col("avg_credit_score"),
        cfg.tiers,
    )
    return agg.withColumn("customer_risk_tier", tier)


def refreshed_profiles(exported: DataFrame, live: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Risk profiles over exported and live transactions as one history, with the tier of the exported ones alone.

    The history is read once for the measures and once, in a few columns, for
    the spikes; both also give what the earlier tier depends on.
    """
    is_live = F.col("__live")
    history = exported.withColumn("__live", F.lit(False)).unionByName(live.withColumn("__live", F.lit(True)))
    spikes = spike_counts(history, {"spike_count": F.lit(True), "__spikes": ~is_live}, cfg)
    spikes = spikes.withColumnRenamed("customer_id", "__customer")

    def before(column: str) -> Column:
        return F.when(~is_live, F.col(column))

    measures = {name: measure for name, measure in profile_measures().items() if name != "spike_count"}
    measures |= {
        "live_transactions": F.count_if(is_live),
        "__rows": F.count_if(~is_live),
        "__fraud": F.sum(before("is_fraud").cast("long")),
        "__score": F.max(before("risk_score")),
        "__credit": money.rounded_mean(before("credit_score"), 0),
    }
    clean = clean_transactions(row_features(history, cfg), cfg)
    profile = clean.groupBy("customer_id").agg(*[measure.alias(name) for name, measure in measures.items()])
    profile = profile.join(spikes, F.col("customer_id").eqNullSafe(F.col("__customer")), "left")
    tier = rules.customer_tier(
        F.col("fraud_incidents"), F.col("max_risk_score"), F.col("spike_count"), F.col("avg_credit_score"), cfg.tiers
    )
    earlier = rules.customer_tier(F.col("__fraud"), F.col("__score"), F.col("__spikes"), F.col("__credit"), cfg.tiers)
    return profile.select(
        "customer_id",
        *profile_measures(),
        tier.alias("customer_risk_tier"),
        "live_transactions",
        F.when(F.col("__rows") > 0, earlier).alias("previous_tier"),
    ).withColumn("tier_changed", ~F.col("previous_tier").eqNullSafe(F.col("customer_risk_tier")))


def customer_risk_profile(clean: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per customer over successful rows, with the risk tier (unordered)."""
    return customer_measures(clean, ["customer_id"], cfg)


def sort_profiles(profile: DataFrame) -> DataFrame:
    return profile.orderBy(
        F.col("fraud_incidents").desc_nulls_last(),
        F.col("max_risk_score").desc_nulls_last(),
        F.col("customer_id").asc_nulls_first(),
    )


def tier_counts(profile: DataFrame) -> DataFrame:
    return (
        profile.groupBy("customer_risk_tier")
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy("customer_risk_tier")
    )


def alert_label_counts(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("risk_label").agg(F.count(F.lit(1)).alias("alerts")).orderBy("risk_label")


def alert_totals(enriched: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Alerts raised and confirmed-fraud rows, in one pass."""
    return enriched.agg(
        F.count_if(alert_flag(enriched, cfg)).alias("alerts_raised"),
        F.count_if(F.col("is_fraud") == 1).alias("confirmed_fraud"),
    )


def enriched_order(df: DataFrame) -> DataFrame:
    """Columns of an enriched table in output order (extras after)."""
    extra = [c for c in df.columns if c not in ENRICHED_COLUMNS]
    return df.select(*ENRICHED_COLUMNS, *extra)
