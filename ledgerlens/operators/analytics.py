"""Aggregate views over the enriched transactions.

Every view is a ``groupBy`` (partially aggregated before its shuffle) or a
window over already-aggregated rows, so a customer holding a large share of
the input never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, PipelineConfig
from ledgerlens.functions import money, rules
from ledgerlens.functions.timeutil import utc_date
from ledgerlens.operators.features import alert_flag
from ledgerlens.operators.profiling import distinct_count
from ledgerlens.operators.reports import customer_measures, is_success

SUM_DECIMAL = money.SUM_DECIMAL


def distinct_per_group(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Rows and distinct non-NULL ``value`` count per group, by one mergeable sketch a group."""
    return df.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("__rows"), distinct_count(df, value).alias("__distinct")
    )


def hour_band_summary(clean: DataFrame) -> DataFrame:
    return clean.groupBy("hour_band", "is_weekend").agg(
        F.count(F.lit(1)).alias("txn_rows"),
        money.amount_sum("transaction_amount").alias("total_amount"),
        F.count_if(F.col("is_fraud") == 1).alias("fraud_rows"),
        F.count_if(F.col("spike_flag")).alias("spikes"),
    )


def merchant_category_summary(enriched: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    ok = is_success(cfg)
    return enriched.groupBy("merchant_category").agg(
        F.count(F.lit(1)).alias("txn_rows"),
        F.count_if(ok).alias("success_rows"),
        money.amount_sum(F.when(ok, F.col("transaction_amount"))).alias("success_amount"),
        F.count_if(F.col("spike_flag")).alias("spikes"),
        F.count_if(alert_flag(enriched, cfg)).alias("alerts"),
        F.count_if(F.col("is_fraud") == 1).alias("fraud_rows"),
    )


def top_by(df: DataFrame, value: str, key: str, k: int, columns: Sequence[str]) -> DataFrame:
    """The ``k`` rows with the largest ``value`` (ties to the smaller key), ranked 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k merged once, so at
    most ``k`` rows per partition move; numbering runs over those ``k``.
    """
    v = F.col(value)
    eligible = df.filter(F.col(key).isNotNull() & v.isNotNull() & ~F.isnan(v))
    top = eligible.orderBy(v.desc(), F.col(key).asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(v.desc(), F.col(key).asc())).cast("int"))
    return ranked.select("rank", *columns)


def tier_by_quarter(clean: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Tier per customer and calendar quarter, with the previous active quarter's tier."""
    rows = clean.filter(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
    per_q = customer_measures(rows, ["customer_id", "txn_year", "txn_quarter"], cfg)
    w = Window.partitionBy("customer_id").orderBy("txn_year", "txn_quarter")
    return per_q.select(
        "customer_id",
        "txn_year",
        "txn_quarter",
        F.col("customer_risk_tier").alias("tier"),
        F.lag("customer_risk_tier").over(w).alias("previous_tier"),
    ).withColumn("changed", F.coalesce(F.col("previous_tier") != F.col("tier"), F.lit(False)))


def amount_band(amount: Column) -> Column:
    """Powers-of-ten band of an amount: 'e3' for 1000 to 9999.99."""
    return (
        F.when(amount.isNull() | F.isnan(amount), F.lit("null"))
        .when(amount <= 0, F.lit("non_positive"))
        .otherwise(F.concat(F.lit("e"), F.floor(F.log10(amount)).cast("long").cast("string")))
    )


def amount_histogram(raw: DataFrame) -> DataFrame:
    amt = F.col("transaction_amount")
    banded = raw.select(
        F.upper(F.trim(F.col("transaction_direction"))).alias("direction"),
        amount_band(amt).alias("band"),
        amt,
    )
    return banded.groupBy("direction", "band").agg(
        F.count(F.lit(1)).alias("rows"),
        F.when(F.col("band") == "null", F.lit(None).cast("double"))
        .otherwise(money.amount_sum("transaction_amount"))
        .alias("amount"),
    )


def fraud_rate_by_segment(clean: DataFrame) -> DataFrame:
    return (
        clean.groupBy("channel", "hour_band", "merchant_category")
        .agg(
            F.count(F.lit(1)).alias("txn_rows"),
            F.count_if(F.col("is_fraud") == 1).alias("fraud_rows"),
            F.count_if(F.col("risk_label").isin("HIGH", "MEDIUM")).alias("risky_rows"),
        )
        .withColumn("fraud_rate", F.col("fraud_rows") / F.col("txn_rows"))
        .select("channel", "hour_band", "merchant_category", "txn_rows", "fraud_rows", "fraud_rate", "risky_rows")
    )


def alert_reason_breakdown(enriched: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    reasons = rules.alert_reasons(
        F.col("is_fraud"),
        F.col("spike_flag"),
        F.col("risk_label"),
        F.col("kyc_status"),
        F.col("transaction_amount"),
        cfg.risk,
    )
    tagged = enriched.filter(alert_flag(enriched, cfg)).withColumns(reasons)
    return tagged.groupBy(*reasons.keys()).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.countDistinct("customer_id").alias("customers"),
        money.amount_sum("transaction_amount").alias("amount"),
    )


def alerts_by_zone(alerts: DataFrame, branches: DataFrame) -> DataFrame:
    """Alerts per branch zone and label. The branch list is a small dimension;
    Spark broadcasts it when its size estimate is under the broadcast threshold."""
    zones = branches.select("branch_code", "zone")
    joined = alerts.join(zones, on="branch_code", how="left")
    return (
        joined.withColumn("zone", F.coalesce(F.col("zone"), F.lit("UNASSIGNED")))
        .groupBy("zone", "risk_label")
        .agg(
            F.count(F.lit(1)).alias("alerts"),
            F.count_if(F.col("is_fraud") == 1).alias("confirmed_fraud"),
            money.amount_sum("transaction_amount").alias("amount"),
        )
    )


def branch_zone_monthly_totals(
    enriched: DataFrame, branches: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Successful rows, amounts and customers, and alerts of any status, per branch zone and month."""
    ok = is_success(cfg)
    flagged = enriched.withColumns({"__ok": F.coalesce(ok, F.lit(False)), "__alert": alert_flag(enriched, cfg)})
    joined = flagged.filter("__ok OR __alert").join(branches.select("branch_code", "zone"), on="branch_code", how="left")
    return joined.groupBy(F.coalesce("zone", F.lit("UNASSIGNED")).alias("zone"), "txn_year", "txn_month").agg(
        F.count_if("__ok").alias("txn_rows"),
        money.amount_sum(F.when(F.col("__ok"), F.col("transaction_amount"))).alias("total_amount"),
        F.countDistinct(F.when(F.col("__ok"), F.col("customer_id"))).alias("customers"),
        F.count_if("__alert").alias("alerts"),
    )


def alert_precision_by_rule(breakdown: DataFrame) -> DataFrame:
    """Per alert rule, the share of its alerts that are confirmed fraud.

    Takes :func:`alert_reason_breakdown`: confirmed fraud is itself a rule
    there, so its few combinations hold all counts that are needed.
    """
    names = [c for c in breakdown.columns if c.startswith("by_")]
    counts = breakdown.agg(
        *[F.coalesce(F.sum(F.when(F.col(n), F.col("alerts"))), F.lit(0)).alias(n) for n in names],
        *[
            F.coalesce(F.sum(F.when(F.col(n) & F.col("by_fraud_flag"), F.col("alerts"))), F.lit(0)).alias(f"{n}_fraud")
            for n in names
        ],
    )
    rows = F.array(
        *[F.struct(F.lit(n).alias("rule"), F.col(n).alias("alerts"), F.col(f"{n}_fraud").alias("confirmed_fraud")) for n in names]
    )
    share = F.when(F.col("alerts") > 0, F.col("confirmed_fraud") / F.col("alerts"))
    return counts.select(F.inline(rows)).withColumn("precision", share)


def monthly_fraud_check(monthly: DataFrame, threshold: int = 100) -> DataFrame:
    per_month = monthly.groupBy("txn_year", "txn_month").agg(
        F.coalesce(F.sum("fraud_count"), F.lit(0)).cast("long").alias("fraud_count")
    )
    prev = per_month.select(
        F.when(F.col("txn_month") == 12, F.col("txn_year") + 1).otherwise(F.col("txn_year")).alias("__y"),
        F.when(F.col("txn_month") == 12, F.lit(1)).otherwise(F.col("txn_month") + 1).alias("__m"),
        F.col("fraud_count").alias("previous_fraud_count"),
    )
    cur = per_month.alias("cur")
    joined = cur.join(
        prev, (F.col("cur.txn_year") == F.col("__y")) & (F.col("cur.txn_month") == F.col("__m")), "left"
    )
    return joined.select(
        F.col("cur.txn_year").alias("txn_year"),
        F.col("cur.txn_month").alias("txn_month"),
        F.col("cur.fraud_count").alias("fraud_count"),
        "previous_fraud_count",
        (F.col("cur.fraud_count") > threshold).alias("above_threshold"),
    )


def state_monthly_totals(clean: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per state and month; empty and NULL states form one group, as in the
    state-partitioned layout."""
    state = F.when(F.col("state") != "", F.col("state"))
    return (
        clean.withColumn("state", state)
        .groupBy("state", "txn_year", "txn_month")
        .agg(
            F.count(F.lit(1)).alias("txn_rows"),
            money.amount_sum("transaction_amount").alias("total_amount"),
            F.countDistinct("customer_id").alias("customers"),
            F.count_if(alert_flag(clean, cfg)).alias("alerts"),
        )
    )


def rolling_debits(enriched: DataFrame, days: int = 30, debit: str = "DEBIT") -> DataFrame:
    """Per row, the customer's debit count and amount over the ``days`` days up to its date.

    Rows are first reduced to one per (customer, day); the range window then
    runs over days, so its per-customer size is bounded by the calendar, not
    by the customer's row count. The daily totals join back on (customer, day).
    """
    rows = enriched.filter(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
    amt = F.col("transaction_amount")
    is_debit = F.col("transaction_direction") == debit
    daily = rows.groupBy("customer_id", "transaction_date").agg(
        F.count_if(is_debit).alias("__n"),
        F.sum(F.when(is_debit & ~F.isnan(amt), amt).cast(SUM_DECIMAL)).alias("__s"),
        F.count_if(is_debit & F.isnan(amt)).alias("__nan"),
    )
    w = (
        Window.partitionBy("customer_id")
        .orderBy(F.unix_date("transaction_date"))
        .rangeBetween(-(days - 1), 0)
    )
    rolled = daily.select(
        "customer_id",
        "transaction_date",
        F.sum("__n").over(w).cast("long").alias("debits_30d"),
        F.when(F.sum("__nan").over(w) > 0, F.lit(float("nan")))
        .otherwise(F.coalesce(F.sum("__s").over(w), F.lit(0)).cast("double"))
        .alias("debit_amount_30d"),
    )
    return rows.select("transaction_id", "customer_id", "transaction_date").join(
        rolled, on=["customer_id", "transaction_date"], how="inner"
    ).select("transaction_id", "customer_id", "transaction_date", "debits_30d", "debit_amount_30d")


def late_rows_by_month(raw: DataFrame, grace_days: int = 0) -> DataFrame:
    d = F.col("transaction_date")
    posted_day = utc_date(F.col("posted_at"))
    late = raw.filter(posted_day > F.date_add(F.last_day(d), grace_days))
    return late.groupBy(F.year(d).alias("txn_year"), F.month(d).alias("txn_month")).agg(
        F.count(F.lit(1)).alias("late_rows"),
        money.amount_sum("transaction_amount").alias("late_amount"),
        F.max(F.date_diff(posted_day, d)).cast("int").alias("max_delay_days"),
    )


def spend_anomalies(
    enriched: DataFrame,
    as_of,
    recent_months: int = 6,
    min_history: int = 3,
    z_above: float = 3.0,
    debit: str = "DEBIT",
) -> DataFrame:
    """Customer-months whose debit spend departs from the customer's own history.

    Spend is summed per customer and calendar month (a partial aggregate), so
    the window that compares each month with the customer's earlier months
    (mean and population deviation of all earlier active months) runs over at
    most one row per month. A month is flagged when it lies in the
    ``recent_months`` before ``as_of``, has at least ``min_history`` earlier
    active months, and its z-score exceeds ``z_above`` (or the history has no
    spread and the month exceeds it).
    """
    amt = F.col("transaction_amount")
    rows = enriched.filter(
        F.col("customer_id").isNotNull()
        & F.col("transaction_date").isNotNull()
        & (F.col("transaction_direction") == debit)
        & amt.isNotNull()
        & ~F.isnan(amt)
    )
    month = F.trunc("transaction_date", "month")
    monthly = rows.groupBy("customer_id", month.alias("month")).agg(
        F.sum(amt.cast(SUM_DECIMAL)).cast("double").alias("debit_amount"),
        F.count(F.lit(1)).alias("debit_count"),
    )
    w = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    hist = monthly.withColumns(
        {
            "history_months": F.count(F.lit(1)).over(w),
            "history_mean": F.avg("debit_amount").over(w),
            "history_std": F.stddev_pop("debit_amount").over(w),
        }
    )
    z = (F.col("debit_amount") - F.col("history_mean")) / F.col("history_std")
    end = F.lit(as_of).cast("date")
    recent = (F.col("month") < end) & (F.col("month") >= F.add_months(F.trunc(end, "month"), -recent_months))
    flagged = (
        F.when(F.col("history_std") > 0, z > z_above)
        .otherwise(F.col("debit_amount") > F.col("history_mean"))
    )
    return hist.withColumn("z_score", F.when(F.col("history_std") > 0, z)).filter(
        recent & (F.col("history_months") >= min_history) & flagged
    ).select(
        "customer_id",
        "month",
        "debit_amount",
        "debit_count",
        "history_months",
        "history_mean",
        "history_std",
        "z_score",
    )
