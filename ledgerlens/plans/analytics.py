"""Analytic views over the transactions, each a job over a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG
from ledgerlens.operators import analytics, profiling, reports
from ledgerlens.operators.features import CUSTOMER_ORDER, alert_flag, enrich
from ledgerlens.operators.sequence import day_hour_segments, number_over_segments
from ledgerlens.plans.core import ENRICHED_BASE_SQL, enriched_of, money_mean_sql, money_sum_sql, profile_of, raw_transactions, written_clean
from ledgerlens.sources.readers import read_table


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.clean_transactions(enriched_of(spark, tables_dir))


def approx_amount_quantiles_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.approx_quantiles(
        raw_transactions(spark, tables_dir),
        "channel",
        "transaction_amount",
        [0.5, 0.9, 0.99],
        ["p50", "p90", "p99"],
    )


def approx_distinct_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = F.col("transaction_date")
    raw = raw_transactions(spark, tables_dir).select(
        F.year(d).alias("txn_year"), F.month(d).alias("txn_month"), "customer_id"
    )
    out = analytics.distinct_per_group(raw, ["txn_year", "txn_month"], "customer_id")
    return out.select(
        "txn_year", "txn_month", F.col("__rows").alias("txn_rows"), F.col("__distinct").alias("approx_customers")
    )


def approx_heavy_hitter_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.heavy_hitters(raw_transactions(spark, tables_dir), "customer_id", 0.01)


def hour_band_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.hour_band_summary(_clean(spark, tables_dir))


def merchant_category_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.merchant_category_summary(enriched_of(spark, tables_dir))


def top_customers_by_amount(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    return analytics.top_by(
        profile_of(spark, tables_dir),
        "total_amount",
        "customer_id",
        k,
        ["customer_id", "total_amount", "total_transactions", "customer_risk_tier"],
    )


def customer_tier_by_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.tier_by_quarter(_clean(spark, tables_dir))


def amount_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.amount_histogram(raw_transactions(spark, tables_dir))


def fraud_rate_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.fraud_rate_by_segment(_clean(spark, tables_dir))


def alert_reason_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.alert_reason_breakdown(enriched_of(spark, tables_dir))


def alerts_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    enriched = enriched_of(spark, tables_dir)
    alerts = enriched.filter(alert_flag(enriched)).select(
        "branch_code", "risk_label", "is_fraud", "transaction_amount"
    )
    return analytics.alerts_by_zone(alerts, read_table(spark, tables_dir, "branches"))


def branch_zone_monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.branch_zone_monthly_totals(
        enriched_of(spark, tables_dir), read_table(spark, tables_dir, "branches")
    )


def alert_precision_by_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.alert_precision_by_rule(analytics.alert_reason_breakdown(enriched_of(spark, tables_dir)))


def monthly_fraud_spike_check(spark: SparkSession, tables_dir: str, threshold: int = 100) -> DataFrame:
    return analytics.monthly_fraud_check(reports.monthly_summary(_clean(spark, tables_dir)), threshold)


def state_monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.state_monthly_totals(_clean(spark, tables_dir))


def clean_state_slice(spark: SparkSession, tables_dir: str, state: str = "ST07") -> DataFrame:
    """Write the clean table, then read one state back; only that partition's files are read."""
    clean = reports.clean_transactions(enriched_of(spark, tables_dir, large_flag=True))
    return written_clean(spark, clean, "clean_state_slice").filter(F.col("state") == state)


def customer_history_lookup(spark: SparkSession, tables_dir: str, customer_id: int | None = None) -> DataFrame:
    """One customer's enriched history in order (default: the customer with most rows).

    Only that customer's rows are enriched, since the previous-amount feature
    looks at one customer at a time.
    """
    raw = raw_transactions(spark, tables_dir)
    if customer_id is None:
        counts = raw.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
        chosen = counts.agg(F.max(F.struct("n", (-F.col("customer_id")).alias("neg"))).alias("b")).select(
            (-F.col("b.neg")).alias("customer_id")
        )
    else:
        chosen = spark.createDataFrame([(customer_id,)], "customer_id bigint")
    rows = raw.join(F.broadcast(chosen), on="customer_id", how="left_semi")
    enriched = enrich(rows, DEFAULT_CONFIG, large_flag=False)
    numbered = number_over_segments(
        enriched,
        partition_by=["customer_id"],
        order_by=list(CUSTOMER_ORDER),
        segments=day_hour_segments("transaction_date", "transaction_time"),
        output="seq",
    )
    return numbered.select(
        "seq",
        "transaction_id",
        "transaction_date",
        "transaction_time",
        "transaction_amount",
        "transaction_status",
        "risk_score",
        "risk_label",
        "previous_amount",
        "spike_flag",
        alert_flag(numbered).alias("is_alert"),
    ).orderBy("seq")


def customer_rolling_30d_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.rolling_debits(enriched_of(spark, tables_dir))


def late_rows_by_month(spark: SparkSession, tables_dir: str, grace_days: int = 0) -> DataFrame:
    return analytics.late_rows_by_month(raw_transactions(spark, tables_dir), grace_days)


def customer_spend_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recent customer-months whose debit spend is far above the customer's own history."""
    return analytics.spend_anomalies(enriched_of(spark, tables_dir), DEFAULT_CONFIG.as_of)


# Reference SQL (DuckDB dialect) for the analytic views, used by the tests.
_E = ENRICHED_BASE_SQL

_ALERT = (
    "(is_fraud = 1 OR spike_flag OR risk_label = 'HIGH' "
    "OR (kyc_status <> 'VERIFIED' AND transaction_amount > 50000))"
)
_OK = "transaction_status = 'SUCCESS'"
_AMT = "transaction_amount"

APPROX_DISTINCT_CUSTOMERS_BY_MONTH_SQL = """
SELECT CAST(year(transaction_date) AS INTEGER) AS txn_year, CAST(month(transaction_date) AS INTEGER) AS txn_month,
  count(*) AS txn_rows, count(DISTINCT customer_id) AS approx_customers
FROM bank_txns GROUP BY ALL
"""

APPROX_HEAVY_HITTER_CUSTOMERS_SQL = """
WITH c AS (SELECT customer_id, count(*) AS n FROM bank_txns WHERE customer_id IS NOT NULL GROUP BY 1),
t AS (SELECT count(*) AS total FROM bank_txns WHERE customer_id IS NOT NULL)
SELECT customer_id, n AS approx_rows, n / total AS share FROM c, t WHERE n >= 0.01 * total
"""

HOUR_BAND_SUMMARY_SQL = _E + f"""
SELECT hour_band, is_weekend, count(*) AS txn_rows, {money_sum_sql(_AMT)} AS total_amount,
  count(*) FILTER (WHERE is_fraud = 1) AS fraud_rows, count(*) FILTER (WHERE spike_flag) AS spikes
FROM enriched WHERE {_OK} GROUP BY ALL
"""

MERCHANT_CATEGORY_SUMMARY_SQL = _E + f"""
SELECT merchant_category, count(*) AS txn_rows, count(*) FILTER (WHERE {_OK}) AS success_rows,
  {money_sum_sql(f"(CASE WHEN {_OK} THEN {_AMT} END)")} AS success_amount,
  count(*) FILTER (WHERE spike_flag) AS spikes, count(*) FILTER (WHERE {_ALERT}) AS alerts,
  count(*) FILTER (WHERE is_fraud = 1) AS fraud_rows
FROM enriched GROUP BY ALL
"""


def _measures_sql(keys: str) -> str:
    return f"""
  SELECT {keys},
    count(transaction_id) AS total_transactions,
    round({money_sum_sql(_AMT)}, 2) AS total_amount,
    {money_mean_sql(_AMT)} AS avg_amount,
    CAST(sum(is_fraud) AS BIGINT) AS fraud_incidents,
    {money_mean_sql('CAST(credit_score AS DOUBLE)', 0)} AS avg_credit_score,
    max(risk_score) AS max_risk_score,
    CAST(sum(CAST(spike_flag AS INTEGER)) AS BIGINT) AS spike_count
  FROM enriched WHERE {_OK}"""


_TIER = """CASE WHEN fraud_incidents > 0 OR max_risk_score >= 60 THEN 'HIGH'
       WHEN spike_count > 2 OR avg_credit_score < 580 THEN 'MEDIUM'
       ELSE 'LOW' END"""

TOP_CUSTOMERS_BY_AMOUNT_SQL = _E + f"""
, prof AS ({_measures_sql('customer_id')} GROUP BY customer_id)
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, customer_id) AS INTEGER) AS rank,
  customer_id, total_amount, total_transactions, {_TIER} AS customer_risk_tier
FROM prof WHERE customer_id IS NOT NULL AND total_amount IS NOT NULL AND NOT isnan(total_amount)
ORDER BY rank LIMIT 100
"""

CUSTOMER_TIER_BY_QUARTER_SQL = _E + f"""
, q AS ({_measures_sql('customer_id, txn_year, txn_quarter')}
    AND customer_id IS NOT NULL AND transaction_date IS NOT NULL
  GROUP BY customer_id, txn_year, txn_quarter),
t AS (SELECT customer_id, txn_year, txn_quarter, {_TIER} AS tier FROM q)
SELECT *, coalesce(previous_tier <> tier, false) AS changed FROM (
  SELECT customer_id, txn_year, txn_quarter, tier,
    lag(tier) OVER (PARTITION BY customer_id ORDER BY txn_year, txn_quarter) AS previous_tier
  FROM t)
"""

AMOUNT_HISTOGRAM_SQL = f"""
SELECT direction, band, count(*) AS rows,
  CASE WHEN band = 'null' THEN NULL ELSE {money_sum_sql(_AMT)} END AS amount
FROM (
  SELECT upper(trim(transaction_direction)) AS direction,
    CASE WHEN transaction_amount IS NULL OR isnan(transaction_amount) THEN 'null'
         WHEN transaction_amount <= 0 THEN 'non_positive'
         ELSE 'e' || CAST(CAST(floor(log10(transaction_amount)) AS BIGINT) AS VARCHAR) END AS band,
    transaction_amount
  FROM bank_txns)
GROUP BY direction, band
"""

FRAUD_RATE_BY_SEGMENT_SQL = _E + f"""
SELECT channel, hour_band, merchant_category, count(*) AS txn_rows,
  count(*) FILTER (WHERE is_fraud = 1) AS fraud_rows,
  CAST(count(*) FILTER (WHERE is_fraud = 1) AS DOUBLE) / count(*) AS fraud_rate,
  count(*) FILTER (WHERE risk_label IN ('HIGH', 'MEDIUM')) AS risky_rows
FROM enriched WHERE {_OK} GROUP BY ALL
"""

ALERT_REASON_BREAKDOWN_SQL = _E + f"""
SELECT coalesce(is_fraud = 1, false) AS by_fraud_flag, coalesce(spike_flag, false) AS by_spike,
  coalesce(risk_label = 'HIGH', false) AS by_high_label,
  coalesce(kyc_status <> 'VERIFIED' AND transaction_amount > 50000, false) AS by_kyc_amount,
  count(*) AS alerts, count(DISTINCT customer_id) AS customers, {money_sum_sql(_AMT)} AS amount
FROM enriched WHERE {_ALERT} GROUP BY ALL
"""

ALERTS_BY_ZONE_SQL = _E + f"""
SELECT coalesce(b.zone, 'UNASSIGNED') AS zone, e.risk_label, count(*) AS alerts,
  count(*) FILTER (WHERE is_fraud = 1) AS confirmed_fraud, {money_sum_sql(_AMT)} AS amount
FROM enriched e LEFT JOIN branches b ON e.branch_code = b.branch_code
WHERE {_ALERT} GROUP BY ALL
"""

MONTHLY_FRAUD_SPIKE_CHECK_SQL = _E + f"""
, f AS (SELECT txn_year, txn_month, CAST(coalesce(sum(is_fraud), 0) AS BIGINT) AS fraud_count
        FROM enriched WHERE {_OK} GROUP BY ALL)
SELECT f.txn_year, f.txn_month, f.fraud_count, p.fraud_count AS previous_fraud_count,
  f.fraud_count > 100 AS above_threshold
FROM f LEFT JOIN f p ON p.txn_year * 12 + p.txn_month = f.txn_year * 12 + f.txn_month - 1
"""

STATE_MONTHLY_TOTALS_SQL = _E + f"""
SELECT nullif(state, '') AS state, txn_year, txn_month, count(*) AS txn_rows, {money_sum_sql(_AMT)} AS total_amount,
  count(DISTINCT customer_id) AS customers, count(*) FILTER (WHERE {_ALERT}) AS alerts
FROM enriched WHERE {_OK} GROUP BY ALL
"""

CUSTOMER_HISTORY_LOOKUP_SQL = _E + f"""
, c AS (SELECT customer_id FROM bank_txns WHERE customer_id IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, customer_id LIMIT 1)
SELECT row_number() OVER (ORDER BY transaction_date NULLS FIRST, transaction_time NULLS FIRST,
                                   transaction_id NULLS FIRST, posted_at NULLS FIRST) AS seq,
  transaction_id, transaction_date, transaction_time, transaction_amount, transaction_status,
  risk_score, risk_label, previous_amount, spike_flag, coalesce({_ALERT}, false) AS is_alert
FROM enriched WHERE customer_id = (SELECT customer_id FROM c)
ORDER BY seq
"""

CUSTOMER_ROLLING_30D_SPEND_SQL = _E + """
, e AS (SELECT row_number() OVER () AS rid, * FROM enriched
        WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL),
d AS (SELECT customer_id, transaction_date, transaction_amount FROM e WHERE transaction_direction = 'DEBIT')
SELECT any_value(e.transaction_id) AS transaction_id, any_value(e.customer_id) AS customer_id,
  any_value(e.transaction_date) AS transaction_date, count(d.customer_id) AS debits_30d,
  CASE WHEN bool_or(isnan(d.transaction_amount)) THEN 'NaN'::DOUBLE
       ELSE coalesce(CAST(sum(CAST(round(d.transaction_amount * 1000000) AS HUGEINT))
                          FILTER (WHERE NOT isnan(d.transaction_amount)) AS DOUBLE) / 1000000, 0) END
    AS debit_amount_30d
FROM e LEFT JOIN d ON d.customer_id = e.customer_id
  AND d.transaction_date BETWEEN e.transaction_date - 29 AND e.transaction_date
GROUP BY e.rid
"""

LATE_ROWS_BY_MONTH_SQL = f"""
SELECT CAST(year(transaction_date) AS INTEGER) AS txn_year, CAST(month(transaction_date) AS INTEGER) AS txn_month,
  count(*) AS late_rows, {money_sum_sql(_AMT)} AS late_amount,
  CAST(max(date_diff('day', transaction_date, CAST(timezone('UTC', posted_at) AS DATE))) AS INTEGER) AS max_delay_days
FROM bank_txns
WHERE CAST(timezone('UTC', posted_at) AS DATE) > last_day(transaction_date)
GROUP BY ALL
"""

