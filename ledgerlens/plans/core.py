"""Jobs of the batch pipeline's stages, each runnable on its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, PipelineConfig
from ledgerlens.operators import reports
from ledgerlens.operators.features import amount_threshold, enrich
from ledgerlens.sources import writers
from ledgerlens.sources.readers import read_table, read_transactions, table_path
from ledgerlens.sources.schema import ENRICHED_COLUMNS
from ledgerlens.workspace import new_run_dir

MONTHLY_SCHEMA = (
    "txn_year int, txn_month int, channel string, transaction_direction string, total_amount double, "
    "total_count bigint, average_amount double, max_amount double, fraud_count int"
)
PROFILE_SCHEMA = (
    "customer_id bigint, total_transactions bigint, total_amount double, avg_amount double, max_single_txn double, "
    "fraud_incidents bigint, avg_credit_score double, avg_balance double, max_risk_score int, spike_count bigint, "
    "unique_merchants bigint, unique_states bigint, last_txn_date date, customer_risk_tier string"
)


def raw_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bank_txns")


def enriched_of(
    spark: SparkSession, tables_dir: str, cfg: PipelineConfig = DEFAULT_CONFIG, large_flag: bool = False
) -> DataFrame:
    """The enriched export; the large-amount flag costs a pass of its own and is added on request."""
    return enrich(raw_transactions(spark, tables_dir), cfg, large_flag=large_flag)


def extract_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw export with its declared schema, bound by column name."""
    return read_transactions(spark, table_path(tables_dir, "bank_txns"))


def enriched_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row with the 14 enrichment features."""
    return enriched_of(spark, tables_dir, large_flag=True)


def clean_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful rows, written partitioned by state, read back."""
    return written_clean(spark, reports.clean_transactions(enriched_transactions(spark, tables_dir)), "clean_transactions")


def written_clean(spark: SparkSession, clean: DataFrame, name: str) -> DataFrame:
    """Write the clean table in a run folder of the job ``name`` and read it back.

    Its layout needs the range of the customers, so the rows are stored once
    before they are arranged.
    """
    folder = new_run_dir(spark, name)
    writers.write_table(clean, f"{folder}/rows")
    writers.write_clean(spark.read.schema(clean.schema).parquet(f"{folder}/rows"), f"{folder}/clean_transactions")
    return writers.read_partitioned(spark, f"{folder}/clean_transactions", clean.schema)


def fraud_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert rows of any status, written partitioned by risk label, read back in score order."""
    path = f"{new_run_dir(spark, 'fraud_alerts')}/fraud_alerts"
    alerts = reports.fraud_alerts(enriched_of(spark, tables_dir))
    writers.write_alerts(alerts, path)
    return reports.sort_alerts(writers.read_partitioned(spark, path, alerts.schema))


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.clean_transactions(enriched_of(spark, tables_dir))


def monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly amounts per channel and direction, written as one CSV and read back in order."""
    path = f"{new_run_dir(spark, 'monthly_summary')}/monthly_summary"
    writers.write_single_csv(reports.sort_monthly_single(reports.monthly_summary(_clean(spark, tables_dir))), path)
    back = writers.read_csv(spark, path, MONTHLY_SCHEMA)
    return reports.sort_monthly(back)


def customer_risk_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-customer profile and tier, written as CSV and read back in risk order."""
    path = f"{new_run_dir(spark, 'customer_risk_profile')}/customer_risk_profile"
    profile = reports.customer_risk_profile(_clean(spark, tables_dir))
    writers.write_csv(reports.sort_profiles(profile), path)
    back = writers.read_csv(spark, path, PROFILE_SCHEMA)
    return reports.sort_profiles(back)


def profile_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customer_risk_profile(_clean(spark, tables_dir))


def tier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.tier_counts(profile_of(spark, tables_dir))


def alerts_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.fraud_alerts(enriched_of(spark, tables_dir))


def alert_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.alert_label_counts(alerts_of(spark, tables_dir))


def alert_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.alert_totals(enriched_of(spark, tables_dir))


def run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage counts of one run, all from one snapshot of the input and one enrichment."""
    cfg = DEFAULT_CONFIG
    enriched = enriched_of(spark, tables_dir, cfg)
    ok = reports.is_success(cfg)
    return enriched.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(ok).alias("clean_rows"),
        F.count_if(reports.alert_flag(enriched, cfg)).alias("alert_rows"),
        # The groups are few, the customers are not.
        F.size(F.collect_set(F.when(ok, F.struct(*reports.MONTHLY_KEYS)))).cast("long").alias("monthly_rows"),
        F.countDistinct(F.when(ok, F.struct("customer_id"))).alias("profile_rows"),
        F.count_if(F.col("is_fraud") == 1).alias("confirmed_fraud"),
        F.lit(len(ENRICHED_COLUMNS)).alias("enriched_columns"),
    )


def amount_p95_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based 95th-percentile amount (the large-transaction threshold)."""
    return amount_threshold(raw_transactions(spark, tables_dir), DEFAULT_CONFIG)


def exact_amount_p95(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact discrete 95th-percentile amount, for checking the sketch."""
    cfg = PipelineConfig(exact_quantile=True)
    return amount_threshold(raw_transactions(spark, tables_dir), cfg)


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests to
# check the Spark jobs. ENRICHED_BASE_SQL is a CTE list ending in
# ``enriched``; it leaves out the sketch-based large-amount flag.
ENRICHED_BASE_SQL = """
WITH base AS (
  SELECT * REPLACE (
    upper(transaction_direction) AS transaction_direction,
    upper(transaction_status) AS transaction_status,
    upper(account_type) AS account_type,
    upper(kyc_status) AS kyc_status)
  FROM bank_txns
), scored AS (
  SELECT *,
    CAST(year(transaction_date) AS INTEGER) AS txn_year,
    CAST(month(transaction_date) AS INTEGER) AS txn_month,
    CAST(quarter(transaction_date) AS INTEGER) AS txn_quarter,
    CAST(dayofweek(transaction_date) + 1 AS INTEGER) AS txn_day_of_week,
    (dayofweek(transaction_date) + 1) IN (1, 7) AS is_weekend,
    CASE WHEN transaction_hour BETWEEN 0 AND 5 THEN 'NIGHT'
         WHEN transaction_hour BETWEEN 6 AND 11 THEN 'MORNING'
         WHEN transaction_hour BETWEEN 12 AND 17 THEN 'AFTERNOON'
         ELSE 'EVENING' END AS hour_band,
    round(transaction_amount * 0.27, 2) AS amount_usd,
    CAST(is_fraud * 40
      + CASE WHEN credit_score < 580 THEN 20 ELSE 0 END
      + CASE WHEN account_balance < 500 THEN 20 ELSE 0 END
      + CASE WHEN kyc_status <> 'VERIFIED' THEN 10 ELSE 0 END
      + CASE WHEN transaction_amount > 50000 THEN 10 ELSE 0 END AS INTEGER) AS risk_score,
    CAST(date_diff('day', transaction_date, DATE '2025-01-01') AS INTEGER) AS days_since_txn,
    lag(transaction_amount) OVER (
      PARTITION BY customer_id
      ORDER BY transaction_date NULLS FIRST, transaction_time NULLS FIRST,
               transaction_id NULLS FIRST, posted_at NULLS FIRST, transaction_amount NULLS FIRST) AS previous_amount
  FROM base
), enriched AS (
  SELECT *,
    CASE WHEN risk_score >= 60 THEN 'HIGH' WHEN risk_score >= 30 THEN 'MEDIUM' ELSE 'LOW' END AS risk_label,
    transaction_amount - previous_amount AS amount_delta,
    coalesce(transaction_amount > 3 * previous_amount, false) AS spike_flag
  FROM scored
)
"""

ENRICHED_TRANSACTIONS_SQL = ENRICHED_BASE_SQL + """
SELECT * EXCLUDE (risk_label, amount_delta, spike_flag, days_since_txn, previous_amount),
  risk_label,
  transaction_amount >= (SELECT quantile_disc(transaction_amount, 0.95) FROM bank_txns
                         WHERE NOT isnan(transaction_amount)) AS is_large_transaction,
  days_since_txn, previous_amount, amount_delta, spike_flag
FROM enriched
"""

CLEAN_TRANSACTIONS_SQL = ENRICHED_TRANSACTIONS_SQL.replace("FROM enriched\n", "FROM enriched WHERE transaction_status = 'SUCCESS'\n")

FRAUD_ALERTS_SQL = ENRICHED_BASE_SQL + """
SELECT transaction_id, customer_id, transaction_date, transaction_amount, transaction_direction,
  transaction_status, merchant_category, state, channel, credit_score, account_balance, kyc_status,
  is_fraud, risk_score, risk_label, spike_flag, previous_amount, amount_delta
FROM enriched
WHERE is_fraud = 1 OR spike_flag OR risk_label = 'HIGH'
   OR (kyc_status <> 'VERIFIED' AND transaction_amount > 50000)
ORDER BY risk_score DESC NULLS LAST, transaction_id NULLS FIRST
"""

# Half-away-from-zero mean of money in exact integer arithmetic: amounts
# are summed in millionths, then divided by the count with rounding.
def money_mean_sql(col: str, scale_places: int = 2) -> str:
    s = f"sum(CAST(round({col} * 1000000) AS HUGEINT)) FILTER (WHERE NOT isnan({col}))"
    n = f"count({col}) FILTER (WHERE NOT isnan({col}))"
    unit = 10 ** (6 - scale_places)
    exact = f"CAST(sign({s}) * ((2 * abs({s}) + {n} * {unit}) // (2 * {n} * {unit})) AS DOUBLE) / {10 ** scale_places}"
    return f"CASE WHEN bool_or(isnan({col})) THEN 'NaN'::DOUBLE WHEN {n} = 0 THEN NULL ELSE {exact} END"


def money_sum_sql(col: str) -> str:
    s = f"sum(CAST(round({col} * 1000000) AS HUGEINT)) FILTER (WHERE NOT isnan({col}))"
    return f"CASE WHEN bool_or(isnan({col})) THEN 'NaN'::DOUBLE ELSE CAST({s} AS DOUBLE) / 1000000 END"


MONTHLY_SUMMARY_SQL = ENRICHED_BASE_SQL + f"""
SELECT txn_year, txn_month, channel, transaction_direction,
  {money_sum_sql('transaction_amount')} AS total_amount,
  count(transaction_amount) AS total_count,
  {money_mean_sql('transaction_amount')} AS average_amount,
  max(transaction_amount) AS max_amount,
  CAST(sum(is_fraud) AS INTEGER) AS fraud_count
FROM enriched WHERE transaction_status = 'SUCCESS'
GROUP BY ALL
ORDER BY txn_year NULLS FIRST, txn_month NULLS FIRST, channel NULLS FIRST, transaction_direction NULLS FIRST
"""

CUSTOMER_RISK_PROFILE_SQL = ENRICHED_BASE_SQL + f"""
, prof AS (
  SELECT customer_id,
    count(transaction_id) AS total_transactions,
    round({money_sum_sql('transaction_amount')}, 2) AS total_amount,
    {money_mean_sql('transaction_amount')} AS avg_amount,
    max(transaction_amount) AS max_single_txn,
    CAST(sum(is_fraud) AS BIGINT) AS fraud_incidents,
    {money_mean_sql('CAST(credit_score AS DOUBLE)', 0)} AS avg_credit_score,
    {money_mean_sql('account_balance')} AS avg_balance,
    max(risk_score) AS max_risk_score,
    CAST(sum(CAST(spike_flag AS INTEGER)) AS BIGINT) AS spike_count,
    count(DISTINCT merchant_category) AS unique_merchants,
    count(DISTINCT state) AS unique_states,
    max(transaction_date) AS last_txn_date
  FROM enriched WHERE transaction_status = 'SUCCESS'
  GROUP BY customer_id
)
SELECT *,
  CASE WHEN fraud_incidents > 0 OR max_risk_score >= 60 THEN 'HIGH'
       WHEN spike_count > 2 OR avg_credit_score < 580 THEN 'MEDIUM'
       ELSE 'LOW' END AS customer_risk_tier
FROM prof
ORDER BY fraud_incidents DESC NULLS LAST, max_risk_score DESC NULLS LAST, customer_id NULLS FIRST
"""

TIER_COUNTS_SQL = CUSTOMER_RISK_PROFILE_SQL.replace(
    "FROM prof\nORDER BY fraud_incidents DESC NULLS LAST, max_risk_score DESC NULLS LAST, customer_id NULLS FIRST\n",
    "FROM prof\n",
).replace("SELECT *,\n  CASE WHEN fraud_incidents", ", tiers AS (SELECT *,\n  CASE WHEN fraud_incidents").rstrip() + """)
SELECT customer_risk_tier, count(*) AS customers FROM tiers GROUP BY 1 ORDER BY 1
"""

ALERT_LABEL_COUNTS_SQL = ENRICHED_BASE_SQL + """
SELECT risk_label, count(*) AS alerts FROM enriched
WHERE is_fraud = 1 OR spike_flag OR risk_label = 'HIGH'
   OR (kyc_status <> 'VERIFIED' AND transaction_amount > 50000)
GROUP BY 1 ORDER BY 1
"""

ALERT_TOTALS_SQL = ENRICHED_BASE_SQL + """
SELECT
  count(*) FILTER (WHERE is_fraud = 1 OR spike_flag OR risk_label = 'HIGH'
                   OR (kyc_status <> 'VERIFIED' AND transaction_amount > 50000)) AS alerts_raised,
  count(*) FILTER (WHERE is_fraud = 1) AS confirmed_fraud
FROM enriched
"""

RUN_COUNTS_SQL = ENRICHED_BASE_SQL + """
SELECT
  count(*) AS raw_rows,
  count(*) FILTER (WHERE transaction_status = 'SUCCESS') AS clean_rows,
  count(*) FILTER (WHERE is_fraud = 1 OR spike_flag OR risk_label = 'HIGH'
                   OR (kyc_status <> 'VERIFIED' AND transaction_amount > 50000)) AS alert_rows,
  (SELECT count(*) FROM (SELECT DISTINCT txn_year, txn_month, channel, transaction_direction
                         FROM enriched WHERE transaction_status = 'SUCCESS')) AS monthly_rows,
  (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM enriched WHERE transaction_status = 'SUCCESS')) AS profile_rows,
  count(*) FILTER (WHERE is_fraud = 1) AS confirmed_fraud,
  34 AS enriched_columns
FROM enriched
"""

BANKING_ETL_RUN_SQL = RUN_COUNTS_SQL.replace("  count(*) FILTER (WHERE is_fraud = 1) AS confirmed_fraud,\n", "")

EXACT_AMOUNT_P95_SQL = """
SELECT quantile_disc(transaction_amount, 0.95) AS threshold, count(transaction_amount) AS values_counted
FROM bank_txns WHERE NOT isnan(transaction_amount)
"""

EXTRACT_TRANSACTIONS_SQL = "SELECT * FROM bank_txns"
