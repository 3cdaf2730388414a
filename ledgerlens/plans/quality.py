"""Quality jobs over the raw transaction export and the customer master."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, PipelineConfig
from ledgerlens.operators import cleansing, profiling, quality
from ledgerlens.operators.quality import REPORT_SCHEMA, Rule
from ledgerlens.operators.report_text import report_lines
from ledgerlens.plans.core import raw_transactions
from ledgerlens.sources import writers
from ledgerlens.sources.readers import read_table
from ledgerlens.workspace import new_run_dir


def _report(df: DataFrame) -> DataFrame:
    return df.orderBy("ordinal").drop("ordinal")


def write_quality_outputs(raw: DataFrame, path: str, cfg: PipelineConfig = DEFAULT_CONFIG) -> int:
    """Write the check table, the verdict and the text report; return the raw row count."""
    report = quality.transaction_quality_report(raw, cfg).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        checks = report.repartition(1).sortWithinPartitions("ordinal").drop("ordinal")
        writers.write_single_csv(checks, f"{path}/checks")
        verdict = quality.verdict(report)
        writers.write_single_csv(verdict, f"{path}/verdict")
        freq = quality.frequency_tables(raw, ["transaction_status", "is_fraud"]).persist()
        status = freq.filter(F.col("column") == "transaction_status").select("transaction_status", "row_count")
        fraud = (
            freq.filter(F.col("column") == "is_fraud")
            .select("is_fraud", "row_count")
            .withColumn("is_valid", F.col("is_fraud").isin(*cfg.valid_fraud_flags))
        )
        writers.write_text(report_lines(report, status, fraud, verdict), f"{path}/report")
        freq.unpersist()
        total = report.agg(F.coalesce(F.max("total_rows"), F.lit(0))).first()[0]
    finally:
        report.unpersist()
    return int(total)


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the whole quality report of the raw export and return its checks, one row each, in report order."""
    raw = raw_transactions(spark, tables_dir)
    path = new_run_dir(spark, "data_quality_report")
    write_quality_outputs(raw, path)
    return writers.read_csv(spark, f"{path}/checks", REPORT_SCHEMA)


def data_quality_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.verdict(quality.transaction_quality_report(raw_transactions(spark, tables_dir)))


def dq_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.shape(raw_transactions(spark, tables_dir))


def dq_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.null_counts(raw_transactions(spark, tables_dir))


def dq_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.value_counts(raw_transactions(spark, tables_dir), "transaction_status")


def dq_fraud_flag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.fraud_flag_counts(raw_transactions(spark, tables_dir))


def duplicate_id_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_id_details(raw_transactions(spark, tables_dir))


def quality_report_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the text report to a fresh folder and return its lines in order."""
    raw = raw_transactions(spark, tables_dir)
    report = quality.transaction_quality_report(raw)
    lines = report_lines(
        report,
        quality.value_counts(raw, "transaction_status"),
        quality.fraud_flag_counts(raw),
        quality.verdict(report),
    )
    path = f"{new_run_dir(spark, 'quality_report_text')}/report"
    writers.write_text(lines, path)
    text = spark.read.text(path)
    return text.select(F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line"))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.column_profile(raw_transactions(spark, tables_dir))


def master_rules() -> list[Rule]:
    cfg = DEFAULT_CONFIG
    known = ("VERIFIED", "PENDING", "EXPIRED", "REJECTED")
    return [
        Rule("credit_score_out_of_range", "credit_score", lambda c: (c < cfg.credit_min) | (c > cfg.credit_max)),
        Rule("negative_balance", "account_balance", lambda c: c < 0),
        Rule("invalid_kyc_status", "kyc_status", lambda c: ~F.upper(F.trim(c)).isin(*known)),
    ]


def customer_master_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    master = read_table(spark, tables_dir, "customer_master")
    report = quality.quality_report(
        master, master_rules(), unique_key="customer_id", duplicate_check="duplicate_customer_id"
    )
    return _report(report)


def quarantine_invalid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the raw rows into accepted and quarantined in one pass; return the quarantine.

    The split table is partitioned by outcome, so ``outcome=accepted`` and
    ``outcome=quarantined`` are two tables written by a single scan.
    """
    tagged = cleansing.with_reasons(raw_transactions(spark, tables_dir))
    outcome = F.when(F.size("reasons") > 0, "quarantined").otherwise("accepted")
    path = f"{new_run_dir(spark, 'quarantine_invalid_rows')}/split"
    split = tagged.withColumn("outcome", outcome)
    split.write.partitionBy("outcome").parquet(path)
    written = writers.read_partitioned(spark, path, split.schema)
    return written.filter("outcome = 'quarantined'").drop("outcome")


def dedupe_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleansing.latest_version_per_id(raw_transactions(spark, tables_dir))


# Reference SQL (DuckDB dialect) for the quality jobs, used by the tests.
# The per-column parts are generated from the declared column list.
def _null_checks_sql(table: str, columns) -> str:
    parts = [
        f"SELECT {i} AS ord, 'null_count' AS \"check\", '{c}' AS column_name, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS violations, true AS blocking FROM {table}"
        for i, c in enumerate(columns)
    ]
    return "\nUNION ALL ".join(parts)


def _report_sql(table: str, columns, checks: list[tuple[str, str, str, bool]], key: str, dup_check: str) -> str:
    base = len(columns)
    rule_parts = [
        f"SELECT {base + i} AS ord, '{name}', '{col}', count(*) FILTER (WHERE {cond}), {str(blocking).lower()} FROM {table}"
        for i, (name, col, cond, blocking) in enumerate(checks)
    ]
    dup = (
        f"SELECT {base + len(checks)}, '{dup_check}', '{key}', "
        f"count(*) - count(DISTINCT {key}) - CASE WHEN count(*) FILTER (WHERE {key} IS NULL) > 0 THEN 1 ELSE 0 END, "
        f"true FROM {table}"
    )
    body = "\nUNION ALL ".join([_null_checks_sql(table, columns)] + rule_parts + [dup])
    return f"""
WITH t AS (SELECT count(*) AS n FROM {table}),
c AS ({body})
SELECT "check", column_name, CAST(violations AS BIGINT) AS violations, n AS total_rows,
  CASE WHEN n > 0 THEN round(100.0 * violations / n, 1) END AS pct,
  blocking AND violations > 0 AS is_issue
FROM c, t
WHERE "check" <> 'null_count' OR violations > 0
ORDER BY ord
"""


_TXN_CHECKS = [
    ("negative_amount", "transaction_amount", "transaction_amount < 0", True),
    ("invalid_direction", "transaction_direction", "transaction_direction NOT IN ('Debit', 'Credit')", True),
    ("invalid_fraud_flag", "is_fraud", "is_fraud NOT IN (0, 1)", False),
    ("credit_score_out_of_range", "credit_score", "credit_score < 300 OR credit_score > 850", True),
]
_MASTER_CHECKS = [
    ("credit_score_out_of_range", "credit_score", "credit_score < 300 OR credit_score > 850", True),
    ("negative_balance", "account_balance", "account_balance < 0", True),
    (
        "invalid_kyc_status",
        "kyc_status",
        "upper(trim(kyc_status)) NOT IN ('VERIFIED', 'PENDING', 'EXPIRED', 'REJECTED')",
        True,
    ),
]


def _txn_columns():
    from ledgerlens.sources.schema import TRANSACTION_COLUMNS

    return TRANSACTION_COLUMNS


def _master_columns():
    from ledgerlens.sources.schema import CUSTOMER_MASTER_COLUMNS

    return CUSTOMER_MASTER_COLUMNS


DATA_QUALITY_REPORT_SQL = _report_sql(
    "bank_txns", _txn_columns(), _TXN_CHECKS, "transaction_id", "duplicate_transaction_id"
)
CUSTOMER_MASTER_QUALITY_SQL = _report_sql(
    "customer_master", _master_columns(), _MASTER_CHECKS, "customer_id", "duplicate_customer_id"
)
DATA_QUALITY_VERDICT_SQL = f"""
SELECT CASE WHEN count(*) FILTER (WHERE is_issue) > 0 THEN 'FAIL' ELSE 'PASS' END AS status,
  count(*) FILTER (WHERE is_issue) AS issue_count,
  coalesce(max(total_rows), 0) AS total_rows
FROM ({DATA_QUALITY_REPORT_SQL})
"""
DQ_SHAPE_SQL = "SELECT count(*) AS row_count, 20 AS column_count FROM bank_txns"
DQ_NULL_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, count(*) AS total_rows, "
    f"CASE WHEN count(*) > 0 THEN round(100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*), 1) END AS null_pct "
    f"FROM bank_txns"
    for c in _txn_columns()
)
DQ_STATUS_COUNTS_SQL = "SELECT transaction_status, count(*) AS row_count FROM bank_txns GROUP BY 1"
DQ_FRAUD_FLAG_COUNTS_SQL = """
SELECT is_fraud, count(*) AS row_count, is_fraud IN (0, 1) AS is_valid
FROM bank_txns GROUP BY 1 ORDER BY 1 NULLS FIRST
"""
DUPLICATE_ID_DETAILS_SQL = """
SELECT transaction_id, sum(c) AS copies, count(*) AS distinct_versions, count(*) = 1 AS exact_repeat,
  coalesce(list_sort(list(DISTINCT transaction_status) FILTER (WHERE transaction_status IS NOT NULL)), []) AS statuses
FROM (SELECT *, count(*) AS c FROM bank_txns GROUP BY ALL)
GROUP BY transaction_id
HAVING sum(c) > 1
"""
QUARANTINE_INVALID_ROWS_SQL = """
SELECT * FROM (
  SELECT *, list_filter([
    CASE WHEN transaction_id IS NULL THEN 'null_id' END,
    CASE WHEN transaction_amount < 0 THEN 'negative_amount' END,
    CASE WHEN transaction_direction NOT IN ('Debit', 'Credit') THEN 'invalid_direction' END,
    CASE WHEN is_fraud NOT IN (0, 1) THEN 'invalid_fraud_flag' END,
    CASE WHEN credit_score < 300 OR credit_score > 850 THEN 'credit_out_of_range' END], lambda x: x IS NOT NULL) AS reasons
  FROM bank_txns)
WHERE len(reasons) > 0
"""
