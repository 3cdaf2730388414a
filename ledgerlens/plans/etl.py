"""The whole batch job: read, validate, enrich, and write five outputs.

Layout under ``output_dir``::

    data_quality_report/checks/    CSV, one row per check
    data_quality_report/verdict/   CSV, status and issue count
    data_quality_report/report/    the text report
    clean_transactions/            Parquet partitioned by state
    fraud_alerts/                  Parquet partitioned by risk_label
    monthly_summary/               one CSV with header
    customer_risk_profile/         CSV with header, ordered by risk

The quality verdict stops nothing. The enriched rows are stored once, so the
customer's previous amounts are worked out once; every output then reads the
columns it needs from them. Rows are counted while they are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.config import DEFAULT_CONFIG, PipelineConfig
from ledgerlens.operators import reports
from ledgerlens.operators.features import enrich
from ledgerlens.plans.quality import write_quality_outputs
from ledgerlens.sources import writers
from ledgerlens.sources.readers import read_transactions, table_path
from ledgerlens.streaming.store import remove_folder
from ledgerlens.workspace import new_run_dir

RUN_COUNTS_SCHEMA = (
    "raw_rows bigint, clean_rows bigint, alert_rows bigint, monthly_rows bigint, profile_rows bigint, enriched_columns int"
)


def run_pipeline(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    cfg: PipelineConfig = DEFAULT_CONFIG,
    fmt: str | None = None,
) -> DataFrame:
    """Run the batch job end to end and return its one-row run counts."""
    out = output_dir.rstrip("/")
    raw = read_transactions(spark, input_path, fmt)
    raw_rows = write_quality_outputs(raw, f"{out}/data_quality_report", cfg)

    staging = f"{new_run_dir(spark, 'enriched_rows')}/rows"
    enriched = enrich(raw, cfg)
    writers.write_table(enriched, staging)
    enriched = spark.read.schema(enriched.schema).parquet(staging)
    clean = reports.clean_transactions(enriched, cfg)
    profile = reports.sort_profiles(reports.customer_risk_profile(clean, cfg))
    row = (
        raw_rows,
        writers.write_clean(clean, f"{out}/clean_transactions"),
        writers.write_alerts(reports.fraud_alerts(enriched, cfg), f"{out}/fraud_alerts"),
        writers.write_single_csv(reports.sort_monthly_single(reports.monthly_summary(clean)), f"{out}/monthly_summary"),
        writers.write_csv(profile, f"{out}/customer_risk_profile"),
        len(enriched.columns),
    )
    remove_folder(spark, staging)
    return spark.createDataFrame([row], RUN_COUNTS_SCHEMA)


def banking_etl_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch job over ``bank_txns``, written to a fresh run folder."""
    return run_pipeline(spark, table_path(tables_dir, "bank_txns"), new_run_dir(spark, "banking_etl_run"))
