"""Written outputs keep text, types and empty results; invented rows throughout."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ledgerlens.operators.features import exact_quantile
from ledgerlens.plans import core, etl, quality
from ledgerlens.sources.schema import TRANSACTION_SCHEMA


def _rows(spark, folder, change):
    raw = spark.read.parquet(f"{folder}/bank_txns.parquet").filter("transaction_amount > 0 AND is_fraud = 0").limit(50)
    return raw.withColumns(change)


def test_digit_states_and_empty_results(spark, small_dir, tmp_path):
    good = {
        "transaction_id": F.monotonically_increasing_id(),
        "transaction_direction": F.lit("Debit"),
        "transaction_status": F.lit("Success"),
        "transaction_amount": F.lit(10.0),
        "credit_score": F.lit(700),
        "account_balance": F.lit(9000.0),
        "kyc_status": F.lit("Verified"),
        "state": F.lit("07"),
    }
    folder = str(tmp_path)
    _rows(spark, small_dir, good).write.parquet(f"{folder}/bank_txns.parquet")
    assert {r["state"] for r in core.clean_transactions(spark, folder).collect()} == {"07"}
    assert core.fraud_alerts(spark, folder).count() == 0
    assert quality.quarantine_invalid_rows(spark, folder).count() == 0
    assert etl.banking_etl_run(spark, folder).first()["alert_rows"] == 0
    empty = str(tmp_path / "empty")
    spark.createDataFrame([], TRANSACTION_SCHEMA).write.parquet(f"{empty}/bank_txns.parquet")
    assert core.clean_transactions(spark, empty).count() == 0


def test_exact_quantile_by_rank(spark):
    amounts = [float(i * i % 7919) for i in range(4000)] + [5.0] * 3000
    values = spark.createDataFrame([(a,) for a in amounts] + [(None,)] * 9, "value double")
    for q in (0.0001, 0.3, 0.5, 0.95, 1.0):
        want = sorted(amounts)[max(-(-round(q * 10000) * len(amounts) // 10000), 1) - 1]
        for most in (10, 1_000_000):
            assert exact_quantile(values, q, sort_at_most=most) == (want, len(amounts))
    assert exact_quantile(values.filter("value IS NULL"), 0.95) == (None, 0)


def test_profile_and_enrichment_plans(spark, small_dir, capsys):
    core.profile_of(spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert "Expand" not in plan and "percentile_approx" not in plan
