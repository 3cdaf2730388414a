"""Core pipeline jobs against reference SQL over the same tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens.config import PipelineConfig
from ledgerlens.operators.features import enrich
from ledgerlens.plans import core
from ledgerlens.sources.readers import read_table
from tests.compare import assert_same, tied_customers
from tests.conftest import duck_for

EXACT = PipelineConfig(exact_quantile=True)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    from tests.conftest import data_dir

    return data_dir(request.param)


LAGGED = ("previous_amount", "amount_delta", "spike_flag")
ORDER_KEY = ("customer_id", "transaction_date", "transaction_time", "transaction_id", "posted_at")


def test_enriched_matches_sql(spark, folder):
    """Rows tied on every ordering column may swap their lagged values, so
    the lag columns are compared per ordering key as a multiset."""
    df = enrich(read_table(spark, folder, "bank_txns"), EXACT)
    con = duck_for(folder)
    assert_same(df, con, core.ENRICHED_TRANSACTIONS_SQL, drop=LAGGED)
    keys = ", ".join(ORDER_KEY)
    assert_same(
        df.select(*ORDER_KEY, "previous_amount"),
        con,
        f"SELECT {keys}, previous_amount FROM ({core.ENRICHED_TRANSACTIONS_SQL})",
    )


def test_fraud_alerts(spark, folder):
    con = duck_for(folder)
    got = core.fraud_alerts(spark, folder)
    assert_same(got, con, core.FRAUD_ALERTS_SQL, skip_customers=tied_customers(con))
    scores = [r[0] for r in got.select("risk_score").collect()]
    keyed = [(1, 0) if s is None else (0, -s) for s in scores]
    assert keyed == sorted(keyed)


# (job, reference SQL, ordered, depends on the order of fully tied rows)
JOBS = [
    (core.monthly_summary, core.MONTHLY_SUMMARY_SQL, True, False),
    (core.customer_risk_profile, core.CUSTOMER_RISK_PROFILE_SQL, False, True),
    (core.tier_counts, core.TIER_COUNTS_SQL, True, True),
    (core.alert_label_counts, core.ALERT_LABEL_COUNTS_SQL, True, True),
    (core.alert_totals, core.ALERT_TOTALS_SQL, True, True),
    (core.run_counts, core.RUN_COUNTS_SQL, True, True),
    (core.exact_amount_p95, core.EXACT_AMOUNT_P95_SQL, True, False),
    (core.extract_transactions, core.EXTRACT_TRANSACTIONS_SQL, False, False),
]


@pytest.mark.parametrize("job,sql,ordered,tie_sensitive", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_job_matches_sql(spark, folder, job, sql, ordered, tie_sensitive):
    con = duck_for(folder)
    got = job(spark, folder)
    tied = tied_customers(con) if tie_sensitive else set()
    if tied and "customer_id" not in got.columns:
        pytest.skip("result depends on the order of fully tied rows")
    assert_same(got, con, sql, ordered=ordered and not tied, skip_customers=tied)


def test_clean_read_back(spark, folder):
    got = core.clean_transactions(spark, folder).drop("is_large_transaction")
    sql = f"SELECT * REPLACE (nullif(state, '') AS state) FROM ({core.CLEAN_TRANSACTIONS_SQL})"
    con = duck_for(folder)
    assert_same(got, con, sql, drop=("is_large_transaction",), skip_customers=tied_customers(con))


def test_threshold_rank(spark, folder):
    row = core.amount_p95_threshold(spark, folder).first()
    amounts = (
        read_table(spark, folder, "bank_txns")
        .select("transaction_amount")
        .filter(F.col("transaction_amount").isNotNull() & ~F.isnan("transaction_amount"))
    )
    n = amounts.count()
    assert row["values_counted"] == n
    below = amounts.filter(F.col("transaction_amount") <= row["threshold"]).count()
    assert 0.94 * n <= below <= 0.96 * n + 1
