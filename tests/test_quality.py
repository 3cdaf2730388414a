"""Quality jobs against reference SQL, plus invariants of the cleansing jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import quality
from ledgerlens.sources.readers import read_table
from tests.compare import assert_same
from tests.conftest import data_dir, duck_for


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


JOBS = [
    (quality.data_quality_report, quality.DATA_QUALITY_REPORT_SQL, True),
    (quality.data_quality_verdict, quality.DATA_QUALITY_VERDICT_SQL, True),
    (quality.dq_shape, quality.DQ_SHAPE_SQL, True),
    (quality.dq_null_counts, quality.DQ_NULL_COUNTS_SQL, False),
    (quality.dq_status_counts, quality.DQ_STATUS_COUNTS_SQL, False),
    (quality.dq_fraud_flag_counts, quality.DQ_FRAUD_FLAG_COUNTS_SQL, True),
    (quality.duplicate_id_details, quality.DUPLICATE_ID_DETAILS_SQL, False),
    (quality.customer_master_quality, quality.CUSTOMER_MASTER_QUALITY_SQL, False),
    (quality.quarantine_invalid_rows, quality.QUARANTINE_INVALID_ROWS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_quality_job_matches_sql(spark, folder, job, sql, ordered):
    assert_same(job(spark, folder), duck_for(folder), sql, ordered=ordered)


def test_quarantine_and_accepted_cover_input(spark, folder):
    quarantined = quality.quarantine_invalid_rows(spark, folder)
    raw = read_table(spark, folder, "bank_txns")
    assert quarantined.filter(F.size("reasons") == 0).count() == 0
    assert quarantined.count() <= raw.count()


def test_dedupe_keeps_latest(spark, folder):
    got = quality.dedupe_transactions(spark, folder)
    con = duck_for(folder)
    expected = dict(
        con.execute(
            "SELECT transaction_id, count(*) - 1 FROM bank_txns WHERE transaction_id IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    rows = {r["transaction_id"]: r for r in got.collect()}
    assert {k: v["dropped_copies"] for k, v in rows.items()} == expected
    latest = dict(
        con.execute(
            "SELECT transaction_id, max(posted_at) FROM bank_txns WHERE transaction_id IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    for k, v in rows.items():
        want = latest[k]
        got_ts = v["posted_at"]
        assert (want is None) == (got_ts is None)
        if want is not None:
            assert abs(want.timestamp() - got_ts.replace(tzinfo=want.tzinfo).timestamp()) < 1e-3


def test_column_profile_counts(spark, folder):
    got = {r["column_name"]: r for r in quality.column_profile(spark, folder).collect()}
    con = duck_for(folder)
    for c, row in got.items():
        nn, nd = con.execute(f"SELECT count({c}), count(DISTINCT {c}) FROM bank_txns").fetchall()[0]
        assert row["non_null"] == nn
        assert row["non_null"] + row["nulls"] == con.execute("SELECT count(*) FROM bank_txns").fetchall()[0][0]
        if nd < 100:
            assert row["approx_distinct"] == nd
        else:
            assert abs(row["approx_distinct"] - nd) <= 0.05 * nd


def test_quality_text_report(spark, folder):
    lines = [r["line"] for r in quality.quality_report_text(spark, folder).orderBy("line_no").collect()]
    text = "\n".join(lines)
    assert "needs repair (FAIL)" in lines[0] and "## Every check" in text
