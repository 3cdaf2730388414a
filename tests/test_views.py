"""Analytic and customer jobs against reference SQL over the same tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import analytics
from ledgerlens.sources.readers import read_table
from ledgerlens.streaming.store import RunningTotals, SeenIds
from ledgerlens.workspace import input_store
from tests.conftest import data_dir, duck_for


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def test_quantiles_by_channel_rank(spark, folder):
    got = analytics.approx_amount_quantiles_by_channel(spark, folder).collect()
    raw = read_table(spark, folder, "bank_txns")
    finite = raw.filter(F.col("transaction_amount").isNotNull() & ~F.isnan("transaction_amount"))
    for row in got:
        vals = sorted(
            r[0]
            for r in finite.filter(F.col("channel").eqNullSafe(F.lit(row["channel"])))
            .select("transaction_amount")
            .collect()
        )
        n = len(vals)
        assert row["values_counted"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = row[name]
            assert v in vals
            lo = sum(1 for x in vals if x < v) + 1
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_clean_state_slice_prunes(spark, folder):
    got = analytics.clean_state_slice(spark, folder)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "ST07" in plan
    assert got.filter(F.col("state") != "ST07").count() == 0


def test_spend_anomalies_against_brute_force(spark):
    import statistics
    from collections import defaultdict

    folder = data_dir("sf0.01")
    got = {(r["customer_id"], r["month"]): r for r in analytics.customer_spend_anomalies(spark, folder).collect()}
    rows = duck_for(folder).execute(
        """SELECT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS m, transaction_amount
           FROM bank_txns WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
             AND upper(transaction_direction) = 'DEBIT' AND transaction_amount IS NOT NULL
             AND NOT isnan(transaction_amount)"""
    ).fetchall()
    spend = defaultdict(lambda: defaultdict(float))
    for c, m, a in rows:
        spend[c][m] += a
    import datetime as dt

    expected = set()
    for c, months in spend.items():
        ordered = sorted(months)
        for i, m in enumerate(ordered):
            hist = [months[x] for x in ordered[:i]]
            if not (dt.date(2024, 7, 1) <= m < dt.date(2025, 1, 1)) or len(hist) < 3:
                continue
            mean, std = statistics.fmean(hist), statistics.pstdev(hist)
            if (std > 0 and (months[m] - mean) / std > 3.0) or (std == 0 and months[m] > mean):
                expected.add((c, m))
    assert set(got) == expected


def test_running_totals_fold_and_replay(spark, tmp_path):
    totals = RunningTotals(spark, str(tmp_path / "t"), {"k": "string"}, {"n": ("bigint", "sum"), "top": ("int", "max")}, 2)
    for batch in range(5):
        part = spark.createDataFrame([("a", 1, batch), (None, 2, 0)], "k string, n bigint, top int")
        totals.add(part, batch)
        totals.add(part, batch)
        assert {tuple(r) for r in totals.read().collect()} == {("a", batch + 1, batch), (None, 2 * batch + 2, 0)}
    assert totals.folded.versions() == [1, 3]
    assert {tuple(r) for r in totals.read(before=3).collect()} == {("a", 3, 2), (None, 6, 0)}


def test_seen_ids(spark, tmp_path):
    seen = SeenIds(spark, str(tmp_path / "ids"))
    held = [-3, 0, 1, 7, 8, 32768, 32769, 6_000_000_000_001]
    for batch, ids in enumerate([held[::2], held[1::2]]):
        seen.add(spark.createDataFrame([(i,) for i in ids], "id bigint"), batch)
    asked = spark.createDataFrame([(i, "x") for i in [*held, -2, 2, 9, 32767, 6_000_000_000_002]], "id bigint, bits string")
    assert {r[0] for r in seen.unseen(asked, "id", 2).collect()} == {-2, 2, 9, 32767, 6_000_000_000_002}
    assert {r[0] for r in seen.unseen(asked, "id", 1).collect()} >= set(held[1::2])


def test_input_store_outlives_new_files(spark, tmp_path):
    source = tmp_path / "export.parquet"
    source.mkdir()
    (source / "a.parquet").write_bytes(b"first")
    first = input_store(spark, "kept", str(source))
    (source / "b.parquet").write_bytes(b"second")
    assert input_store(spark, "kept", str(source)) == first
    (source / "a.parquet").unlink()
    assert input_store(spark, "kept", str(source)) == first
    (source / "b.parquet").write_bytes(b"second, rewritten")
    second = input_store(spark, "kept", str(source))
    assert second != first and input_store(spark, "kept", str(source)) == second
