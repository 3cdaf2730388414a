"""Incremental loads equal a full rebuild after every load, and cost what they bring."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.features import enrich
from ledgerlens.operators.reports import clean_transactions, monthly_summary
from ledgerlens.plans import core, incremental
from ledgerlens.sources.readers import read_table
from ledgerlens.sources.schema import TRANSACTION_SCHEMA
from tests.compare import assert_same, spark_rows, tied_customers
from tests.conftest import data_dir, duck_for

CLEAN_SQL = f"SELECT * REPLACE (nullif(state, '') AS state) FROM ({core.CLEAN_TRANSACTIONS_SQL})"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def _same_clean(store, con):
    flag = ("is_large_transaction",)
    assert_same(store.read_clean().drop(*flag), con, CLEAN_SQL, drop=flag, skip_customers=tied_customers(con))


def test_loads_and_replay_match_full_rebuild(spark, folder, tmp_path):
    raw = incremental.posting_day(read_table(spark, folder, "bank_txns")).cache()
    days = sorted(r[0] for r in raw.select("post_day").distinct().collect())
    store = incremental.IncrementalStore(spark, str(tmp_path / "inc"))
    # Days out of order, so that many rows arrive late; the second load is repeated after the third.
    for batch_id, part in [(0, days[::3]), (1, days[1::3]), (2, days[2::3]), (2, days[2::3])]:
        here = F.col("post_day").cast("string").isin([day.isoformat() for day in part])
        incremental.load_batch(raw.filter(here), store, batch_id)
    con = duck_for(folder)
    _same_clean(store, con)
    assert_same(store.read_monthly(), con, core.MONTHLY_SUMMARY_SQL)
    assert store.loaded_days() == {r["post_day"]: r["count"] for r in raw.groupBy("post_day").count().collect()}


def test_summary_after_each_posting_day(spark, tmp_path):
    raw = incremental.posting_day(read_table(spark, data_dir("sf0.001"), "bank_txns")).cache()
    store = incremental.IncrementalStore(spark, str(tmp_path / "inc"))
    incremental.load_batch(raw, store, 0)
    days = sorted(store.loaded_days())
    for day in [days[0], days[len(days) // 2], days[-2]]:
        so_far = raw.filter(F.col("post_day") <= F.lit(day.isoformat()).cast("date")).drop("post_day")
        rebuilt = monthly_summary(clean_transactions(enrich(so_far)))
        assert sorted(map(str, spark_rows(store.read_monthly(after=day)))) == sorted(map(str, spark_rows(rebuilt)))


def _row(number, customer, day, amount, status="Success", state="ST01"):
    """A made-up transaction of 2024."""
    values = dict.fromkeys(TRANSACTION_SCHEMA.names)
    date = dt.date(2024, 1, 1) + dt.timedelta(day)
    return tuple((values | {
        "transaction_id": number, "customer_id": customer, "transaction_date": date, "transaction_time": "09:00:00",
        "transaction_amount": float(amount), "transaction_status": status, "state": state,
        "posted_at": dt.datetime(2024, 12, 1),
    }).values())


def test_second_delivery_reads_new_files_and_rewrites_successors_only(spark, tmp_path):
    folder = str(tmp_path)

    def deliver(rows):
        spark.createDataFrame(rows, TRANSACTION_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/bank_txns.parquet")

    deliver([_row(1, 1, 0, 10), _row(2, 1, 200, 100), _row(3, 2, 5, 7, state="ST02"), _row(4, None, 9, 1, state="")])
    first = {r["transaction_id"]: r["spike_flag"] for r in incremental.incremental_clean_load(spark, folder).collect()}
    assert first == {1: False, 2: True, 3: False, 4: False}
    store = incremental._current_store(spark, folder)
    files = set(store.clean_rows().inputFiles())

    # Late: between the first two. The failed one gives the null customer's row a predecessor.
    deliver([_row(5, 1, 100, 90), _row(6, None, 8, 0, status="Failed"), _row(7, 3, 1, 5)])
    rows = {r["transaction_id"]: r for r in incremental.incremental_clean_load(spark, folder).collect()}
    assert {k: r["previous_amount"] for k, r in rows.items()} == {1: None, 5: 10.0, 2: 90.0, 3: None, 4: 0.0, 7: None}
    assert {k for k, r in rows.items() if r["spike_flag"]} == {5, 4}
    gone = files - set(store.clean_rows().inputFiles())
    # Only the files with transactions 2 and 4 were replaced.
    assert len(gone) == 2 and not any("state=ST02" in f for f in gone)
    assert store.history.rows().groupBy("batch_id").count().orderBy("batch_id").collect() == [(0, 4), (1, 3)]


def test_first_load_stages_no_copy_of_its_rows(spark, tmp_path):
    store = incremental.IncrementalStore(spark, str(tmp_path / "inc"))
    made = spark.createDataFrame([_row(1, 1, 0, 10), _row(2, 1, 3, 100), _row(3, None, 5, 7, "Failed")], TRANSACTION_SCHEMA)
    incremental.load_batch(made, store, 0)
    assert {(r["transaction_id"], r["previous_amount"]) for r in store.clean_rows().collect()} == {(1, None), (2, 10.0)}
    assert not (tmp_path / "inc" / "staging").exists()


def test_first_load_moves_whole_rows_once(spark):
    rows = spark.createDataFrame(
        [("a", 1, 0, 7, "made up"), ("a", 1, 0, 8, "text"), (None, 1, 0, 9, None)],
        "state string, period int, batch_id long, row_no long, narration string",
    )
    amounts = [("a", 1, 0, 7, 5.0), (None, 1, 0, 9, 6.0), ("a", 1, 0, 8, None)]
    previous = spark.createDataFrame(amounts, "state string, period int, batch_id long, row_no long, previous double")
    placed = incremental._with_previous(rows, previous)
    assert placed._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    found = {(r["row_no"], r["narration"], r["previous"]) for r in placed.collect()}
    assert found == {(7, "made up", 5.0), (8, "text", None), (9, None, 6.0)}


def test_first_load_with_empty_and_missing_states(spark, tmp_path):
    store = incremental.IncrementalStore(spark, str(tmp_path / "inc"))
    made = [_row(i, i, day, i, state=state) for i, (day, state) in enumerate([(0, None), (200, None), (1, ""), (201, "")])]
    incremental.load_batch(spark.createDataFrame(made, TRANSACTION_SCHEMA).coalesce(1), store, 0)
    assert sorted((r["transaction_id"], r["state"]) for r in store.clean_rows().collect()) == [(i, None) for i in range(4)]


def test_job_functions(spark):
    folder = data_dir("sf0.001")
    con = duck_for(folder)
    assert_same(incremental.incremental_monthly_summary(spark, folder), con, core.MONTHLY_SUMMARY_SQL, ordered=True)
    assert incremental.incremental_clean_load(spark, folder).count() == con.execute(
        "SELECT count(*) FROM bank_txns WHERE upper(transaction_status) = 'SUCCESS'"
    ).fetchall()[0][0]
