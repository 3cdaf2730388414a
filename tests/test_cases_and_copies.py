"""Cases, published figures, analyst copies and live profiles against brute-force versions."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import math
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from ledgerlens.operators.cases import number_cases, summarize_cases
from ledgerlens.operators.features import enrich
from ledgerlens.operators.pseudonyms import replace_ids
from ledgerlens.operators.reports import clean_transactions, customer_risk_profile, refreshed_profiles
from ledgerlens.plans import closes, sharing
from ledgerlens.sources.readers import read_table
from ledgerlens.sources.schema import TRANSACTION_SCHEMA
from tests.compare import spark_rows
from tests.conftest import data_dir, duck_for


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def _components(n, linked):
    label = list(range(n))
    changed = True
    while changed:
        changed = False
        for i, j in linked:
            low = min(label[i], label[j])
            if label[i] != low or label[j] != low:
                label[i] = label[j] = low
                changed = True
    return label


def test_cases_against_all_pairs(spark, tmp_path):
    draw = random.Random(3)
    day = dt.date(2024, 1, 1)
    rows = [
        (
            i,
            draw.choice([None, *range(40)]),
            draw.choice([None, *range(12)]),
            draw.choice([None, "a", "A", "a ", "b", "c"]),
            draw.choice([None, *(day + dt.timedelta(days=draw.randrange(300)) for _ in range(6))]),
            float(i),
            i % 2,
            draw.choice([None, 10, 90]),
        )
        for i in range(90)
    ]
    schema = (
        "alert_no long, transaction_id long, customer_id long, device_id string, transaction_date date, "
        "transaction_amount double, is_fraud int, risk_score int"
    )
    numbered = number_cases(spark.createDataFrame(rows, schema))

    def linked(a, b):
        if a[1] is not None and a[1] == b[1]:
            return True
        near = a[4] and b[4] and abs((a[4] - b[4]).days) <= 7
        return bool(near and ((a[2] is not None and a[2] == b[2]) or (a[3] is not None and a[3] == b[3])))

    label = _components(90, [(i, j) for i in range(90) for j in range(i) if linked(rows[i], rows[j])])
    assert {r["alert_no"]: r["case_no"] for r in numbered.collect()} == dict(enumerate(label))
    sizes = Counter(label)
    assert sorted(r["alerts"] for r in summarize_cases(numbered).collect()) == sorted(sizes.values())


def test_published_figures_against_a_rebuild_per_close(spark, folder):
    got = closes.monthly_figures_published(spark, folder)
    rows = duck_for(folder).execute(
        """SELECT year(transaction_date), month(transaction_date), channel, upper(transaction_direction),
             transaction_amount, is_fraud, CAST(date_trunc('month', posted_at AT TIME ZONE 'UTC') AS DATE),
             upper(transaction_status) = 'SUCCESS' FROM bank_txns"""
    ).fetchall()
    months = sorted({r[6] for r in rows if r[6]})
    expected, last = set(), {}
    for close in months:
        groups = defaultdict(list)
        for r in rows:
            if r[7] and (r[6] is None or r[6] <= close):
                groups[r[:4]].append(r)
        for key, members in groups.items():
            amounts = [r[4] for r in members if r[4] is not None]
            flags = [r[5] for r in members if r[5] is not None]
            total = float(round(sum(Decimal(str(a)) for a in amounts if a == a), 2)) if amounts else None
            total = math.nan if any(a != a for a in amounts) else total
            figures = (str(total), len(amounts), sum(flags) if flags else None)
            if key not in last or last[key][1] != figures:
                last[key] = (last.get(key, (0,))[0] + 1, figures)
                expected.add((*key, last[key][0], close, *figures))
    keep = got.select(*[c for c in got.columns if c != "amount_change"]).collect()
    assert {(*r[:6], str(r[6]), *r[7:]) for r in keep} == expected
    again = closes.monthly_figures_published(spark, folder)
    assert Counter(spark_rows(again)) == Counter(spark_rows(got))


def test_tokens_are_keyed_and_copies_still_join(spark, folder):
    key = b"made up for this test"
    got = sharing.pseudonymized_export(spark, folder, key)
    raw = read_table(spark, folder, "bank_txns")

    def token(kind, value):
        return None if value is None else hmac.new(key, f"{kind}:{value}".encode(), hashlib.sha256).hexdigest()

    expected = Counter(
        (token("transaction", r[0]), token("customer", r[1]), token("device", r[2]), r[3])
        for r in raw.select("transaction_id", "customer_id", "device_id", "state").collect()
    )
    found = got.select("transaction_token", "customer_token", "device_token", "state").collect()
    assert Counter(tuple(r) for r in found) == expected
    assert "narration" not in got.columns
    other = sharing.pseudonymized_export(spark, folder)
    assert other.join(got, on="customer_token").isEmpty()


def test_plan_of_a_copy_hides_the_key(spark):
    key = b"k" * 64
    ids = spark.createDataFrame([(1,)], "customer_id long")
    plan = replace_ids(ids, key, {"customer_id": "customer"}, ["customer_id"])._jdf.queryExecution().toString()
    for pad in (0, 0x36, 0x5C):
        seen = bytes(b ^ pad for b in key)
        assert seen[:8].hex().upper() not in plan.upper().replace(" ", "") and seen[:8].decode("latin1") not in plan


def test_refreshed_profiles_equal_profiles_of_each_history(spark, tmp_path):
    draw = random.Random(5)
    names = TRANSACTION_SCHEMA.names
    rows = []
    for i in range(600):
        # Made-up transactions, with customers active in some months only.
        values = dict.fromkeys(names) | {
            "transaction_id": i,
            "customer_id": draw.choice([None, *range(12)]),
            "transaction_date": draw.choice([None, *(dt.date(2024, m, d) for m in (1, 2, 5) for d in (1, 2, 28))]),
            "transaction_time": draw.choice([None, "07:10:00", "07:20:00", "22:00:00"]),
            "transaction_amount": draw.choice([None, math.nan, 1.0, 2.0, 10.0, 40.0]),
            "transaction_status": draw.choice(["Success", "SUCCESS", "Failed", None]),
            "credit_score": draw.choice([None, 500, 600, 700]),
            "is_fraud": int(i % 97 == 0),
            "state": draw.choice(["a", "b"]),
        }
        rows.append(tuple(values.values()))
    for part, chosen in (("exported", rows[:450]), ("live", rows[450:])):
        spark.createDataFrame(chosen, TRANSACTION_SCHEMA).write.parquet(f"{tmp_path}/{part}")
    exported, live = (spark.read.schema(TRANSACTION_SCHEMA).parquet(f"{tmp_path}/{part}") for part in ("exported", "live"))

    refreshed = refreshed_profiles(exported, live)
    whole = customer_risk_profile(clean_transactions(enrich(exported.unionByName(live))))
    assert Counter(spark_rows(refreshed.select(*whole.columns))) == Counter(spark_rows(whole))
    before = customer_risk_profile(clean_transactions(enrich(exported)))
    tiers = {r["customer_id"]: r["customer_risk_tier"] for r in before.collect()}
    assert {r["customer_id"]: r["previous_tier"] for r in refreshed.collect()} == {
        r["customer_id"]: tiers.get(r["customer_id"]) for r in whole.collect()
    }
    # Once for the measures and once for the spikes.
    plan = refreshed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 4
