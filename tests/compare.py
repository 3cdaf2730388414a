"""Row comparison of Spark results with reference SQL results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        if math.isinf(f):
            return "inf" if f > 0 else "-inf"
        return float(f"{f:.9g}")
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_canon(x) for x in v)
    if v is pd.NaT:
        return None
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(_canon(x) for x in r) for r in df.collect()]


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_canon(x) for x in r) for r in cur.fetchall()]


TIED_CUSTOMERS_SQL = """
SELECT DISTINCT customer_id FROM (
  SELECT customer_id, transaction_date, transaction_time, transaction_id, posted_at
  FROM bank_txns
  GROUP BY ALL
  HAVING count(DISTINCT (transaction_amount, transaction_direction, transaction_status, account_type,
    account_balance, kyc_status, credit_score, is_fraud, merchant_category, state, channel, branch_code,
    device_id, narration, transaction_hour)) > 1
)
"""


def tied_customers(con) -> set:
    """Customers with rows that tie on every ordering column yet differ.

    Their lagged values depend on an unspecified order among the tied rows.
    """
    return {r[0] for r in con.execute(TIED_CUSTOMERS_SQL).fetchall()}


def assert_same(
    df: DataFrame,
    con,
    sql: str,
    ordered: bool = False,
    drop: tuple[str, ...] = (),
    skip_customers: set | None = None,
) -> None:
    names, expected = duck_rows(con, sql)
    keep = [c for c in df.columns if c not in drop]
    assert [c for c in names if c not in drop] == keep, (names, df.columns)
    idx = [names.index(c) for c in keep]
    expected = [tuple(r[i] for i in idx) for r in expected]
    got = spark_rows(df.select(*keep))
    if skip_customers:
        k = keep.index("customer_id")
        got = [r for r in got if r[k] not in skip_customers]
        expected = [r for r in expected if r[k] not in skip_customers]
    if ordered:
        assert got == expected
    else:
        g, e = Counter(got), Counter(expected)
        missing = list((e - g).elements())[:5]
        extra = list((g - e).elements())[:5]
        assert not missing and not extra, f"missing={missing}\nextra={extra}"
