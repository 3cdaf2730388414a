"""The whole batch job: outputs, layouts, counts and re-runs."""

from __future__ import annotations

import glob
import os

from ledgerlens.plans import core
from tests.conftest import data_dir


def test_csv_input_binds_by_name(spark, tmp_path):
    folder = data_dir("sf0.001")
    raw = core.raw_transactions(spark, folder)
    # Columns shuffled and one extra column, to check binding by header name.
    cols = list(reversed(raw.columns))
    path = str(tmp_path / "export_csv")
    raw.selectExpr(*cols, "'x' AS extra_note").write.option("header", True).csv(path)
    from ledgerlens.sources.readers import read_transactions

    back = read_transactions(spark, path, fmt="csv")
    assert back.columns[:20] == raw.columns and back.columns[20] == "extra_note"
    assert back.count() == raw.count()
    assert dict(back.dtypes)["transaction_amount"] == "double"
