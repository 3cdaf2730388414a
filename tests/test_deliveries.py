"""Daily deliveries of the export against reference SQL, and when files arrive one after another."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import deliveries
from ledgerlens.sources.readers import read_table
from tests.compare import assert_same, spark_rows
from tests.conftest import data_dir, duck_for


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_history_matches_sql(spark, name):
    folder = data_dir(name)
    got = deliveries.delivery_quality_history(spark, folder)
    assert_same(got, duck_for(folder), deliveries.DELIVERY_QUALITY_HISTORY_SQL, ordered=True)


def test_later_files_add_rows_only(spark, tmp_path):
    raw = read_table(spark, data_dir("sf0.001"), "bank_txns").filter("posted_at IS NOT NULL")
    early = F.col("posted_at") < F.lit("2024-06-01T00:00:00Z").cast("timestamp")
    target = f"{tmp_path}/bank_txns.parquet"
    raw.filter(early).coalesce(1).write.parquet(target)
    first = spark_rows(deliveries.delivery_quality_history(spark, str(tmp_path)))
    raw.filter(~early).coalesce(1).write.mode("append").parquet(target)
    both = spark_rows(deliveries.delivery_quality_history(spark, str(tmp_path)))
    assert both[: len(first)] == first
    assert_same(
        deliveries.delivery_quality_history(spark, str(tmp_path)),
        _duck(target),
        deliveries.DELIVERY_QUALITY_HISTORY_SQL,
        ordered=True,
    )
    # A file that only brings days checked before is a delivery of its own.
    raw.filter(early).limit(7).coalesce(1).write.mode("append").parquet(target)
    third = spark_rows(deliveries.delivery_quality_history(spark, str(tmp_path)))
    assert third[:-1] == both and third[-1][1] == 7 and third[-1][6] > 0 and third[-1][7] == 0


def _duck(path):
    con = duck_for(data_dir("sf0.001"))
    con.execute(f"CREATE OR REPLACE VIEW bank_txns AS SELECT * FROM read_parquet('{path}/*.parquet')")
    return con
