"""Copies of the tables for people who may not see customers' identities."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.pseudonyms import replace_ids
from ledgerlens.plans.core import raw_transactions
from ledgerlens.sources import writers
from ledgerlens.sources.readers import read_table
from ledgerlens.sources.schema import CUSTOMER_MASTER_FIELDS, TRANSACTION_COLUMNS
from ledgerlens.workspace import new_run_dir

ID_KINDS = {"transaction_id": "transaction", "customer_id": "customer", "device_id": "device"}


def _exported_columns() -> list[str]:
    """Ids first, as in the export; the free text stays behind, and so do columns nobody declared."""
    return [c for c in TRANSACTION_COLUMNS if c != "narration"]


def write_pseudonymized(txns: DataFrame, master: DataFrame, path: str, key: bytes) -> DataFrame:
    """Write both copies under ``path`` with the same customer tokens; returns the transaction copy."""
    master_columns = [name for name, _ in CUSTOMER_MASTER_FIELDS]
    writers.write_table(replace_ids(master, key, ID_KINDS, master_columns), f"{path}/customer_master")
    copy = replace_ids(txns, key, ID_KINDS, _exported_columns())
    writers.write_table(copy, f"{path}/bank_txns")
    return txns.sparkSession.read.schema(copy.schema).parquet(f"{path}/bank_txns")


def pseudonymized_export(spark: SparkSession, tables_dir: str, key: bytes | None = None) -> DataFrame:
    """Transactions and customer master for analysts, with tokens for ids and without free text.

    Runs with the same secret ``key`` give the same tokens. Without one, a new
    random key is drawn and forgotten.
    """
    return write_pseudonymized(
        raw_transactions(spark, tables_dir),
        read_table(spark, tables_dir, "customer_master"),
        new_run_dir(spark, "pseudonymized_export"),
        key or secrets.token_bytes(32),
    )
