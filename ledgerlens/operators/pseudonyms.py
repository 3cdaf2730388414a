"""Keyed tokens in place of ids.

A token is the HMAC-SHA-256 of an id's kind and text, built from Spark's own
hash functions. The padded keys travel in a one-row table, not as literals, so
query plans and event logs do not show them.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _padded_keys(df: DataFrame, key: bytes) -> DataFrame:
    block = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    row = tuple(bytearray(b ^ pad for b in block) for pad in (0x36, 0x5C))
    return df.sparkSession.createDataFrame([row], "__inner binary, __outer binary")


def _token(kind: str, id_column: str) -> Column:
    message = F.concat(F.lit(f"{kind}:"), F.col(id_column).cast("string")).cast("binary")
    inner = F.unhex(F.sha2(F.concat(F.col("__inner"), message), 256))
    return F.sha2(F.concat(F.col("__outer"), inner), 256)


def replace_ids(df: DataFrame, key: bytes, kinds: dict[str, str], columns: list[str]) -> DataFrame:
    """``columns`` of ``df``, where each id column in ``kinds`` (column to kind) becomes ``<kind>_token``.

    Null ids give null tokens. Rows are dealt and sorted by their tokens, since
    the input's order would tell which row had which id.
    """
    keyed = df.crossJoin(F.broadcast(_padded_keys(df, key)))
    out = keyed.select(*[_token(kinds[c], c).alias(f"{kinds[c]}_token") if c in kinds else F.col(c) for c in columns])
    tokens = [f"{kinds[c]}_token" for c in columns if c in kinds]
    return out.repartition(*tokens).sortWithinPartitions(*tokens)
