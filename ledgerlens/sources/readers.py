"""Typed reads of the input tables.

Columns bind by name to a declared schema. Values that do not parse as the
declared type become NULL (``try_cast``) instead of failing the read, so they
surface in the quality checks. Unknown extra columns pass through as strings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.sources.schema import TABLE_FIELDS, TRANSACTION_FIELDS


class MissingColumnError(ValueError):
    """A declared column is absent from the input."""


def _typed(col: Column, current: T.DataType, wanted: T.DataType) -> Column:
    if current == wanted:
        return col
    return col.try_cast(wanted)


def bind_columns(
    df: DataFrame, fields: Sequence[tuple[str, T.DataType]], *, keep_extra: bool = True
) -> DataFrame:
    """Select the declared columns by name, typed, then any extras as strings.

    A name matches exactly first, else case-insensitively. A declared column
    that cannot be found raises :class:`MissingColumnError`.
    """
    by_name = {f.name: f for f in df.schema.fields}
    by_lower: dict[str, T.StructField] = {}
    for f in df.schema.fields:
        by_lower.setdefault(f.name.lower(), f)
    used: set[str] = set()
    out: list[Column] = []
    missing: list[str] = []
    for name, dtype in fields:
        field = by_name.get(name) or by_lower.get(name.lower())
        if field is None:
            missing.append(name)
            continue
        used.add(field.name)
        out.append(_typed(F.col(f"`{field.name}`"), field.dataType, dtype).alias(name))
    if missing:
        raise MissingColumnError(f"input lacks declared column(s): {', '.join(missing)}")
    if keep_extra:
        for f in df.schema.fields:
            if f.name not in used:
                out.append(_typed(F.col(f"`{f.name}`"), f.dataType, T.StringType()).alias(f.name))
    return df.select(*out)


def read_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """Headed CSV read with every column as text (no inference pass)."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_transactions(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read the raw transaction export (Parquet or headed CSV) with its schema."""
    fmt = fmt or ("csv" if path.rstrip("/").lower().endswith(".csv") else "parquet")
    if fmt == "csv":
        raw = read_csv_strings(spark, path)
    elif fmt == "parquet":
        raw = spark.read.parquet(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return bind_columns(raw, TRANSACTION_FIELDS)


def stream_source_path(path: str) -> str:
    """A path the file stream source can list: a folder, a glob, or one file as a glob."""
    if path.endswith((".parquet", ".csv")) and not any(ch in path for ch in "*?["):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def stream_transactions(spark: SparkSession, path: str) -> DataFrame:
    """The raw transaction export as a stream of its files, for jobs that take up only what is new.

    Files bind to the declared schema as in :func:`read_transactions`; those of
    one path must share their columns.
    """
    if path.rstrip("/").lower().endswith(".csv"):
        columns = read_csv_strings(spark, path).schema
        source = spark.readStream.options(header=True, escape='"').schema(columns).csv(stream_source_path(path))
    else:
        columns = spark.read.parquet(path).schema
        source = spark.readStream.schema(columns).parquet(stream_source_path(path))
    return bind_columns(source, TRANSACTION_FIELDS)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named Parquet table of a folder, bound to its declared schema."""
    df = spark.read.parquet(table_path(tables_dir, name))
    fields = TABLE_FIELDS.get(name)
    return bind_columns(df, fields) if fields else df
