"""Data-quality checks as declarative rules compiled to one aggregate pass.

Each rule counts violating rows of one column; NULLs never violate a value
rule (their predicate is NULL). The report has one row per check:
``check, column_name, violations, total_rows, pct, is_issue``. A rule marked
non-blocking is reported but never counts as an issue.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, PipelineConfig

REPORT_SCHEMA = "check string, column_name string, violations bigint, total_rows bigint, pct double, is_issue boolean"


@dataclass(frozen=True)
class Rule:
    """``check`` counts rows of ``column`` where ``violates`` is true."""

    check: str
    column: str
    violates: Callable[[Column], Column]
    blocking: bool = True


def transaction_rules(cfg: PipelineConfig = DEFAULT_CONFIG) -> list[Rule]:
    return [
        Rule("negative_amount", "transaction_amount", lambda c: c < 0),
        Rule("invalid_direction", "transaction_direction", lambda c: ~c.isin(*cfg.valid_directions)),
        Rule("invalid_fraud_flag", "is_fraud", lambda c: ~c.isin(*cfg.valid_fraud_flags), blocking=False),
        Rule(
            "credit_score_out_of_range",
            "credit_score",
            lambda c: (c < cfg.credit_min) | (c > cfg.credit_max),
        ),
    ]


def _pct(violations: Column, total: Column) -> Column:
    return F.when(total > 0, F.round(F.lit(100.0) * violations / total, 1))


def _report_row(order: int, check: str, column: Column, violations: Column, total: Column, blocking: bool) -> Column:
    issue = (violations > 0) if blocking else F.lit(False)
    return F.struct(
        F.lit(order).alias("ordinal"),
        F.lit(check).alias("check"),
        column.cast("string").alias("column_name"),
        violations.cast("long").alias("violations"),
        total.cast("long").alias("total_rows"),
        _pct(violations, total).cast("double").alias("pct"),
        issue.alias("is_issue"),
    )


def duplicate_key_count(df: DataFrame, key: str) -> DataFrame:
    """One row, ``duplicates``: rows minus distinct key values (NULL is one value)."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    return per_key.agg(F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("long").alias("duplicates"))


def quality_report(
    df: DataFrame,
    rules: Sequence[Rule],
    unique_key: str | None = None,
    duplicate_check: str = "duplicate_transaction_id",
    null_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Report rows (with an ``ordinal`` for display order), lazily.

    NULL counts and all rule counts come from a single aggregate over
    ``df``; the uniqueness check adds one grouping on the key.
    """
    cols = list(null_columns if null_columns is not None else df.columns)
    aggs = [F.count(F.lit(1)).alias("__total")]
    aggs += [F.count_if(F.col(f"`{c}`").isNull()).alias(f"__null{i}") for i, c in enumerate(cols)]
    aggs += [F.count_if(r.violates(F.col(r.column))).alias(f"__rule{i}") for i, r in enumerate(rules)]
    one = df.agg(*aggs)
    if unique_key is not None:
        one = one.crossJoin(duplicate_key_count(df, unique_key))
    total = F.col("__total")
    entries: list[Column] = []
    for i, c in enumerate(cols):
        entries.append(_report_row(i, "null_count", F.lit(c), F.col(f"__null{i}"), total, True))
    base = len(cols)
    for i, r in enumerate(rules):
        entries.append(_report_row(base + i, r.check, F.lit(r.column), F.col(f"__rule{i}"), total, r.blocking))
    if unique_key is not None:
        entries.append(_report_row(base + len(rules), duplicate_check, F.lit(unique_key), F.col("duplicates"), total, True))
    rows = one.select(F.inline(F.array(*entries)))
    return rows.filter((F.col("check") != "null_count") | (F.col("violations") > 0))


def transaction_quality_report(raw: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Quality report of the raw transaction export (with ``ordinal``)."""
    return quality_report(raw, transaction_rules(cfg), unique_key="transaction_id")


def verdict(report: DataFrame) -> DataFrame:
    """One row: PASS or FAIL, the number of blocking issues and the row count."""
    issues = F.count_if(F.col("is_issue"))
    return report.agg(
        F.when(issues > 0, "FAIL").otherwise("PASS").alias("status"),
        issues.cast("long").alias("issue_count"),
        F.coalesce(F.max("total_rows"), F.lit(0)).cast("long").alias("total_rows"),
    )


def shape(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).withColumn("column_count", F.lit(len(df.columns)))


def null_counts(df: DataFrame) -> DataFrame:
    """Every column with its NULL count and share, from one aggregate."""
    cols = df.columns
    one = df.agg(
        F.count(F.lit(1)).alias("__total"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"__null{i}") for i, c in enumerate(cols)],
    )
    entries = [
        F.struct(
            F.lit(c.lower()).alias("column_name"),
            F.col(f"__null{i}").cast("long").alias("null_count"),
            F.col("__total").cast("long").alias("total_rows"),
            _pct(F.col(f"__null{i}"), F.col("__total")).cast("double").alias("null_pct"),
        )
        for i, c in enumerate(cols)
    ]
    return one.select(F.inline(F.array(*entries)))


def value_counts(df: DataFrame, column: str, count_name: str = "row_count") -> DataFrame:
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))


def frequency_tables(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Value counts of several columns in one pass (grouping sets), tagged by ``column``.

    Each output row holds one column's value (the others NULL) and its count;
    ``grouping_id`` tells a NULL value from a column not grouped.
    """
    gid = F.grouping_id(*columns)
    agg = raw.groupingSets([[c] for c in columns], *columns).agg(
        F.count(F.lit(1)).alias("row_count"), gid.alias("__gid")
    )
    n = len(columns)
    tag = None
    for i, c in enumerate(columns):
        code = (1 << n) - 1 - (1 << (n - 1 - i))
        tag = F.when(F.col("__gid") == code, F.lit(c)) if tag is None else tag.when(F.col("__gid") == code, F.lit(c))
    return agg.withColumn("column", tag).drop("__gid")


def fraud_flag_counts(raw: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    return (
        value_counts(raw, "is_fraud")
        .withColumn("is_valid", F.col("is_fraud").isin(*cfg.valid_fraud_flags))
        .orderBy(F.col("is_fraud").asc_nulls_first())
    )


def duplicate_id_details(raw: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Keys occurring more than once: copies, distinct versions, exact-repeat flag, statuses.

    Versions are compared on all columns with NULL equal to NULL and NaN
    equal to NaN, by grouping on the full row first (a map-side combine).
    Only rows of repeated keys are compared; the others leave with their key.
    """
    cols = raw.columns
    repeated = raw.groupBy(F.col(key).alias("__key")).agg(F.count(F.lit(1)).alias("__n")).filter("__n > 1")
    rows = raw.join(repeated.select("__key"), F.col(key).eqNullSafe(F.col("__key")), "left_semi")
    versions = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    per_key = versions.groupBy(key).agg(
        F.sum("__copies").cast("long").alias("copies"),
        F.count(F.lit(1)).cast("long").alias("distinct_versions"),
        F.array_sort(F.collect_set("transaction_status")).alias("statuses"),
    )
    return per_key.filter(F.col("copies") > 1).withColumn("exact_repeat", F.col("distinct_versions") == 1).select(
        key, "copies", "distinct_versions", "exact_repeat", "statuses"
    )
