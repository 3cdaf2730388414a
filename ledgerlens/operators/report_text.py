"""Human-readable quality report, built as an ordered table of text lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _part(rows: DataFrame, section: int, line: Column, order: Column | None = None) -> DataFrame:
    return rows.select(F.lit(section).alias("section"), (F.lit(0) if order is None else order).cast("long").alias("nth"), line.alias("line"))


def report_lines(report: DataFrame, status_counts: DataFrame, fraud_counts: DataFrame, verdict: DataFrame) -> DataFrame:
    """The verdict first, then what to fix, all checks, and how statuses and fraud flags are spread."""
    outcome = F.when(F.col("status") == "PASS", "is fit for use").otherwise("needs repair")
    summary = F.format_string(
        "The transaction export %s (%s): %d of its checks found blocking problems in %d rows.",
        outcome,
        F.col("status"),
        F.col("issue_count"),
        F.col("total_rows"),
    )
    checked_at = F.concat(F.lit("Checked at "), F.date_format(F.current_timestamp(), "yyyy-MM-dd HH:mm:ss z"))
    share = F.coalesce(F.format_string("%.1f%% of rows", "pct"), F.lit("no rows"))
    finding = F.format_string("%s / %s: %d (%s)", "column_name", "check", "violations", share)
    status = F.format_string("%s: %d", F.coalesce("transaction_status", F.lit("(none)")), F.col("row_count"))
    flag = F.format_string(
        "%s: %d%s",
        F.coalesce(F.col("is_fraud").cast("string"), F.lit("(none)")),
        F.col("row_count"),
        F.when(F.col("is_valid"), "").otherwise(", not a known flag"),
    )

    def title(section: int, text: str) -> DataFrame:
        return _part(verdict, section, F.lit(f"\n## {text}"))

    parts = [
        _part(verdict, 0, summary),
        _part(verdict, 1, checked_at),
        title(2, "To repair"),
        _part(report.filter("is_issue"), 3, F.concat(F.lit("- "), finding), F.col("ordinal")),
        title(4, "Every check"),
        _part(report, 5, finding, F.col("ordinal")),
        title(6, "Rows by status"),
        _part(status_counts, 7, status, -F.col("row_count")),
        title(8, "Rows by fraud flag"),
        _part(fraud_counts, 9, flag, -F.col("row_count")),
    ]
    # A few dozen lines: sort them in one partition, with no sampling pass.
    lines = reduce(DataFrame.unionByName, parts)
    return lines.repartition(1).sortWithinPartitions("section", "nth", "line").select("line")
