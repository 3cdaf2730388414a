"""Removal of lines that a site repeats on many of its pages.

A line is boilerplate on a host when more than a given share of the host's
distinct pages contain it. The shares of one host sum up to its mean number of distinct
lines per page, so a host has at most (that mean / ratio) boilerplate lines,
however many pages it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.staging import staged


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(
    docs: DataFrame,
    ratio: float,
    min_pages: int,
    host_column: str = "source",
    text_column: str = "text",
    page_column: str | None = None,
) -> DataFrame:
    """(host, lines): hashes of the lines on more than ``ratio`` of the host's pages, and on ``min_pages`` at least.

    Lines are compared without spaces at their ends; blank ones do not count.
    A line counts once a page, and copies of a text count as one page, so that
    a text does not become boilerplate by being copied. ``page_column`` may name
    a column whose equal values mark one page, such as a group of near copies;
    one of its texts then stands for all. Pages without a host belong to no site.
    """
    text = F.col(text_column).alias("text")
    page = F.xxhash64(text_column) if page_column is None else F.col(page_column)
    pages = docs.select(F.col(host_column).alias("host"), text, page.alias("page")).filter("host IS NOT NULL")
    totals = pages.select("host", "page").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    filled = F.filter(F.split("text", "\n"), lambda x: F.trim(x) != "")
    hashes = pages.select("host", "page", F.array_distinct(F.transform(filled, _line_hash)).alias("lines"))
    lines = hashes.dropDuplicates(["host", "page"]).select("host", F.explode("lines").alias("line"))
    counts = lines.groupBy("host", "line").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_pages)
    return (
        counts.join(totals, on="host")
        .filter(F.col("n") > ratio * F.col("pages"))
        .groupBy("host")
        .agg(F.sort_array(F.collect_list("line")).alias("lines"))
    )


def drop_boilerplate(
    docs: DataFrame,
    ratio: float = 0.05,
    min_pages: int = 5,
    host_column: str = "source",
    text_column: str = "text",
    page_column: str | None = None,
) -> DataFrame:
    """The same rows and columns, without boilerplate lines, plus ``dropped_lines``, which replaces a column of that name.

    Null texts stay null, and pages without a host keep all lines. A page made
    of boilerplate alone becomes an empty text.
    """
    found = staged(boilerplate_lines(docs, ratio, min_pages, host_column, text_column, page_column), "boilerplate-lines")
    found = found.select(F.col("host").alias("__host"), F.col("lines").alias("__lines"))
    joined = docs.join(found, F.col(host_column) == F.col("__host"), "left")
    lines = F.split(text_column, "\n")
    kept = F.filter(lines, lambda x: (F.trim(x) == "") | ~F.array_contains("__lines", _line_hash(x)))
    # Texts with nothing to drop pass through unchanged.
    some = F.coalesce(F.exists(lines, lambda x: F.array_contains("__lines", _line_hash(x))), F.lit(False))
    return (
        joined.withColumn("__kept", F.when(some, kept))
        .withColumn(
            "dropped_lines",
            F.when(F.col("__kept").isNull(), 0).otherwise(F.size(F.split(text_column, "\n")) - F.size("__kept")),
        )
        .withColumn(text_column, F.coalesce(F.array_join("__kept", "\n"), F.col(text_column)))
        .drop("__host", "__lines", "__kept")
    )
