"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept and
the folder of the source tables. All but the last return the columns they were
given. Stages are written as Parquet and read again, so a stopped or failed
run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import jaccard, linededup, packing, quality, secrets
from ledgerlens.llm.queries import LABELLED_CHARS, LABELLED_ROWS
from ledgerlens.llm.staging import light, staged


def _whole(docs: DataFrame) -> DataFrame:
    """Each row as one column beside what the operators read, so that no column of ``docs`` clashes with theirs."""
    return docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "source", "text")


def _with_new_text(result: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with their new text, and the character count brought up to date."""
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return result.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the text rules and the learned quality verdict; null and very short texts go."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = quality.train(*quality.labelled_sample(docs, labels, LABELLED_ROWS, LABELLED_CHARS))
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    return quality.score_quality(rows, model, columns=("row",), text_in="row").filter("kept").select("row.*")


def drop_site_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats; those with nothing left go.

    Near copies that share a frequent line count as one page, so that they do not
    make their lines boilerplate before the next stage picks the one to keep.
    """
    keyed = _whole(docs).withColumn("key", F.xxhash64("doc_id", "text"))
    # Only texts with a frequent line can be part of the question.
    frequent = linededup.drop_boilerplate(keyed).filter("dropped_lines > 0").select("key", F.col("row.text").alias("text"))
    groups = jaccard.join_similar(frequent, width=5, percent=80, id_column="key").filter("doc_id <> component_id")
    groups = staged(groups.select(F.col("doc_id").alias("key"), F.col("component_id").alias("first")).distinct(), "near-copies")
    pages = keyed.join(light(groups), on="key", how="left").withColumn("page", F.coalesce("first", "key"))
    cleaned = linededup.drop_boilerplate(pages, page_column="page")
    return _with_new_text(cleaned.filter((F.col("dropped_lines") == 0) | (F.trim("text") != "")), docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of documents that share four fifths of their five-word shingles, the one with the smallest id.

    Rows are told apart by id and text together, and of repeated rows one stays.
    """
    keyed = docs.withColumn("__row", F.xxhash64("doc_id", "text"))
    groups = jaccard.join_similar(keyed, width=5, percent=80, id_column="__row")
    rows = groups.groupBy(F.col("doc_id").alias("__row")).agg(
        F.min("component_id").alias("component"), F.count(F.lit(1)).alias("n")
    )
    rows = staged(rows.join(keyed.select("__row", "doc_id").distinct(), on="__row"), "similar-documents")
    first = rows.groupBy("component").agg(F.min(F.struct("doc_id", "__row")).alias("first"))
    first = first.select(F.col("first.__row").alias("__row"), F.lit(True).alias("stays"))
    marked = rows.join(first, on="__row", how="left").filter("stays IS NULL OR n > 1").select("__row", "stays")
    marked = staged(marked, "spare-documents")
    single = keyed.join(light(marked.select("__row")), on="__row", how="left_anti")
    repeated = keyed.join(light(marked.filter("stays").select("__row")), on="__row", how="left_semi")
    return single.unionByName(repeated.dropDuplicates(["__row"])).select(docs.columns)


def mask_live_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials that look live masked."""
    return _with_new_text(secrets.mask_secrets(secrets.find_secrets(_whole(docs))), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokens of all documents, piece by piece, in sequences of at most 2048."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_site_boilerplate),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("secret scans", mask_live_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-').lower()}")
    return docs
