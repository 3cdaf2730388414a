"""The corpus operators applied to the tables of a folder, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    centroids,
    jaccard,
    language,
    lexical,
    linededup,
    mergedropout,
    packing,
    pages,
    quality,
    secrets,
    shards,
    tokencodes,
    vectorjoin,
)
from ledgerlens.workspace import new_run_dir

LABELLED_ROWS = 3000
LABELLED_CHARS = 20_000
LANGUAGE_ROWS = 4000


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences of at most 2048 tokens."""
    pieces = packing.pack_documents(_documents(spark, folder))
    return pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, by a network that never saw a quarter of them."""
    docs = _documents(spark, folder)
    held_out: Column = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    texts, languages = language.training_sample(docs, ~held_out, LANGUAGE_ROWS, LABELLED_CHARS)
    predicted = language.predict_language(docs, language.train(texts, languages))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, with those that look live counted."""
    found = secrets.find_secrets(_documents(spark, folder))
    kinds = {k[0]: n for n, k in enumerate(secrets.BASE_KINDS)}
    base = F.filter("secrets", lambda s: s["kind"] < len(kinds))

    def count(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *[count(n).alias(f"n_{name}") for name, n in kinds.items()],
        F.sha2(secrets.span_text(base).cast("binary"), 256).alias("base_sha256"),
        secrets.span_text(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"),
    )


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that its source repeats on many pages."""
    return linededup.drop_boilerplate(_documents(spark, folder)).select("doc_id", "source", "text", "dropped_lines")


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents' token ids as directly addressable codes and reads them back."""
    path = new_run_dir(spark, "token-codes")
    tokencodes.write_token_codes(_documents(spark, folder), path)
    return tokencodes.read_token_codes(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _quality_model(spark: SparkSession, folder: str) -> quality.QualityModel | None:
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return quality.train(*quality.labelled_sample(_documents(spark, folder), labels, LABELLED_ROWS, LABELLED_CHARS))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the verdict on every document."""
    return quality.score_quality(_documents(spark, folder), _quality_model(spark, folder))


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the embedding vectors of each label."""
    return vectorjoin.link_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 percent of their four-word shingles."""
    return jaccard.join_similar(_documents(spark, folder), width=4, percent=85)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents on 16 shards of nearly equal size, by a stored map of virtual slots."""
    docs = shards.with_slot(_documents(spark, folder))
    path = new_run_dir(spark, "slot-map")
    shards.save_map(spark, path, shards.plan(shards.slot_bytes(docs), 16), version=1)
    text = F.coalesce("text", F.lit("")).cast("binary")
    placed = shards.assign(docs, shards.load_map(spark, path, version=1)).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "virtual_slot",
    )
    return shards.number_in_shard(placed).select(
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def segmented_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents segmented with merge dropout and restored from their ids."""
    docs = _documents(spark, folder)
    restored = mergedropout.decode_documents(mergedropout.encode_documents(docs))
    return restored.select(
        "doc_id",
        (F.octet_length("ids") / 2).cast("long").alias("n_pieces"),
        F.crc32("ids").alias("ids_crc32"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
    )


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of the embedding vectors, the same on every run."""
    return centroids.cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return pages.main_text(spark.read.parquet(f"{folder}/pages.parquet"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, to find training text that gives it away."""
    return lexical.rank_documents(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
