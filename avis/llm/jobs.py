"""Jobs that apply the operators to the stored tables.

Each takes ``(spark, tables_dir)``, reads ``<tables_dir>/<table>.parquet``
whole and returns one digest row per document, piece or result, so that runs
can be compared without moving texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from avis.llm import language as languages
from avis.llm import (alignment, html_text, jaccard, line_dedup, neighbours, packing, pieces, quality, resampling,
                      sharding, token_counts)
from avis.llm import toxicity as toxic


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def fold(of: str, folds: int) -> Column:
    """The fold of a row, from the CRC-32 of its id in decimal."""
    return F.crc32(F.col(of).cast("string").cast("binary")) % folds


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxic.ToxicityModel:
    """Fitted on the labelled documents outside the held-out fold 0 of 5."""
    labels = table(spark, tables_dir, "labels").where(fold("doc_id", 5) != 0)
    return toxic.fit(table(spark, tables_dir, "documents"), labels)


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score and label, and whether its fold was
    held out from training."""
    model = toxicity_model(spark, tables_dir)
    scored = table(spark, tables_dir, "documents").select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), toxic.toxicity(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def identify_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned outside the held-out fold 1 of 3."""
    docs = table(spark, tables_dir, "documents")
    model = languages.fit(docs.where(fold("doc_id", 3) != 1))
    return docs.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"),
                       languages.language(model, "text").alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.reliable")


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text measures and whether the quality rules keep it."""
    return quality.measured(table(spark, tables_dir, "documents"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 40 shards of near-equal bytes."""
    return sharding.shard(table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of 2048 tokens."""
    return packing.pack(table(spark, tables_dir, "documents"))


def encode_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SentencePiece ids and their decoded text, as digests."""
    return table(spark, tables_dir, "documents").select("doc_id", pieces.encoded("text").alias("found")).select(
        "doc_id", "found.*")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's class of near duplicates and number of links."""
    return jaccard.near_duplicates(table(spark, tables_dir, "documents")).drop("text_md5")


def remove_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the passages an earlier one has."""
    return line_dedup.remove_repeated(table(spark, tables_dir, "documents").select("doc_id", "text"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vector."""
    vectors = table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return neighbours.nearest(vectors, F.col("vec_id") % 100 == 0)


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's visible text."""
    return table(spark, tables_dir, "pages").select("page_id", "url", html_text.page_text("html").alias("text"))


def resample_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's weight towards the benchmark's words, and the tenth
    drawn by it."""
    return resampling.resample(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def count_tokens(spark: SparkSession, tables_dir: str, limit: int = 512) -> DataFrame:
    """Every document's bytes and tokens, and whether those exceed ``limit``."""
    counted = table(spark, tables_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.token_count("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def align_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's groups and links between two tokenizers' tokens."""
    return alignment.align(table(spark, tables_dir, "documents"), digest=True).withColumnRenamed(
        "groups", "groups_sha256")
