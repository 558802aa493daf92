"""The corpus operators applied to the tables of a folder.

Every job is `job(spark, folder)`, reads whole tables and returns a lazy DataFrame. Tokenizer
files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.centroids import cluster_report
from gridcast.llm.language import identify_language, train_language_model
from gridcast.llm.packing import pack_documents
from gridcast.llm.pieces import decode_pieces, sample_pieces
from gridcast.llm.resampling import resample_documents
from gridcast.llm.scoring import score_texts
from gridcast.llm.secret_scan import secret_report
from gridcast.llm.sharding import assign_shards
from gridcast.llm.simhash import simhash_groups
from gridcast.llm.suffixes import repeat_report
from gridcast.llm.vectors import link_vectors

SHARDS = 24


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of up to 1024 tokens."""
    return pack_documents(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.tiktoken"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return secret_report(table(spark, folder, "documents"))


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents by SimHash."""
    return simhash_groups(table(spark, folder, "documents"))


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """One sampled segmentation of every document, and whether it decodes to the exact text."""
    sampled = sample_pieces(table(spark, folder, "documents").select("doc_id", "text"), tokenizer("piece_bpe_32k.model"))
    return sampled.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"),
                          (decode_pieces(F.col("pieces"), tokenizer("piece_bpe_32k.model")) == F.col("text")).alias("lossless"))


def is_held_out() -> Column:
    """A fifth of all documents, by doc_id, is never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a fifth is held out from learning."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = train_language_model(docs.where(~is_held_out()))
    return identify_language(docs, model).select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return link_vectors(table(spark, folder, "embeddings"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards whose row counts differ by one at most."""
    placed = assign_shards(table(spark, folder, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without byte strings that occur earlier in the corpus."""
    return repeat_report(table(spark, folder, "documents"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is by a language model; a fifth is held out from learning."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 1
    return score_texts(table(spark, folder, "documents"), ~held_out).select("*", held_out.alias("held_out"))


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All usable embeddings in 40 clusters after five rounds of k-means."""
    return cluster_report(table(spark, folder, "embeddings"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A weighted draw of a tenth of all documents, favouring those that resemble the benchmark."""
    return resample_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
