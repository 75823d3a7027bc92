"""Each operation applied to a folder of tables: ``job(spark, root) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlytics.llm import (exact_dedup, jaccard_join, language_model, lexical_search, near_dedup, packing, piece_codec, quality, secrets,
                            sharding, token_counts, toxicity, whitening)
from pathlytics.llm.tables import read_documents
from pathlytics.sources.tables import table_path


def _tokenizer_file(name: str, folder: str | None) -> bytes:
    """A tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def quality_rules_job(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and the verdict of its own and its host's rules."""
    return quality.quality_report(read_documents(spark, root))


def sharding_job(spark: SparkSession, root: str) -> DataFrame:
    """Eight shards of nearly equal bytes; ``grown_shard`` is null because adding a shard moves every boundary."""
    return sharding.shard_documents(read_documents(spark, root)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def exact_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """The group of equal texts of every document, and which one of it stays."""
    return exact_dedup.duplicate_report(read_documents(spark, root))


def secret_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every text: counts and positions."""
    return secrets.secret_report(read_documents(spark, root))


def piece_encoding_job(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every text encoded with a SentencePiece model and decoded again, checked against the model's own library."""
    return piece_codec.encode_documents(read_documents(spark, root), _tokenizer_file("piece_bpe_32k.model", tokenizers))


def token_count_job(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Exact token counts of every text, and which exceed 4,096 tokens."""
    return token_counts.count_tokens(read_documents(spark, root), _tokenizer_file("piece_bpe_32k.model", tokenizers))


def packing_job(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 1,024 tokens."""
    return packing.pack_documents(read_documents(spark, root), _tokenizer_file("byte_bpe_50k.json", tokenizers).decode())


def near_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates of every document."""
    return near_dedup.near_duplicate_report(read_documents(spark, root))


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    return toxicity.score_documents(read_documents(spark, root), spark.read.parquet(table_path(root, "labels")))


def language_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Log-likelihood of every document under a recurrent model of the corpus."""
    return language_model.score_documents(read_documents(spark, root))


def lexical_search_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    index = lexical_search.build_index(read_documents(spark, root))
    return lexical_search.search(index, spark.read.parquet(table_path(root, "benchmark")))


def whitening_job(spark: SparkSession, root: str) -> DataFrame:
    """The eight leading whitened components of every embedding."""
    return whitening.whiten(spark.read.parquet(table_path(root, "embeddings")))


def jaccard_join_job(spark: SparkSession, root: str) -> DataFrame:
    """The group of every document under links of 80% common shingles."""
    return jaccard_join.similar_documents(read_documents(spark, root))
