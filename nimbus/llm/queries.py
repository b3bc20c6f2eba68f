"""The operators applied to the delivered tables, whole and with production settings.

Every function takes the session and the folder with the tables. Tokenizer files
come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.llm import (byte_tokens, id_files, lattice_lm, license_scan, near_duplicates, packing,
                        quality_classifier, quality_rules, top_k, toxicity, virtual_slots)
from nimbus.llm.storage import new_folder


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 best matches, by inner product, of every vector whose id is divisible by 20."""
    vectors = top_k.scaled_vectors(_table(spark, source_dir, "embeddings"))
    return top_k.top_k(vectors, F.col("vec_id") % 20 == 0, 20)


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's class of equal or nearly equal texts."""
    return near_duplicates.near_duplicates(_table(spark, source_dir, "documents"))


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The log probability of every document by a subword model trained on six in seven of them."""
    return lattice_lm.score_documents(_table(spark, source_dir, "documents"), _tokenizer("piece_bpe_32k.model"))


def quality_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality measurements, failed rules and the verdict for every document."""
    return quality_rules.judge_documents(_table(spark, source_dir, "documents"))


def token_id_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token ids of every document, written to indexed binary files and read back."""
    return id_files.store_and_read_documents(
        _table(spark, source_dir, "documents"), _tokenizer("word_bpe_49k.json"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in eight shards of nearly equal bytes."""
    return virtual_slots.shard_documents(
        _table(spark, source_dir, "documents"), 8, new_folder(spark, "slot-map"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    return packing.pack_documents(_table(spark, source_dir, "documents"), _tokenizer("word_bpe_49k.json"))


def toxicity_grades(spark: SparkSession, source_dir: str) -> DataFrame:
    """The expected severity of toxicity of every document, learned from the table ``labels``."""
    docs = _table(spark, source_dir, "documents")
    model = toxicity.train_severity(docs, _table(spark, source_dir, "labels"))
    return toxicity.grade_documents(docs, model)


def byte_token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the text decoded from them."""
    return byte_tokens.encode_documents(
        _table(spark, source_dir, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))


def license_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licenses that every document names."""
    return license_scan.scan_licenses(_table(spark, source_dir, "documents"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality of every document by a model that learned from four in five of the labelled ones."""
    docs = _table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality_classifier.train_quality(docs, _table(spark, source_dir, "labels"), ~held_out)
    return quality_classifier.score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
