"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, as a DataFrame with
the columns of ``documents``, and returns those it keeps. The last stage returns
the places of the kept documents in training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from nimbus.llm.near_duplicates import one_of_each
from nimbus.llm.packing import pack_documents
from nimbus.llm.quality_rules import good_documents
from nimbus.llm.storage import written
from nimbus.llm.toxicity import civil_documents, train_severity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic, by a model trained on the table ``labels``."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    return civil_documents(docs, train_severity(docs, labels))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    return good_documents(docs)


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of equal or nearly equal texts."""
    return one_of_each(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of the documents in training sequences of 4096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", keep_good),
    ("near duplicates", drop_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is stored and read back."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
