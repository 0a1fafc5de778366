"""Prepares a corpus for training: rules, exact and near copies, mixture, tokens.

Every stage takes the documents that the one before kept and returns documents;
the last returns their token ids as well. ``run`` applies them in order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratolake.llm import byte_bpe, grace_dedup, order_minhash, quality_divergence, temperature_mix
from stratolake.llm.frames import words
from stratolake.llm.queries import VOCABULARY
from stratolake.session import scratch_path


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules. They are measured once, for the usual distributions and for the verdict."""
    return quality_divergence.judge(quality_divergence.measure(docs).checkpoint()).where("kept").select(*docs.columns)


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return grace_dedup.unique_rows(docs).select(*docs.columns)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return order_minhash.without_near_copies(docs)


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document once, and those of smaller sources up to twice."""
    return temperature_mix.mix(docs, F.size(words(F.col("text"))), max_epochs=2.0).select(*docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their token ids."""
    return byte_bpe.encode(docs, byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)))


STAGES = [
    ("quality rules", quality),
    ("exact dedup", exact_copies),
    ("near dedup", near_copies),
    ("source mixture", mixture),
    ("byte-level BPE", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each written to the shared scratch folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
