"""The corpus operators applied to the tables of a folder, one function for each.

Every function reads ``<data_dir>/<table>.parquet`` whole and returns a row for
every row of that table unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratolake.llm import byte_bpe, grace_dedup, interleaving, order_minhash, quality_divergence, ranked_search, secret_scan, temperature_mix, toxicity, window_dedup
from stratolake.llm.frames import words

#: File of the vocabulary in the folder that TOKENIZER_DIR names.
VOCABULARY = "byte_bpe_50k.tiktoken"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, words in repeated passages, and a digest of the words that stay."""
    cut = window_dedup.without_repeats(documents(spark, data_dir))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and whether it is the one that stays."""
    return order_minhash.near_groups(documents(spark, data_dir))


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards with the same mixture of sources and equal numbers of rows."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents(spark, data_dir).select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return interleaving.interleave(rows, "source", 8).select(
        "doc_id", "source", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def tokens_and_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of each text's token ids, and a digest of the text decoded from them."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    encoded = byte_bpe.encode(documents(spark, data_dir).select("doc_id", "text"), ranks).select("doc_id", "ids")
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a mixture in which no source is repeated more than twice and none is cut.

    A row for each time that a document is used, with its place in the mixture.
    """
    docs = documents(spark, data_dir).select("doc_id", "source", F.size(words(F.col("text"))).alias("n_words"))
    return temperature_mix.mix(docs, F.col("n_words"), max_epochs=2.0)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, distances from the language's usual distributions, and the verdict."""
    measured = quality_divergence.measure(documents(spark, data_dir).select("doc_id", "lang", "text")).drop("text").checkpoint()
    return quality_divergence.judge(measured).drop("character_shares", "common_word_shares")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labels."""
    held_out = F.expr("pmod(crc32(cast(doc_id as string)), 5) = 0")
    docs = documents(spark, data_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.train(docs.join(labels, "doc_id").select("text", "label"))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and whether it is the one that stays."""
    return grace_dedup.copy_groups(documents(spark, data_dir)).select(
        F.col("key").alias("doc_id"), F.col("keep_key").alias("keep_id"), "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def item_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_search.search(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the credentials in every document, and a digest of those that rules find."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    by_rule = F.filter("spans", lambda s: s["kind"] != secret_scan.LEARNED)
    return secret_scan.scan(documents(spark, data_dir)).select(
        "doc_id",
        of_kind(secret_scan.ASSIGNED).alias("n_assign"),
        of_kind(secret_scan.ACCESS_KEY).alias("n_access"),
        of_kind(secret_scan.HEX_KEY).alias("n_hex"),
        F.sha2(listed(by_rule), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
