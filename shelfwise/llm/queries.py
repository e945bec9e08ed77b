"""Runnable corpus queries: each takes a SparkSession and the folder that holds
the tables (`<root>/<table>.parquet`) and covers the whole table.

Tokenizer files are looked up in the folder named by TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (
    bpe, decontaminate, filter_audit, language, licences, line_dedup, nearest, secrets, simhash, token_counts, toxicity,
)
from shelfwise.session import fresh_work_dir

TOKEN_LIMIT = 4096


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document."""
    return secrets.secret_report(table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, among all others."""
    return nearest.nearest(table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def new_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that an earlier one has."""
    return line_dedup.drop_repeated_lines(table(spark, root, "documents"))


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded and decoded."""
    return bpe.round_trip_digests(table(spark, root, "documents"), tokenizer("word_bpe_49k.json"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it is too long
    for one context. Starts from an empty cache."""
    cache = fresh_work_dir(spark, "token_cache")
    counts = token_counts.count_tokens(table(spark, root, "documents"), tokenizer("piece_bpe_32k.model"), cache)
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def leaked_test_items(spark: SparkSession, root: str) -> DataFrame:
    """Test items found in documents."""
    return decontaminate.leaked_items(table(spark, root, "documents"), table(spark, root, "benchmark"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies among all documents."""
    found = simhash.near_duplicates(table(spark, root, "documents"), shingle=4, max_bits=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document."""
    return language.predicted_languages(table(spark, root, "documents"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document."""
    return toxicity.toxicity_scores(table(spark, root, "documents"), table(spark, root, "labels"))


def licence_wording(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licences.licence_report(table(spark, root, "documents"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five quality filters remove, in every order."""
    return filter_audit.filter_steps(table(spark, root, "documents"), table(spark, root, "labels"))
