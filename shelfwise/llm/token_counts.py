"""Token counts of texts, kept in a cache by digest.

The cache is a table of (tokenizer, digest, n_tokens). A text is looked up by
the digest of its content and that of the tokenizer file, so a count is reused
for every copy of a text and in every later run, and never after the tokenizer
changed. Only distinct texts that the cache lacks are encoded.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import materialise

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"


def counter(name: str, data: bytes) -> Callable[[list[str]], list[int]]:
    """Counts tokens with the library that the tokenizer file belongs to,
    without begin, end or added special tokens, truncation or padding."""
    if name.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=data)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
    import tokenizers

    model = tokenizers.Tokenizer.from_str(data.decode("utf-8"))
    model.no_truncation()
    model.no_padding()
    return lambda texts: [len(model.encode(t, add_special_tokens=False).ids) for t in texts]


def _cached(spark: SparkSession, cache_dir: str, version: str) -> DataFrame:
    """Counts of one tokenizer version, one row per digest: a run that was
    repeated after a failure may have appended some twice."""
    try:
        rows = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir)
    except AnalysisException:  # nothing has been cached yet
        rows = spark.createDataFrame([], CACHE_SCHEMA)
    return rows.where(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(
    docs: DataFrame, tokenizer_file: str, cache_dir: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id_col, n_bytes, n_tokens) of every row's whole text.

    Content is normalised only so far that no tokenizer can tell the
    difference: a null text is the empty text. `cache_dir` may be missing or
    hold counts of earlier runs; new counts are appended to it. Null and
    repeated ids are allowed.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, "rb") as f:
        data = f.read()
    version = hashlib.sha256(data).hexdigest()
    shared = spark.sparkContext.broadcast(data)
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"))
    keys = materialise(keyed.select("id", "digest", F.octet_length("text").cast("long").alias("n_bytes")), "digests")

    # One row stands for all copies of a text, so only its text is moved.
    missing = keys.groupBy("digest").agg(F.min("id").alias("id")).join(_cached(spark, cache_dir, version), "digest", "left_anti")
    same_row = missing.select(F.col("digest").alias("_digest"), F.col("id").alias("_id")).hint("shuffle_hash")
    texts = keyed.join(same_row, (F.col("digest") == F.col("_digest")) & F.col("id").eqNullSafe(F.col("_id")), "left_semi")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = counter(tokenizer_file, shared.value)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at : at + 256]
                yield pd.DataFrame({"tokenizer": version, "digest": part["digest"], "n_tokens": count(part["text"].to_list())})

    texts.select("digest", "text").mapInPandas(encode, CACHE_SCHEMA).write.mode("append").parquet(cache_dir)
    return keys.join(_cached(spark, cache_dir, version), "digest").select(F.col("id").alias(id_col), "n_bytes", "n_tokens")
