"""Token counts from a cache keyed by content and tokenizer digests."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.llm.common import stored, whole_text
from logscope.llm.tokenizing import encoder

CACHE_SCHEMA = "tokenizer string, content binary, n_tokens long"


def read_cache(spark: SparkSession, cache_dir: str) -> DataFrame:
    """The cached counts; a cache that doesn't exist yet is empty."""
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(cache_dir)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def count_tokens(docs: DataFrame, definition: str, cache_dir: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every document, one row per input row.

    ``definition`` is the JSON text of a tokenizer that keeps white space.
    Counts leave out added special tokens; nothing is cut off or padded.
    Contents without a count for this tokenizer are encoded once each, however
    many documents share them, and appended to the Parquet cache in
    ``cache_dir``. Content is compared byte by byte through its SHA-256, since
    any other normalisation could change a count. A null text counts as an
    empty one: 0 tokens. Repeated rows and null ids are counted like others; an
    empty table adds nothing to the cache. Other columns are ignored.
    """
    spark = docs.sparkSession
    version = hashlib.sha256(definition.encode()).hexdigest()

    @F.pandas_udf("long")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = encoder(definition, drops_spaces=False).encode
        for texts in batches:
            yield pd.Series([len(ids) // 4 for ids in encode(texts)], dtype="int64")

    content = F.unhex(F.sha2(whole_text(), 256))
    marked = stored(docs.select("doc_id", content.alias("content"),
                                F.octet_length(whole_text()).cast("long").alias("n_bytes")))
    known = read_cache(spark, cache_dir).where(F.col("tokenizer") == version).select("content", "n_tokens")
    # One document holds each missing content; copies of it are not encoded.
    holders = stored(marked.groupBy("content").agg(F.min("doc_id").alias("_holder"))
                     .join(known, "content", "left_anti").withColumnRenamed("content", "_content"))
    texts = docs.select("doc_id", whole_text().alias("_text"), content.alias("content"))
    misses = texts.join(holders.hint("shuffle_hash"), (F.col("content") == F.col("_content"))
                        & F.col("doc_id").eqNullSafe(F.col("_holder")), "left_semi")
    (misses.select(F.lit(version).alias("tokenizer"), "content", encoded("_text").alias("n_tokens"))
     .dropDuplicates(["content"]).write.mode("append").parquet(cache_dir))
    counts = (read_cache(spark, cache_dir).where(F.col("tokenizer") == version)
              .groupBy("content").agg(F.first("n_tokens").alias("n_tokens")))
    return marked.join(counts, "content").select("doc_id", "n_bytes", "n_tokens")
