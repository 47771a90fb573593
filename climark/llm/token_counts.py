"""Token counts of documents, kept in a cache by content digest."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climark.llm.columns import chunks
from climark.llm.word_cache import tokenizer
from climark.plans.storage import exists

CACHE_SCHEMA = "content binary, tokenizer string, n_tokens bigint"


def tokenizer_version(path: str) -> str:
    """Digest of a tokenizer's file: counts made with another version are never reused."""
    with open(path, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str) -> DataFrame:
    """Number of tokens of every whole text of ``docs`` (doc_id, text).

    ``cache_path`` is a Parquet table on shared storage, made when absent.  Texts are
    looked up by the digest of their content (a null text counts as an empty one) and of
    the tokenizer's file.  Only distinct texts not found there are encoded, and their
    counts are appended.  Returns doc_id, n_bytes and n_tokens, one row per input row.
    """
    spark = docs.sparkSession
    version = tokenizer_version(tokenizer_path)
    text = F.coalesce("text", F.lit(""))
    content = F.unhex(F.sha2(text, 256))

    def cached() -> DataFrame:
        rows = spark.read.schema(CACHE_SCHEMA).parquet(cache_path).where(F.col("tokenizer") == version)
        return rows.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))  # two runs may have added a text

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(tokenizer_path)
        for part in chunks(batches):
            counts = [len(ids) // 4 for ids in encoder.encode(part.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([part.column("content"), pa.array(counts, pa.int64())], names=["content", "n_tokens"])

    texts = docs.select(content.alias("content"), text.alias("text"))
    if exists(spark, cache_path):
        texts = texts.join(cached(), "content", "left_anti")
    misses = texts.groupBy("content").agg(F.first("text").alias("text"))
    counted = misses.mapInArrow(count, "content binary, n_tokens bigint")
    counted.select("content", F.lit(version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache_path)

    keyed = docs.select("doc_id", F.octet_length(text).cast("bigint").alias("n_bytes"), content.alias("content"))
    return keyed.join(cached(), "content").select("doc_id", "n_bytes", "n_tokens")
