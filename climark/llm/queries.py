"""Named jobs over a folder of document tables (``documents``, ``pages``, ``labels``)."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climark.llm import byte_bpe, collocations, line_dedup, packing, page_text, quality_rules, repeated_passages, secret_scan, similar_documents, surrogates, token_counts
from climark.session import new_run_dir

# Longest document, in tokens, that a model with a short context takes whole.
SHORT_CONTEXT = 512


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The stored documents."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text decoded from them."""
    return byte_bpe.round_trip_digests(documents(spark, folder), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size and token count of every document, and whether it is too long for a short context."""
    cache = f"{new_run_dir(spark, 'token_counts')}/cache"
    counts = token_counts.count_tokens(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"), cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > SHORT_CONTEXT)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into training sequences of 2048 tokens, with a checksum of each piece."""
    return packing.packed_pieces(documents(spark, folder), tokenizer_file("word_bpe_49k.json"))


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines each document loses because an earlier one holds them, and a digest of what is left."""
    docs = documents(spark, folder).select("doc_id", "text")
    kept = line_dedup.drop_shared_lines(docs, new_run_dir(spark, "line_dedup"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the base limits and the learned rules keep it."""
    docs = documents(spark, folder)
    rules = quality_rules.learn_rules(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    judged = quality_rules.judge_documents(docs, rules)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", (~F.col("base_failed") & F.col("wanted")).alias("kept"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words each document loses because 20 of them in a row stand earlier, and a digest of the rest."""
    kept = repeated_passages.drop_repeated_passages(documents(spark, folder))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles, over any chain of links."""
    return similar_documents.group_similar(documents(spark, folder), size=4, percent=85)


def documents_without_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with personal data and secrets replaced by surrogates, and how many it had.

    The key is drawn for each run, so nobody can recompute the surrogates later.
    """
    return surrogates.replace_private_data(documents(spark, folder).select("doc_id", "text"), secrets.token_hex(16))


def web_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every stored web page."""
    return page_text.extract_text(spark.read.parquet(f"{folder}/pages.parquet"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language in the documents."""
    return collocations.mine_collocations(documents(spark, folder), new_run_dir(spark, "collocations"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets by their form in every document, counted and digested, and all spans with the linked parts."""
    found = secret_scan.find_secrets(documents(spark, folder), new_run_dir(spark, "secret_scan"))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kinds = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    counts = [F.size(of_kinds(kind)).cast("bigint").alias(f"n_{kind}") for kind in secret_scan.SECRETS]
    return found.select("doc_id", *counts, F.sha2(text(of_kinds(*secret_scan.SECRETS)), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"))
