"""Quality filter: text statistics judged by a decision list learned from labelled documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climark.llm.decision_list import Rule, learn, verdict

# Labelled documents that the rules are learned from, at most.
LABELLED_DOCUMENTS = 20_000
BLANKS = r"[\x20\x09-\x0D]"
LEAST_WORDS = 50

STATISTICS = ("n_words", "word_length", "symbol_share", "capital_share", "mark_share", "dup_line_share", "repeat_share")


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often a lambda in ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def _count(text: Column, characters: str) -> Column:
    """Number of characters of a class, given as the inside of a bracket expression."""
    return F.char_length(F.regexp_replace(text, f"[^{characters}]++", "")).cast("bigint")


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that the text has twice or more."""

    def repeated(s: Column) -> Column:
        same = lambda x, i: F.coalesce(x["hash"] == F.get(s, i)["hash"], F.lit(False))
        twice = F.filter(s, lambda x, i: same(x, i - 1) | same(x, i + 1))
        places = F.transform(twice, lambda x: F.array(*(x["at"] + k for k in range(3))))
        return F.size(F.array_distinct(F.flatten(places)))

    def covered(hashes: Column) -> Column:
        windows = F.arrays_zip(hashes.alias("hash"), F.sequence(F.lit(0), F.size(hashes) - 1).alias("at"))
        windows = windows.cast("array<struct<hash: bigint, at: int>>")
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_bound(F.sort_array(windows), repeated))

    def hashed(w: Column) -> Column:
        hashes = F.transform(F.slice(w, F.lit(1), F.size(w) - 2), lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))
        return F.when(F.size(w) < 4, 0).otherwise(_bound(hashes, covered))

    return _bound(words, hashed).cast("bigint")


def text_statistics(docs: DataFrame) -> DataFrame:
    """Statistics of every whole text of ``docs`` (doc_id, text); a null text has no words.

    Counts: n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines with a
    word, equal to an earlier line), n_repeat_words (words in three-word windows that occur
    again).  Shares of them feed the learned rules.  They are added to the input's columns and
    replace columns of the same name.  One row per input row.
    """
    docs = docs.drop(*STATISTICS, "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, f"{BLANKS}+", -1), lambda w: w != "")
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.select(
        *docs.columns,
        F.size(words).cast("bigint").alias("n_words"),
        _count(text, r"\x20\x09-\x0D").alias("_blanks"),
        F.char_length(text).cast("bigint").alias("_chars"),
        _count(text, r"#*$%&|<>").alias("n_symbols"),
        _count(text, r"\p{Lu}").alias("_capitals"),
        _count(text, r"!?").alias("_marks"),
        _bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        _bound(lines, F.size).cast("bigint").alias("_lines"),
        _repeated_words(words).alias("n_repeat_words"),
    ).withColumn("word_chars", F.col("_chars") - F.col("_blanks"))
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return counted.withColumns(
        {
            "word_length": share("word_chars", "n_words"),
            "symbol_share": share("n_symbols", "word_chars"),
            "capital_share": share("_capitals", "word_chars"),
            "mark_share": share("_marks", "word_chars"),
            "dup_line_share": share("n_dup_lines", "_lines"),
            "repeat_share": share("n_repeat_words", "n_words"),
        }
    ).drop("_blanks", "_chars", "_capitals", "_marks", "_lines")


def learn_rules(docs: DataFrame, labels: DataFrame, most: int = LABELLED_DOCUMENTS) -> list[Rule]:
    """Rules for unwanted documents from ``labels`` (doc_id, quality: 1 good, 0 not).

    At most ``most`` labelled documents are used, in the order of a hash of their ids.
    Without usable labels there are no rules.
    """
    labelled = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sample = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = text_statistics(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id", "left_semi")).join(F.broadcast(sample), "doc_id")
    rows = rows.select("quality", *STATISTICS).collect()
    table = np.array(rows, float).reshape(-1, 1 + len(STATISTICS))
    table = table[np.lexsort(table.T)]  # the order in which tasks finish must not matter
    return learn({name: table[:, i + 1] for i, name in enumerate(STATISTICS)}, table[:, 0] == 0)


def judge_documents(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Statistics of each document with ``base_failed`` (too short, or mostly repeated words) and the rules' ``wanted``."""
    base = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return text_statistics(docs).withColumns({"base_failed": base, "wanted": verdict(rules)})
