"""Mines collocations: phrases whose words stand together more often than apart.

Only the longest windows are counted: each word with the words that follow it, padded with
empty ones.  ROLLUP over the word columns then sums them for every shorter phrase.  Windows
are cut before that where no frequent phrase can go on, which leaves few different ones.
Whether a phrase may be frequent is looked up in a bitmap of fixed size, filled from exact
counts of word windows by their hash; it may let a rare phrase pass, but never stops a
frequent one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climark.llm.columns import chunks, filled, utf8
from climark.llm.word_hashes import FOLDED_VALUES, mix, span_hashes

# The bitmap takes 16 MB, however large the collection is.
BITMAP_BITS = 27
# Windows whose hashes a task gathers before it counts them.
COUNTED_AT_ONCE = 3_000_000
BREAKS = np.isin(np.arange(256), [*b".,;:!?", *range(10, 14)])
SEPARATORS = BREAKS | np.isin(np.arange(256), [32, 9])
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[65:91] += 32


class Words:
    """The words of some documents: their bytes, and how many follow within the same piece."""

    def __init__(self, batch: pa.RecordBatch, longest: int):
        data, starts = utf8(batch.column("text"))
        inside, edge = ~SEPARATORS[data], np.zeros(len(data) + 1, bool)
        edge[starts] = True
        self.data = FOLDED[data]
        self.first = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate(([False], inside[:-1]))))
        self.last = np.flatnonzero(inside & (edge[1:] | ~np.concatenate((inside[1:], [False])))) + 1
        self.text = np.searchsorted(starts, self.first, side="right") - 1
        self.langs = filled(batch.column("lang")).dictionary_encode()
        piece = np.cumsum(BREAKS[data])[self.first] if len(data) else self.first
        new = np.ones(len(self.first) + 1, bool)
        new[1:-1] = (piece[1:] != piece[:-1]) | (self.text[1:] != self.text[:-1])
        ends = np.flatnonzero(new)
        self.room = np.minimum(ends[np.searchsorted(ends, np.arange(len(self.first)), side="right")] - np.arange(len(self.first)), longest) if len(self.first) else self.first
        self.hashes = span_hashes(FOLDED_VALUES[data], self.first, self.last) if len(data) else np.empty(0, np.uint64)
        names = utf8(self.langs.dictionary.cast(pa.string()))
        of_lang = span_hashes(FOLDED_VALUES[names[0]] + np.uint64(2), names[1][:-1], names[1][1:])
        self.salt = of_lang[self.langs.indices.to_numpy()[self.text]] if len(self.first) else self.hashes

    def keys(self, at: np.ndarray, size: int) -> np.ndarray:
        """Hash of the windows of ``size`` words at the given words, apart for each language."""
        return mix(span_hashes(self.hashes, at, at + size) + self.salt[at] * np.uint64(2 * size + 1))

    def extended(self, reach: np.ndarray, size: int) -> np.ndarray:
        """Words at which a phrase of ``size`` words may be frequent, as both shorter ones in it may be."""
        at = np.flatnonzero((reach >= size - 1) & (self.room >= size))
        return at if size == 1 else at[reach[at + 1] >= size - 1]

    def reach(self, bitmap: np.ndarray, known: int, longest: int) -> np.ndarray:
        """Words of the longest phrase that starts at each word and may be frequent.

        The bitmap tells it for phrases of up to ``known`` words.
        """
        reach = np.zeros(len(self.first), np.int8)
        for size in range(1, longest + 1):
            at = self.extended(reach, size)
            if size <= known:
                cells = (self.keys(at, size) >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)
                at = at[(bitmap[cells >> 3] >> (cells & 7).astype(np.uint8) & 1).astype(bool)]
            reach[at] = size
        return reach

    def phrases(self, at: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Phrases of the given sizes at the given words, each word followed by a space."""
        ends = np.cumsum(sizes, dtype=np.int64)
        words = np.repeat(at - (ends - sizes), sizes) + np.arange(sizes.sum())
        letters = self.last[words] - self.first[words] + 1
        word_ends = np.cumsum(letters)
        places = np.repeat(self.first[words] - (word_ends - letters), letters) + np.arange(letters.sum())
        text = np.append(self.data, np.uint8(32))[places]
        text[word_ends - 1] = 32
        offsets = np.concatenate(([0], np.append(0, word_ends)[ends])).astype(np.int32)
        return pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(text))


def _frequent(docs: DataFrame, sizes: range, bitmap: np.ndarray, least: int) -> np.ndarray:
    """Cells of all phrases of ``sizes`` words that occur at least ``least`` times.

    The bitmap holds those of all shorter phrases.
    """
    known = docs.sparkSession.sparkContext.broadcast(bitmap)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate(waiting), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["key", "n"])

        for batch in chunks(batches):
            words = Words(batch, sizes[-1])
            reach = words.reach(known.value, sizes[0] - 1, sizes[0] - 1)
            for size in sizes:
                at = words.extended(reach, size)
                waiting.append(words.keys(at, size))
                reach[at] = size
            if sum(map(len, waiting)) > COUNTED_AT_ONCE:
                yield counted()
                waiting.clear()
        if waiting:
            yield counted()

    frequent = docs.mapInArrow(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    cell = F.shiftrightunsigned("key", 64 - BITMAP_BITS) + 1
    blocks = frequent.groupBy(F.bitmap_bucket_number(cell).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("bits"))
    found = np.zeros(1 << (BITMAP_BITS - 3), np.uint8)
    for row in blocks.toLocalIterator():
        bits = np.frombuffer(row.bits, np.uint8)
        found[(row.block - 1) * len(bits) : row.block * len(bits)] = bits
    return found


def phrase_counts(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """Occurrences f of each phrase of up to ``longest`` words, if at least ``least``: lang, size, words, f.

    The phrase of no words (size 0) has the count of all words of its language.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    bitmap = np.zeros(1 << (BITMAP_BITS - 3), np.uint8)
    # Single words and pairs are counted in one pass over the texts.
    for sizes in (range(1, min(3, longest)), *(range(n, n + 1) for n in range(3, longest))):
        bitmap = bitmap | _frequent(docs, sizes, bitmap, least)
    known = docs.sparkSession.sparkContext.broadcast(bitmap)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words = Words(batch, longest)
            if not len(words.first):
                continue
            reach = words.reach(known.value, longest - 1, longest)
            keys = words.salt.copy()
            for size in range(1, longest + 1):
                at = np.flatnonzero(reach == size)
                keys[at] = words.keys(at, size)
            _, at, n = np.unique(keys, return_index=True, return_counts=True)
            lang = words.langs.dictionary.take(words.langs.indices.take(pa.array(words.text[at])))
            yield pa.RecordBatch.from_arrays([lang, words.phrases(at, reach[at]), pa.array(n)], names=["lang", "window", "n"])

    counted = docs.mapInArrow(windows, "lang string, window string, n bigint").groupBy("lang", "window").agg(F.sum("n").alias("n"))
    # Columns beyond a window's last word are padded with empty ones.
    columns = [f"w{i}" for i in range(1, longest + 1)]
    lead = [F.coalesce(F.get(F.split("window", " "), F.lit(i)), F.lit("")).alias(c) for i, c in enumerate(columns)]
    rolled = counted.select("lang", *lead, "n").rollup("lang", *columns).agg(F.sum("n").alias("f"), F.grouping_id().alias("rolled"))
    size = F.lit(longest) - F.bit_count("rolled")
    return (
        rolled.where("lang IS NOT NULL").withColumn("size", size.cast("int"))
        .withColumn("words", F.slice(F.array(*columns), F.lit(1), F.col("size")))
        .where((F.col("size") == 0) | ((F.col("f") >= least) & (F.element_at("words", -1) != "")))
        .select("lang", "size", "words", "f")
    )


def _phrase(words: Column) -> Column:
    return F.array_join(words, " ")


def mine_collocations(docs: DataFrame, folder: str, longest: int = 4, least: int = 30, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words in each language of ``docs`` (text, lang).

    A-Z count as a-z, and no phrase crosses one of ``.,;:!?`` or a line end.  A phrase that occurs
    a >= ``least`` times is cut in two; with l and r, the counts of the parts, it scores
    floor(2000000 a / (l + r)) at its weakest cut.  A phrase that mostly (80 %) occurs inside
    a longer one is left out.  Documents without a language count as ``und``, null texts as empty,
    and repeated rows each time.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score.  Counts are
    written to ``folder``, which all executors share.
    """
    phrase_counts(docs, longest, least).withColumn("phrase", _phrase(F.col("words"))).write.parquet(f"{folder}/phrases")
    counts = docs.sparkSession.read.parquet(f"{folder}/phrases")
    candidates = counts.where("size >= 2")

    inner = [(start, size) for size in range(2, longest) for start in range(1, longest - size + 2)]
    inside = F.explode(F.array_compact(F.array(*[
        F.when((F.col("size") > size) & (F.col("size") >= start + size - 1), _phrase(F.slice("words", start, size))) for start, size in inner
    ]))) if inner else F.explode(F.array().cast("array<string>"))
    around = candidates.select("lang", inside.alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    kept = candidates.join(around, ["lang", "phrase"], "left").where(
        "longer IS NULL OR CAST(longer AS DECIMAL(20,0)) * 100 < CAST(f AS DECIMAL(20,0)) * 80"
    )

    cuts = F.explode(F.transform(F.sequence(F.lit(1), F.col("size") - 1), lambda k: F.struct(
        k.alias("k"), _phrase(F.slice("words", F.lit(1), k)).alias("head"), _phrase(F.slice("words", k + 1, F.col("size") - k)).alias("tail"))))
    part = lambda name, f: counts.where("size BETWEEN 1 AND " + str(longest - 1)).select("lang", F.col("phrase").alias(name), F.col("f").alias(f))
    scored = (
        kept.select("lang", "phrase", F.col("f").alias("a"), cuts.alias("cut")).select("lang", "phrase", "a", "cut.*")
        .join(part("head", "l"), ["lang", "head"]).join(part("tail", "r"), ["lang", "tail"])
        .withColumn("score", F.expr("CAST(a AS DECIMAL(20,0)) * 2000000 div (CAST(l AS DECIMAL(20,0)) + r)"))
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= top)
    total = counts.where("size = 0").select("lang", F.col("f").alias("n"))
    return ranked.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
