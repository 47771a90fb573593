"""Reversible removal of lines that several documents share.

An index on shared storage keeps exact reference counts of lines and, in shards,
cuckoo filters of the lines that more than one document holds.  Documents can be
added to it and taken out again.  Cleaning asks the filters first, so the many
lines that one document alone holds never reach a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from climark.llm.columns import chunks
from climark.llm.cuckoo import CuckooFilter
from climark.plans.storage import VersionedTable, list_dirs

WHITE_SPACE = " \t\n\x0b\x0c\r"
# Filters up to this size go to every task; with larger ones, all lines are joined with the counts.
FILTER_BYTES = 64 << 20


def lines_of(text: str) -> Column:
    """The lines of a text column; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def keyed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per line of at least ``min_chars`` characters after trimming.

    Columns: doc_id, line_no and a 128-bit key (a, b) of the trimmed line with A-Z lower-cased.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            counts, numbers, keys = [], [], []
            for text in part.column("text").to_pylist():
                before = len(numbers)
                for number, line in enumerate((text or "").split("\n")):
                    line = line.strip(WHITE_SPACE)
                    if len(line) >= min_chars:
                        numbers.append(number)
                        keys.append(xxh3_128_digest(line.encode().lower()))  # of bytes, only A-Z have a lower case
                counts.append(len(numbers) - before)
            ids = part.column("doc_id").take(pa.array(np.repeat(np.arange(len(counts)), counts)))
            halves = np.frombuffer(b"".join(keys), np.int64).reshape(-1, 2)
            columns = [ids, pa.array(numbers, pa.int32()), pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "line_no", "a", "b"])

    return docs.select("doc_id", "text").mapInArrow(split, "doc_id bigint, line_no int, a bigint, b bigint")


class LineIndex:
    """Reference counts of lines over a changing set of documents, under ``root`` on shared storage.

    ``insert`` takes documents (doc_id, text) not yet in the index, ``delete`` takes
    their ids, and ``clean`` removes lines from documents by the present counts.
    """

    def __init__(self, spark: SparkSession, root: str, min_chars: int = 10):
        self.spark, self.root, self.min_chars = spark, root.rstrip("/"), min_chars
        self._counts = VersionedTable(spark, f"{self.root}/counts")
        self._filters = VersionedTable(spark, f"{self.root}/filters")

    def insert(self, docs: DataFrame) -> None:
        """Add documents: their lines are stored, counted, and newly shared ones put into the filters."""
        batch = f"{self.root}/lines/batch={len(list_dirs(self.spark, f'{self.root}/lines')):06d}"
        keyed_lines(docs, self.min_chars).write.parquet(batch)
        counts = self._count(self.spark.read.parquet(batch))
        if not self._counts.versions():
            self._update(counts, counts.where("first < last").select("a", F.lit(1).alias("change")))
            return
        old = self._counts.read()
        total = old.unionByName(counts).groupBy("a", "b").agg(F.sum("refs").alias("refs"), F.min("first").alias("first"), F.max("last").alias("last"))
        before = old.where("first < last").select("a", "b", F.lit(True).alias("old"))
        self._update(total, total.where("first < last").join(before, ["a", "b"], "left_anti").select("a", F.lit(1).alias("change")))

    def delete(self, doc_ids: DataFrame) -> None:
        """Take documents (doc_id) out again: counts fall, and lines no longer shared leave the filters."""
        gone = doc_ids.select("doc_id").distinct()
        number = len(list_dirs(self.spark, f"{self.root}/lines"))
        stored = self._lines()
        touched = stored.join(gone, "doc_id", "left_semi").select("a", "b").distinct()
        gone.write.parquet(f"{self.root}/gone/batch={number:06d}")
        recounted = self._count(self._lines().join(touched, ["a", "b"], "left_semi"))
        old = self._counts.read()
        total = old.join(touched, ["a", "b"], "left_anti").unionByName(recounted)
        shared = recounted.where("first < last").select("a", "b")
        unshared = old.where("first < last").join(touched, ["a", "b"], "left_semi").join(shared, ["a", "b"], "left_anti")
        self._update(total, unshared.select("a", F.lit(-1).alias("change")))

    def clean(self, docs: DataFrame) -> DataFrame:
        """Remove shared lines of ``docs`` (doc_id, text, ...) except in the smallest doc_id that holds each.

        A null text counts as an empty one.  Returns the input's columns with the
        remaining lines in ``text``, and n_lines and n_dropped.  Rows that repeat a
        doc_id are copies of one document and treated alike.
        """
        lines = self._probe(keyed_lines(docs, self.min_chars))
        shared = self._counts.read().where("first < last").select("a", "b", "first")
        dropped = lines.join(shared, ["a", "b"]).where("doc_id > first")
        dropped = dropped.groupBy("doc_id").agg(F.collect_set("line_no").alias("dropped"))
        # The input's columns travel in one, so none of them can clash with those added here.
        columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
        kept = docs.select("doc_id", F.struct(*columns).alias("row")).join(dropped, "doc_id", "left").withColumn("lines", lines_of("row.text"))
        numbers = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.coalesce("dropped", F.array().cast("array<int>")))
        # The lines are bound to a variable once: a plain reference would split the text again for every line.
        text = F.transform(F.array("lines"), lambda all_lines: F.array_join(F.transform(numbers, lambda i: F.get(all_lines, i)), "\n"))[0]
        return kept.select(
            *[text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in columns],
            F.size("lines").cast("bigint").alias("n_lines"), F.coalesce(F.size("dropped"), F.lit(0)).cast("bigint").alias("n_dropped"),
        )

    def _lines(self) -> DataFrame:
        """Stored lines of documents not taken out since."""
        lines = self.spark.read.parquet(f"{self.root}/lines")
        if not list_dirs(self.spark, f"{self.root}/gone"):
            return lines
        gone = self.spark.read.parquet(f"{self.root}/gone").groupBy("doc_id").agg(F.max("batch").alias("until"))
        return lines.join(gone, "doc_id", "left").where("until IS NULL OR batch >= until").drop("until")

    @staticmethod
    def _count(lines: DataFrame) -> DataFrame:
        return lines.groupBy("a", "b").agg(F.count("*").alias("refs"), F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))

    def _update(self, counts: DataFrame, changes: DataFrame) -> None:
        """Publish new counts, and filters in which keys were inserted (1) or removed (-1)."""

        def change(keys: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
            shard = CuckooFilter(filters["data"].iloc[0] if len(filters) else None)
            shard.remove(keys["a"][keys["change"] < 0].to_numpy(np.int64))
            shard.insert(keys["a"][keys["change"] > 0].to_numpy(np.int64))
            number = (keys if len(keys) else filters)["shard"].iloc[0]
            return pd.DataFrame({"shard": [number], "data": [shard.to_bytes()]})

        shard = F.shiftrightunsigned("a", 58).cast("int").alias("shard")
        keys = changes.select(shard, "a", "change").groupBy("shard")
        schema = "shard int, data binary"
        old = self._filters.read() if self._filters.versions() else self.spark.createDataFrame([], schema)
        self._filters.write(keys.cogroup(old.groupBy("shard")).applyInPandas(change, schema))
        self._counts.write(counts)

    def _probe(self, lines: DataFrame) -> DataFrame:
        """Lines that may be shared: all that are, and a few others."""
        filters = self._filters.read()
        if (filters.agg(F.sum(F.octet_length("data"))).first()[0] or 0) > FILTER_BYTES:
            return lines
        shards = self.spark.sparkContext.broadcast({row.shard: row.data for row in filters.collect()})

        def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            loaded = {shard: CuckooFilter(bytes(data)) for shard, data in shards.value.items()}
            for batch in batches:
                keys = batch.column("a").to_numpy()
                home = (keys.view(np.uint64) >> np.uint64(58)).astype(np.int64)
                found = np.zeros(len(keys), bool)
                for shard in np.unique(home).tolist():
                    if shard in loaded:
                        here = home == shard
                        found[here] = loaded[shard].contains(keys[here])
                yield batch.filter(pa.array(found))

        return lines.mapInArrow(probe, lines.schema)


def drop_shared_lines(docs: DataFrame, root: str, min_chars: int = 10) -> DataFrame:
    """Put ``docs`` into a new line index under ``root`` and clean them by it."""
    index = LineIndex(docs.sparkSession, root, min_chars)
    index.insert(docs)
    return index.clean(docs)
