"""Removal of passages that stand earlier in a collection, word by word.

A passage is a window of consecutive words.  A count-min sketch of all windows,
merged from the partitions' own sketches, never counts too few, so a window that it
counts once is unique and needs no shuffle.  Only the others are grouped exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climark.llm.columns import chunks
from climark.llm.word_hashes import mix, window_hashes, word_hashes

# The sketch has two rows of cells, each cut into blocks that are merged apart.
ROWS = 2
BLOCK_BITS = 21
# Cells in a row for each window, as far as the largest sketch allows.
CELLS_PER_WINDOW = 2
LARGEST_ROW_BITS = 28
BYTES_PER_WORD = 7
# Windows that a task gathers before it sends their cells on.
SKETCHED_WINDOWS = 1_500_000
# Text bytes hashed at once: two tasks share an executor with their sketches.
HASHED_BYTES = 2 << 20
TO_SPACE = dict.fromkeys(range(9, 14), " ")


def _cells(hashes: np.ndarray, row: int, bits: int) -> np.ndarray:
    return (mix(hashes + np.uint64(row)) >> np.uint64(64 - bits)).astype(np.int64)


def _pack(places: np.ndarray) -> bytes:
    """Ascending numbers as compressed distances, equal bytes of all of them side by side."""
    planes = np.diff(places, prepend=0).astype("<u4").view(np.uint8).reshape(-1, 4).T
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 4 * count, "zstd", asbytes=True), np.uint8).reshape(4, count)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u4")[:, 0], dtype=np.int64)


def row_bits(text_bytes: int) -> int:
    """Size of a sketch row, as a power of two, for a collection of so many bytes."""
    windows = CELLS_PER_WINDOW * text_bytes // BYTES_PER_WORD
    return min(max(windows.bit_length(), BLOCK_BITS), LARGEST_ROW_BITS)


def repeated_cells(docs: DataFrame, size: int, bits: int) -> np.ndarray:
    """Bitmaps of the sketch cells that count two windows or more: two rows of 2**bits bits."""

    def packed(hashes: np.ndarray) -> Iterator[pa.RecordBatch]:
        for row in range(ROWS):
            cells, counts = np.unique(_cells(hashes, row, bits), return_counts=True)
            blocks, firsts = np.unique(cells >> BLOCK_BITS, return_index=True)
            places = (cells & ((1 << BLOCK_BITS) - 1)) << 1 | (counts > 1)
            parts = [_pack(p) for p in np.split(places, firsts[1:])]
            columns = [np.full(len(blocks), row, np.int32), blocks.astype(np.int32), np.diff(np.append(firsts, len(cells)))]
            if len(cells):
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(parts, pa.binary())], names=["row", "block", "cells", "packed"])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        for part in chunks(batches, limit=HASHED_BYTES):
            waiting.append(window_hashes(*word_hashes(part.column("text")), size)[0])
            if sum(map(len, waiting)) > SKETCHED_WINDOWS:  # the denser the cells, the smaller they pack
                yield from packed(np.concatenate(waiting))
                waiting = []
        if waiting:
            yield from packed(np.concatenate(waiting))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def bitmap(key: tuple[int, int], twice: np.ndarray) -> pa.RecordBatch:
            columns = [pa.array([key[0]], pa.int32()), pa.array([key[1]], pa.int32()), pa.array([np.packbits(twice).tobytes()], pa.binary())]
            return pa.RecordBatch.from_arrays(columns, names=["row", "block", "bitmap"])

        current, once, twice = None, None, None
        for batch in batches:
            for row, block, cells, packed in zip(*(c.to_pylist() for c in batch.columns)):
                if (row, block) != current:
                    if current:
                        yield bitmap(current, twice)
                    current, once, twice = (row, block), np.zeros(1 << BLOCK_BITS, bool), np.zeros(1 << BLOCK_BITS, bool)
                places = _unpack(packed, cells)
                cell = places >> 1
                twice[cell] |= once[cell] | (places & 1).astype(bool)
                once[cell] = True
        if current:
            yield bitmap(current, twice)

    parts = docs.select("text").mapInArrow(sketch, "row int, block int, cells bigint, packed binary")
    merged = parts.repartition("row", "block").sortWithinPartitions("row", "block").mapInArrow(merge, "row int, block int, bitmap binary")
    rows = np.zeros((ROWS, 1 << (bits - 3)), np.uint8)
    for part in merged.toLocalIterator():
        rows[part.row, part.block << (BLOCK_BITS - 3) : (part.block + 1) << (BLOCK_BITS - 3)] = np.frombuffer(part.bitmap, np.uint8)
    return rows


def later_windows(docs: DataFrame, size: int) -> DataFrame:
    """Windows whose words also start earlier, as runs: doc_id, first (word number) and run (windows).

    Earlier means in a smaller doc_id, or before in the same document.
    """
    spark = docs.sparkSession
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = row_bits(text_bytes)
    sketch = spark.sparkContext.broadcast(repeated_cells(docs, size, bits))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, limit=HASHED_BYTES):
            words, starts = word_hashes(part.column("text"))
            hashes, first = window_hashes(words, starts, size)
            kept = np.arange(len(hashes))
            for row, bitmap in enumerate(sketch.value):
                cells = _cells(hashes[kept], row, bits)
                kept = kept[(bitmap[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1).astype(bool)]
            hashes, first = hashes[kept], first[kept]
            text = np.searchsorted(starts, first, side="right") - 1
            docs_of = part.column("doc_id").to_numpy()[text]
            first = first - starts[text]
            # Of windows that are equal within this part only the earliest can be the first of all.
            order = np.lexsort((first, docs_of, hashes))
            new = np.append(True, hashes[order[1:]] != hashes[order[:-1]])[: len(order)]
            leader = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
            again = np.zeros(len(order), bool)
            again[order] = (docs_of[order] != docs_of[leader]) | (first[order] != first[leader])
            known = np.flatnonzero(again)
            breaks = np.flatnonzero((np.diff(first[known]) != 1) | (np.diff(text[known]) != 0)) + 1
            heads = known[np.concatenate(([0], breaks))] if len(known) else known
            runs = np.diff(np.concatenate(([0], breaks, [len(known)]))) if len(known) else known
            open_ = np.flatnonzero(~again)
            # Three numbers a row, as few bytes as a shuffle can do with: the hash, the document, and a
            # second hash over the word number; runs known already have their length and a negative number.
            check = (mix(hashes[open_] ^ words[starts[text[open_]] + first[open_]]) >> np.uint64(49)).astype(np.int64)
            spread = (hashes[heads] >> np.uint64(32) << np.uint64(32)).view(np.int64)
            columns = [
                np.concatenate((hashes[open_].view(np.int64), spread | runs)),
                np.concatenate((docs_of[open_], docs_of[heads])),
                np.concatenate((check << 32 | first[open_], -1 - first[heads])),
            ]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["hash", "doc_id", "place"])

    found = docs.select("doc_id", "text").mapInArrow(candidates, "hash bigint, doc_id bigint, place bigint")
    low = lambda column: F.col(column).bitwiseAND(0xFFFFFFFF).cast("int")
    known = F.col("place") < 0
    split = found.repartition("hash").select(
        "hash", "doc_id", known.alias("known"), F.shiftright("place", 32).alias("check"), F.when(known, -1 - F.col("place")).otherwise(low("place")).cast("int").alias("first")
    )
    numbered = split.withColumn("number", F.dense_rank().over(Window.partitionBy("hash", "known", "check").orderBy("doc_id", "first")))
    return numbered.where("known OR number > 1").select("doc_id", "first", F.when(F.col("known"), low("hash")).otherwise(1).alias("run"))


def drop_repeated_passages(docs: DataFrame, size: int = 20) -> DataFrame:
    """Remove every word covered by a window of ``size`` words that also starts earlier.

    Takes doc_id and text; windows are judged on the whole input, not on what is left.
    Returns doc_id, n_words, n_removed and ``text``, the remaining words joined by one
    space.  A null text has no words.  Rows that repeat a doc_id count as one document,
    and so do rows without one, which comes before all others.
    """
    no_id = F.lit(-(1 << 63))
    docs = docs.select(F.coalesce("doc_id", no_id).alias("doc_id"), "text")
    later = later_windows(docs, size).groupBy("doc_id").agg(F.collect_list(F.col("first") * (1 << 32) + F.col("run")).alias("runs"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, texts = [], [], []
            runs = batch.column("runs")
            for i, text in enumerate(batch.column("text").to_pylist()):
                words = (text or "").translate(TO_SPACE).split(" ")
                words = [w for w in words if w]
                counts.append(len(words))
                if runs[i].is_valid:
                    first, run = np.divmod(runs[i].values.to_numpy(), 1 << 32)
                    ends = np.minimum(np.stack((first, first + run + size - 1)), len(words))
                    change = np.subtract(*(np.bincount(x, minlength=len(words) + 1) for x in ends))
                    words = [words[k] for k in np.flatnonzero(np.cumsum(change)[: len(words)] == 0).tolist()]
                removed.append(counts[-1] - len(words))
                texts.append(" ".join(words))
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_removed", "text"])

    joined = docs.select("doc_id", "text").join(later, "doc_id", "left")
    cleaned = joined.mapInArrow(remove, "doc_id bigint, n_words bigint, n_removed bigint, text string")
    return cleaned.withColumn("doc_id", F.nullif("doc_id", no_id))
