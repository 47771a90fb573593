"""Packing of documents into token sequences of one length, similar documents side by side."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climark.llm.columns import chunks, filled
from climark.llm.hilbert import hilbert_key
from climark.llm.word_cache import tokenizer
from climark.session import new_run_dir

DIMENSIONS, BITS = 4, 15
# Documents' mean projections lie within a few tenths of zero; this spreads them over the cube.
SPREAD = 4.0


def curve_keys(ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Hilbert key of each document's hashed token vector, projected to few dimensions."""
    directions = np.random.default_rng(11).standard_normal((DIMENSIONS, 1 << 16), np.float32)
    starts, hashed = np.cumsum(counts) - counts, (ids & 0xFFFF).astype(np.int64)
    means = np.stack([np.add.reduceat(direction.take(hashed), starts) for direction in directions], axis=1) / counts[:, None]
    return hilbert_key(((np.tanh(SPREAD * means) + 1) / 2 * ((1 << BITS) - 1)).astype(np.int64), BITS)


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack all of ``docs`` (doc_id, text) into sequences of ``length`` tokens.

    Each document is its token ids and ``end_id`` (a null or empty text: that id alone).
    Documents are laid end to end in the order of a Hilbert curve through their projected
    token vectors, so a sequence holds neighbours, and the line is cut every ``length``
    tokens: only the last sequence may be short.  Rows that repeat a doc_id are packed
    as documents of their own.  Returns one row per piece of a document: doc_id, start,
    length, ids (packed little-endian unsigned 32-bit), doc_tokens, sequence_id and offset.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "packing")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(tokenizer_path)
        end = end_id.to_bytes(4, "little")
        for part in chunks(batches):
            texts = [ids + end for ids in encoder.encode(filled(part.column("text")).to_pylist())]
            counts = np.fromiter(map(len, texts), np.int64, len(texts)) // 4
            ids = np.frombuffer(b"".join(texts), "<u4")
            packed = [pa.compress(text, "zstd", asbytes=True) for text in texts]
            columns = [part.column("row"), part.column("doc_id"), pa.array(counts), pa.array(curve_keys(ids, counts)), pa.array(packed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "doc_id", "doc_tokens", "curve", "packed"])

    def lay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            counts = batch.column("doc_tokens").to_numpy()
            ends = before + np.cumsum(counts)
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("range"), pa.array(ends - counts), pa.array(ends)], names=["row", "range", "first", "last"])
            before = int(ends[-1]) if len(ends) else before

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, tokens, packed, at in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "doc_tokens", "packed", "position"))):
                ids = pa.decompress(packed, 4 * tokens, "zstd", asbytes=True)
                start = 0
                while start < tokens:
                    sequence, offset = divmod(at + start, length)
                    size = min(length - offset, tokens - start)
                    rows.append((doc, start, size, ids[4 * start : 4 * (start + size)], tokens, sequence, offset))
                    start += size
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 7, kinds)], names=names)

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    numbered.mapInArrow(encode, "row bigint, doc_id bigint, doc_tokens bigint, curve bigint, packed binary").write.parquet(f"{run}/tokens")
    tokens = spark.read.parquet(f"{run}/tokens")

    ordered = tokens.select("row", "curve", "doc_tokens").repartitionByRange("curve", "row").sortWithinPartitions("curve", "row")
    ordered = ordered.select("row", "doc_tokens", F.spark_partition_id().alias("range"))
    ordered.mapInArrow(lay, "row bigint, range int, first bigint, last bigint").write.parquet(f"{run}/order")
    order = spark.read.parquet(f"{run}/order")
    # One row per range partition: small however many documents there are.
    ranges = order.groupBy("range").agg(F.max("last").alias("size"))
    before = F.sum("size").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranges.select("range", F.coalesce(before, F.lit(0)).alias("before"))
    placed = order.join(F.broadcast(ranges), "range").select("row", (F.col("before") + F.col("first")).alias("position"))

    schema = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    return tokens.drop("curve").join(placed, "row").mapInArrow(cut, schema)


def packed_pieces(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """The layout of packed documents with a checksum of each piece's ids in place of the ids."""
    pieces = pack_documents(docs, tokenizer_path)
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
