"""Streaming jobs over the stored typed rows.

Every job reads the typed table as a file stream (files in arrival order),
cleans it with :func:`climark.streaming.cleaning.clean_stream` and keeps its
output and its progress under one root folder on shared storage:

- ``<root>/checkpoint``: offsets, commits and the de-duplication state;
  a restart resumes from here without losing or repeating a row;
- ``<root>/table``: the output, a Parquet file sink (clean rows, appended
  exactly once) or an :class:`~climark.streaming.sinks.UpsertLog` (summaries,
  changed groups replaced).

``trigger`` is ``"available_now"`` (process what has arrived, then stop:
a scheduled catch-up run) or a processing-time interval such as
``"1 minute"`` for a continuously running query.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from climark.schema import CLEAN, TYPED
from climark.streaming.cleaning import BATCH_CONF, BATCH_ROWS, clean_stream
from climark.streaming.sinks import UpsertLog
from climark.streaming.sources import read_stream

AVAILABLE_NOW = "available_now"


def _trigger(writer, trigger: str):
    if trigger == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def _start(spark: SparkSession, writer: DataStreamWriter, trigger: str) -> StreamingQuery:
    """Start a query that hands packed rows to Python in small batches; it keeps the settings it started with."""
    rows = spark.conf.get(BATCH_CONF)
    spark.conf.set(BATCH_CONF, BATCH_ROWS)
    try:
        return _trigger(writer, trigger).start()
    finally:
        spark.conf.set(BATCH_CONF, rows)


def start_clean(
    spark: SparkSession, source: str, root: str,
    trigger: str = AVAILABLE_NOW, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start appending clean rows of the typed table at ``source`` to ``<root>/table``."""
    rows = clean_stream(read_stream(spark, source, TYPED, max_files_per_trigger))
    writer = (
        rows.writeStream.format("parquet").outputMode("append")
        .option("path", f"{root}/table").option("checkpointLocation", f"{root}/checkpoint")
    )
    return _start(spark, writer, trigger)


def read_clean(spark: SparkSession, root: str) -> DataFrame:
    """The clean rows committed so far by :func:`start_clean`."""
    return spark.read.schema(CLEAN).parquet(f"{root}/table")


def start_summary(
    spark: SparkSession, source: str, root: str,
    summarise: Callable[[DataFrame], DataFrame], keys: Sequence[str],
    trigger: str = AVAILABLE_NOW, max_files_per_trigger: int | None = None,
) -> tuple[StreamingQuery, UpsertLog]:
    """Start keeping ``summarise(clean rows)`` current, one row per ``keys``.

    ``summarise`` is a batch summary function (a grouped aggregate and
    row-wise projections); it runs unchanged as a streaming aggregation
    whose exact decimal sums give the batch answer on any batch split.
    """
    clean = clean_stream(read_stream(spark, source, TYPED, max_files_per_trigger))
    summary = summarise(clean)
    log = UpsertLog(spark, f"{root}/table", keys, summary.schema)
    writer = (
        summary.writeStream.outputMode("update").foreachBatch(log.write_batch)
        .option("checkpointLocation", f"{root}/checkpoint")
    )
    return _start(spark, writer, trigger), log


def run_until_idle(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
