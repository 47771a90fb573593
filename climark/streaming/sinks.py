"""Exactly-once sinks for streaming summaries.

A streaming aggregation in update mode emits, each micro-batch, the groups
that changed.  :class:`UpsertLog` stores each batch's changed rows once,
under the batch id, and reads the table as the latest row of every key, so
a station-year touched by late rows is replaced rather than added.  Each
batch costs only its changed rows; nothing rewrites the whole table.

A batch replayed after a restart finds its earlier committed attempt and
writes nothing; an attempt cut short never committed and is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from climark.plans import storage

BATCH_COLUMN = "_batch"


class UpsertLog:
    """A keyed table kept current from the update-mode output of a stream."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.schema = schema

    def _batch_dir(self, batch_id: int) -> str:
        return f"{self.root}/batch_id={batch_id:012d}"

    def write_batch(self, changed: DataFrame, batch_id: int) -> None:
        """Store one micro-batch's changed rows, once (``foreachBatch`` callback)."""
        d = self._batch_dir(batch_id)
        if storage.committed_attempt(self.spark, d) is not None:
            return
        (changed.withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("long"))
         .write.mode("errorifexists").parquet(f"{d}/attempt={uuid.uuid4().hex}"))

    def current(self) -> DataFrame:
        """The latest row of every key.

        One partial aggregate per key over the change log; a key changed in
        many batches is combined on the map side.
        """
        paths = [p for p in (storage.committed_attempt(self.spark, f"{self.root}/{n}") for n in storage.list_dirs(self.spark, self.root)
                             if n.startswith("batch_id=")) if p is not None]
        cols = self.schema.fieldNames()
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        log = self.spark.read.parquet(*paths)
        values = [c for c in cols if c not in self.keys]
        latest = log.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_row")
        )
        return latest.select(*[F.col(k) for k in self.keys], "_row.*").select(*cols)
