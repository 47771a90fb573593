"""Continuous load of delivered lines as they arrive.

``daily_lines`` is read as a file stream; the delivery log and the stored typed rows are
static.  Each micro-batch, in ``foreachBatch``:

1. lands its lines once under ``<root>/landing/batch_id=N``, a folder for each file in it (a
   replayed batch finds its committed attempt and lands nothing);
2. adds the batch's line counts to those of earlier batches, so that a file is looked at
   again only when it may be complete;
3. parses the complete files, judges them by the rules of the batch load and commits the
   loadable ones to the typed table, each whole.

Pending departments and the largest stored id are judged once, before the first micro-batch,
and recorded under ``<root>``, so restarts keep them.  A file that never completes never loads;
a committed file is never loaded again.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from climark.plans import storage
from climark.plans.load import LoadJob, judged, stored_departments
from climark.plans.typed_store import TypedStore, file_key
from climark.schema import TABLE_SCHEMAS, TYPED
from climark.sources.deliveries import LineTable, logged_deliveries
from climark.streaming.jobs import AVAILABLE_NOW, _trigger
from climark.streaming.sources import read_stream

LINE_COLUMNS = ["file_name", "line_no", "line"]


class StreamLoad:
    """State and per-batch work of one continuous load into a :class:`TypedStore`."""

    def __init__(self, spark: SparkSession, root: str, files: DataFrame, typed: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.store = TypedStore(spark, f"{self.root}/typed")
        self.job = LoadJob(self.store)
        self.landing = f"{self.root}/landing"
        self.deliveries = {d.file_name: d for d in logged_deliveries(files) if d.received}
        setup = f"{self.root}/setup.json"
        if not storage.exists(spark, setup):
            taken, top = stored_departments(typed, {d.departement for d in self.deliveries.values()})
            storage.create_once(spark, setup, json.dumps({"taken": sorted(taken), "top": top}))
        self.setup = json.loads(storage.read_text(spark, setup))
        self.counts = {n: self._count(n) for n in storage.list_dirs(spark, self.landing)}
        for plan in self.store.unfinished():
            self.job.complete(plan)

    def _landed(self, batches: list[str]) -> DataFrame:
        """Lines that committed micro-batches have landed."""
        paths = [storage.committed_attempt(self.spark, f"{self.landing}/{n}") for n in batches]
        parts = [self.spark.read.schema(TABLE_SCHEMAS["daily_lines"]).parquet(p).select(*LINE_COLUMNS) for p in paths if p]
        out = self.spark.createDataFrame([], TABLE_SCHEMAS["daily_lines"]) if not parts else parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def _count(self, batch: str) -> Counter[str]:
        """Lines of each file in one micro-batch, copies included."""
        return Counter({r.file_name: r["count"] for r in self._landed([batch]).groupBy("file_name").count().collect()})

    def appended(self) -> DataFrame:
        """Rows committed so far."""
        d = self.store.read_deliveries()
        return d if d is not None else self.spark.createDataFrame([], TYPED)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Land one micro-batch and load the files it completes (``foreachBatch`` callback)."""
        name = f"batch_id={batch_id:012d}"
        if storage.committed_attempt(self.spark, f"{self.landing}/{name}") is None:
            batch.select(*LINE_COLUMNS).write.partitionBy("file_name").parquet(f"{self.landing}/{name}/attempt={uuid.uuid4().hex}")
        self.counts[name] = self._count(name)
        landed, published = sum(self.counts.values(), Counter()), self.store.published()
        ready = [
            f for f in sorted(self.counts[name]) if f in self.deliveries and file_key(f) not in published
            and self.deliveries[f].departement not in self.setup["taken"] and landed[f] >= (self.deliveries[f].declared_lines or 0)
        ]
        if ready:
            self.load_complete(ready)

    def load_complete(self, names: list[str]) -> None:
        """Load those of ``names`` that hold all their lines and have no fault."""
        holding = [n for n, counts in self.counts.items() if any(counts[f] for f in names)]
        deliveries = [self.deliveries[n] for n in names]
        facts = LineTable(self._landed(holding)).stage(deliveries, f"{self.store.root}/parsed/{uuid.uuid4().hex}")
        files = [f for f in judged(deliveries, set(), facts) if f["status"] == "loaded"]
        if files:
            self.job.complete(self.store.record({"files": files}, self.setup["top"]))


def start_load(
    spark: SparkSession, lines_source: str, files: DataFrame, typed: DataFrame, root: str,
    trigger: str = AVAILABLE_NOW, max_files_per_trigger: int | None = None,
) -> tuple[StreamingQuery, StreamLoad]:
    """Start loading the delivered lines streamed from ``lines_source``."""
    job = StreamLoad(spark, root, files, typed)
    lines = read_stream(spark, lines_source, TABLE_SCHEMAS["daily_lines"], max_files_per_trigger)
    writer = lines.writeStream.foreachBatch(job.write_batch).option("checkpointLocation", f"{root}/checkpoint")
    return _trigger(writer, trigger).start(), job
