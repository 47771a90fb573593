"""Incremental, restartable load of delivered department files.

The typed table is the stored rows (any Parquet locations) plus the deliveries that loads
commit to it.  A load:

1. judges, once, which departments are still pending: a department is pending when no
   stored station id starts with its code;
2. parses the files of pending departments once (:mod:`climark.sources.deliveries`) and decides
   each file's fate: already loaded, missing, cut short, no date column, over-long values or loaded;
3. records this plan under the next free number.  Only one load can create that record, which
   thereby reserves the ids of all its rows;
4. writes the rows with their ids, then commits file by file.  A commit is one small file that
   names the delivery's data files.  Rows count from then on, and data that no commit names is never read;
5. adds the new rows to the annual summary (:mod:`climark.plans.annual_table`).

A restart completes recorded plans before it makes its own, so pending departments and ids stay
those of the first attempt, and a file is never committed twice.  It commits rows that are already
written as they are.  Loads may run at the same time: each file is committed by exactly one of them.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climark.operators.cleaning import ensure_quality_column
from climark.plans import storage
from climark.plans.annual_table import refresh_annual_table
from climark.plans.typed_store import TypedStore, file_key
from climark.schema import CLEAN_COLUMNS, TYPED, TYPED_COLUMNS
from climark.sources.deliveries import Delivery, FileFacts, FileFolder, LineTable, logged_deliveries

PLAN_SCHEMA = "file_order int, file_name string, departement string, status string, rows_loaded bigint, id_start bigint"


def departments_to_load(files: DataFrame, typed: DataFrame) -> DataFrame:
    """Each delivered department and whether it still needs loading.

    Stored ids are reduced to their distinct prefixes of each code length
    (a partial aggregate, tiny after the map side), then matched to codes
    by equality, so the test never compares every id with every code.
    """
    deps = files.select("departement").distinct()
    lengths = [r[0] for r in deps.select(F.length("departement")).distinct().collect() if r[0]]
    if not lengths:
        return deps.select("departement", F.lit(True).alias("pending"))
    prefixes = (
        typed.where(F.col("num_poste").isNotNull())
        .select(F.explode(F.array(*[F.substring("num_poste", 1, n) for n in sorted(lengths)])).alias("departement"))
        .distinct()
        .withColumn("_stored", F.lit(True))
    )
    return deps.join(prefixes, "departement", "left").select(
        "departement", F.col("_stored").isNull().alias("pending")
    )


def stored_departments(typed: DataFrame, codes: Iterable[str]) -> tuple[set[str], int]:
    """Which department codes some stored station id starts with, and the largest stored id.

    The table is reduced to its distinct id prefixes, a few for each department.
    """
    codes = set(codes)
    prefix = F.substring("num_poste", 1, max(map(len, codes), default=1))
    found = typed.groupBy(prefix.alias("prefix")).agg(F.max("id").alias("id")).collect()
    stored = {c for c in codes if any(r.prefix is not None and r.prefix.startswith(c) for r in found)}
    return stored, max((r.id for r in found if r.id is not None), default=0)


def judged(deliveries: list[Delivery], taken: set[str], facts: dict[str, FileFacts]) -> list[dict]:
    """Fate and rows of each delivered file, in loading order; ``taken`` departments are not read."""
    files = []
    for d in deliveries:
        own = facts.get(d.file_name, FileFacts())
        status = "already_loaded" if d.departement in taken else "missing" if not d.received else own.fault(d.declared_lines) or "loaded"
        loaded = status == "loaded"
        files.append({"name": d.file_name, "departement": d.departement, "status": status, "rows": own.rows if loaded else 0,
                      "blocks": own.blocks if loaded else [], "staged": own.staged})
    return files


def numbered_rows(spark: SparkSession, files: list[dict], first_id: int) -> DataFrame:
    """Rows of the loaded files with ids that count up from ``first_id``, in file order then line order.

    Ids follow from a row's place in its block and the rows of all earlier blocks, a small table.
    """
    shifts, at = [], first_id
    for f in files:
        for block, first, n in f["blocks"]:
            shifts.append((f["name"], block, at - first))
            at += n
    staged = sorted({f["staged"] for f in files if f["blocks"]})
    if not staged:
        return spark.createDataFrame([], TYPED).withColumn("file_key", F.lit(""))
    names, blocks, moved = zip(*shifts)
    offsets = spark.createDataFrame(pa.table({"file_name": names, "block": blocks, "shift": moved, "file_key": [file_key(n) for n in names]}))
    rows = spark.read.parquet(*staged).where("date IS NOT NULL").join(offsets, ["file_name", "block"])
    return rows.withColumn("id", F.col("place") + F.col("shift")).select(*TYPED_COLUMNS, "file_key")


def plan_table(spark: SparkSession, files: list[dict], first_id: int | None) -> DataFrame:
    """The fate of each file as a table, in loading order."""
    rows, at = [], first_id
    for i, f in enumerate(files, 1):
        loaded = f["status"] == "loaded"
        rows.append((i, f["name"], f["departement"], f["status"], f["rows"], at if loaded else None))
        at = at + f["rows"] if loaded else at
    return spark.createDataFrame(rows, PLAN_SCHEMA)


class LoadJob:
    """One restartable load of delivered files into a :class:`TypedStore`.

    With a ``clean`` table, the loaded rows are also appended to it, flagged ``partial``
    until the next cleaning.
    """

    def __init__(
        self, store: TypedStore, annual_root: str | None = None, clean: storage.VersionedTable | None = None
    ):
        self.store = store
        self.spark = store.spark
        self.annual_root = annual_root
        self.clean = clean

    def taken(self, codes: set[str]) -> tuple[set[str], int]:
        """Which departments of ``codes`` the table holds, and its largest id.

        The rows stored before any load stay as they are.  They are read for the first load only,
        which keeps the answer in the store; later ones read just the deliveries added since.
        """
        asked = hashlib.sha256(json.dumps(sorted(codes)).encode()).hexdigest()
        note = f"{self.store.root}/judged/{asked}.json"
        if not storage.exists(self.spark, note):
            taken, top = stored_departments(self.store.read_stored(), codes)
            storage.create_once(self.spark, note, json.dumps({"taken": sorted(taken), "top": top}))
        else:
            first = json.loads(storage.read_text(self.spark, note))
            taken, top = set(first["taken"]), first["top"]
        added = self.store.read_deliveries()
        if added is None:
            return taken, top
        more, last = stored_departments(added, codes)
        return taken | more, max(top, last)

    def plan(self, source: LineTable | FileFolder, deliveries: list[Delivery]) -> tuple[list[dict], int]:
        """Parse the files of pending departments; the fate of every file, and the largest stored id."""
        taken, top = self.taken({d.departement for d in deliveries})
        unread = [d for d in deliveries if d.received and d.departement not in taken]
        return judged(deliveries, taken, source.stage(unread, f"{self.store.root}/parsed/{uuid.uuid4().hex}")), top

    def complete(self, plan: dict) -> None:
        """Write and commit what a recorded plan still lacks."""
        done = self.store.published()
        loaded = [f for f in plan["files"] if f["status"] == "loaded"]
        todo = {f["name"] for f in loaded if file_key(f["name"]) not in done}
        if todo:
            place = self.store.written(plan)
            if place is None:
                rows = numbered_rows(self.spark, loaded, plan["first_id"])
                if len(todo) < len(loaded):
                    rows = rows.where(F.col("file_key").isin([file_key(n) for n in todo]))
                place = self.store.write(rows)
                self.store.note_written(plan, place)
            for f in loaded:
                if f["name"] in todo:
                    self.store.publish(place, file_key(f["name"]))
        if loaded and self.clean is not None:
            self.clean.append(ensure_quality_column(self.rows_of(loaded)).select(*CLEAN_COLUMNS), f"load-{plan['number']}")
        self.store.finish(plan)

    def run(self, source: LineTable | FileFolder, deliveries: list[Delivery], departments: Iterable[str] | None = None) -> DataFrame:
        """Load pending files, of some ``departments`` only if given; the fate of every file.

        Plans that a stopped load left open are completed first, as they were recorded;
        their files count as loaded by this run.
        """
        if departments is not None:
            departments = set(departments)
            deliveries = [d for d in deliveries if d.departement in departments]
        resumed = self.store.unfinished()
        for plan in resumed:
            self.complete(plan)
        files, top = self.plan(source, deliveries)
        first = None
        if any(f["status"] == "loaded" for f in files):
            recorded = self.store.record({"files": files}, top)
            first = recorded["first_id"]
            self.complete(recorded)
        if self.annual_root is not None:
            refresh_annual_table(self.store, self.annual_root)
        earlier = {f["name"] for p in resumed for f in p["files"] if f["status"] == "loaded"}
        table = plan_table(self.spark, files, first)
        if not earlier:
            return table
        status = F.when(F.col("file_name").isin(list(earlier)), "loaded").otherwise(F.col("status"))
        return table.withColumn("status", status)

    def rows_of(self, files: list[dict]) -> DataFrame:
        """Committed rows of some files."""
        d = self.store.read_deliveries({file_key(f["name"]) for f in files})
        return d if d is not None else self.spark.createDataFrame([], TYPED)

    def appended(self, plan: DataFrame) -> DataFrame:
        """Rows committed for the plan's loaded files."""
        return self.rows_of([{"name": r.file_name} for r in plan.where("status = 'loaded'").select("file_name").collect()])


def load_logged(job: LoadJob, lines: DataFrame, files: DataFrame, departments: Iterable[str] | None = None) -> DataFrame:
    """Load the files of a delivery log from a table of their lines."""
    return job.run(LineTable(lines), logged_deliveries(files), departments)


# Reference SQL (DuckDB) of the pending-department guard.
DEPARTMENTS_TO_LOAD_SQL = """
SELECT d.departement, NOT EXISTS (
  SELECT 1 FROM station_days s WHERE s.num_poste IS NOT NULL AND starts_with(s.num_poste, d.departement)) AS pending
FROM (SELECT DISTINCT departement FROM delivered_files) d"""
