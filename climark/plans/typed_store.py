"""The typed observation table: stored rows, and deliveries that a log of commits makes part of it.

Each committed delivery is a small file that names its data files, and each plan of a load is a
numbered file that reserves ids.  Both can be created only once, whoever tries.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from climark.plans import storage
from climark.schema import TYPED, TYPED_COLUMNS


def file_key(name: str) -> str:
    """Directory-safe key of a delivered file name; different names have different keys."""
    return re.sub(r"[^A-Za-z0-9._-]", "_", name) + "-" + hashlib.sha256(name.encode()).hexdigest()[:32]


class TypedStore:
    """The typed observation table: stored rows plus committed deliveries."""

    def __init__(self, spark: SparkSession, root: str, base_paths: list[str] | tuple[str, ...] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_paths = list(base_paths)
        self.commits = f"{self.root}/commits"
        self.plans = f"{self.root}/plans"

    def published(self) -> set[str]:
        """Keys of the delivered files already in the table."""
        return set(storage.list_files(self.spark, self.commits))

    def read_deliveries(self, keys: set[str] | None = None) -> DataFrame | None:
        """Committed delivery rows, optionally of some files only."""
        have = self.published() if keys is None else self.published() & set(keys)
        files = [f for k in sorted(have) for f in json.loads(storage.read_text(self.spark, f"{self.commits}/{k}"))]
        if not files:
            return None
        rows = self.spark.read.schema(TYPED).option("basePath", f"{self.root}/data").parquet(*(f"{self.root}/{f}" for f in files))
        return rows.select(*TYPED_COLUMNS)

    def read_stored(self) -> DataFrame:
        """The rows stored before any load."""
        if not self.base_paths:
            return self.spark.createDataFrame([], TYPED)
        return self.spark.read.schema(TYPED).parquet(*self.base_paths).select(*TYPED_COLUMNS)

    def read(self) -> DataFrame:
        """The whole typed table."""
        added = self.read_deliveries()
        return self.read_stored() if added is None else self.read_stored().unionByName(added)

    def write(self, rows: DataFrame) -> str:
        """Write rows with their ``file_key`` where no reader looks yet; returns the place for :meth:`publish`."""
        place = f"data/load={uuid.uuid4().hex}"
        rows.write.partitionBy("file_key", "departement").parquet(f"{self.root}/{place}")
        return place

    def note_written(self, plan: dict, place: str) -> None:
        """Note where the rows of a plan are written, for an attempt that resumes it."""
        storage.create_once(self.spark, f"{self.plans}/{plan['number']:08d}.rows", place)

    def written(self, plan: dict) -> str | None:
        """Where an earlier attempt has written the plan's rows to the end, if so.

        Files committed before that attempt may be absent there, but they stay committed.
        """
        note = f"{self.plans}/{plan['number']:08d}.rows"
        place = storage.read_text(self.spark, note) if storage.exists(self.spark, note) else None
        return place if place and storage.is_complete(self.spark, f"{self.root}/{place}") else None

    def publish(self, place: str, key: str) -> bool:
        """Commit the rows of one delivered file; False if another load has done so.

        The commit names every data file, so a folder that is incomplete, or was copied in part, adds nothing.
        """
        own = f"{place}/file_key={key}"
        parts = [f"{own}/{d}/{f}" for d in storage.list_dirs(self.spark, f"{self.root}/{own}") for f in storage.list_files(self.spark, f"{self.root}/{own}/{d}") if f.endswith(".parquet")]
        return storage.create_once(self.spark, f"{self.commits}/{key}", json.dumps(parts))

    def recorded(self) -> list[dict]:
        """Plans of all loads so far, in the order of their ids."""
        names = [n for n in storage.list_files(self.spark, self.plans) if n.endswith(".json")]
        return [json.loads(storage.read_text(self.spark, f"{self.plans}/{n}")) for n in names]

    def record(self, plan: dict, above: int) -> dict:
        """Record a plan whose ids begin above ``above`` and above those of every earlier plan."""
        while True:
            earlier = self.recorded()
            first = max([above, *(p["last_id"] for p in earlier)]) + 1
            numbered = plan | {"number": len(earlier) + 1, "first_id": first, "last_id": first + sum(f["rows"] for f in plan["files"]) - 1}
            if storage.create_once(self.spark, f"{self.plans}/{numbered['number']:08d}.json", json.dumps(numbered)):
                return numbered

    def unfinished(self) -> list[dict]:
        """Recorded plans with files that are not committed yet."""
        done = set(storage.list_files(self.spark, self.plans))
        return [p for p in self.recorded() if f"{p['number']:08d}.done" not in done]

    def finish(self, plan: dict) -> None:
        """Note that all of a plan is done."""
        storage.create_once(self.spark, f"{self.plans}/{plan['number']:08d}.done", "")
