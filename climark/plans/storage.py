"""Table publication on shared storage.

A table version becomes visible only once complete.  Spark's file
committer writes ``_SUCCESS`` after every task's output is in place, and a
reader takes the newest version that has it, so a reader never sees a
half-written table and a replaced table is switched in one step.  What is
added to a table is written first and then named by a small file that only one
writer can create.

Paths go through the Hadoop ``FileSystem`` of the session, so they may be
local, HDFS or any other configured file system.  Nothing here deletes data.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable
from functools import reduce
from urllib.parse import unquote, urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

SUCCESS = "_SUCCESS"


def _path(spark: SparkSession, p: str):
    return spark._jvm.org.apache.hadoop.fs.Path(p)


def _fs(spark: SparkSession, p: str):
    return _path(spark, p).getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, p: str) -> bool:
    """True when the path exists."""
    return bool(_fs(spark, p).exists(_path(spark, p)))


def mkdirs(spark: SparkSession, p: str) -> None:
    """Create a directory and its parents."""
    _fs(spark, p).mkdirs(_path(spark, p))


def list_dirs(spark: SparkSession, p: str) -> list[str]:
    """Names of the sub-directories of ``p`` (empty when ``p`` is absent)."""
    if not exists(spark, p):
        return []
    return sorted(s.getPath().getName() for s in _fs(spark, p).listStatus(_path(spark, p)) if s.isDirectory())


def list_files(spark: SparkSession, p: str) -> list[str]:
    """Names of the files directly in ``p`` (empty when ``p`` is absent)."""
    if not exists(spark, p):
        return []
    return sorted(s.getPath().getName() for s in _fs(spark, p).listStatus(_path(spark, p)) if s.isFile())


def create_once(spark: SparkSession, p: str, text: str) -> bool:
    """Create a small UTF-8 file; False if it exists.  Of several writers exactly one succeeds.

    Other file systems than the local one must refuse to create a file that exists, as HDFS
    and object stores with conditional writes do.
    """
    fs, path = _fs(spark, p), _path(spark, p)
    if fs.getScheme() == "file":  # Hadoop's local file system looks first and creates later
        target = unquote(urlparse(path.toUri().toString()).path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        draft = f"{os.path.dirname(target)}/.{uuid.uuid4().hex}"
        with open(draft, "x", encoding="utf-8") as f:
            f.write(text)
        try:
            os.link(draft, target)
            return True
        except FileExistsError:
            return False
        finally:
            os.remove(draft)
    try:
        out = fs.create(path, False)
    except Py4JJavaError:
        if fs.exists(path):
            return False
        raise
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return True


def read_text(spark: SparkSession, p: str) -> str:
    """The content of a small UTF-8 file."""
    source = _fs(spark, p).open(_path(spark, p))
    try:
        return bytes(source.readAllBytes()).decode("utf-8")
    finally:
        source.close()


def write_text(spark: SparkSession, p: str, text: str) -> None:
    """Write a small UTF-8 file (a report or a marker) in one stream."""
    out = _fs(spark, p).create(_path(spark, p), True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def write_lines(spark: SparkSession, p: str, lines: Iterable[str]) -> None:
    """Write a UTF-8 file line by line, never holding it whole."""
    out = spark._jvm.java.io.BufferedOutputStream(_fs(spark, p).create(_path(spark, p), True))
    try:
        for line in lines:
            out.write(bytearray(f"{line}\n".encode("utf-8")))
    finally:
        out.close()


def is_complete(spark: SparkSession, p: str) -> bool:
    """True when a Spark write to ``p`` committed."""
    return exists(spark, f"{p.rstrip('/')}/{SUCCESS}")


def committed_attempt(spark: SparkSession, p: str) -> str | None:
    """The attempt under ``p`` whose write committed, if any."""
    return next((f"{p}/{n}" for n in list_dirs(spark, p) if is_complete(spark, f"{p}/{n}")), None)


class VersionedTable:
    """A table replaced whole: each write is a new version ``v=NNNNNN``.

    ``read`` returns the newest committed version, so a replacement becomes
    visible only once it is complete.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        out = []
        for name in list_dirs(self.spark, self.root):
            if name.startswith("v=") and name[2:].isdigit():
                out.append(int(name[2:]))
        return sorted(out)

    def current_path(self) -> str | None:
        for v in reversed(self.versions()):
            p = f"{self.root}/v={v:06d}"
            if is_complete(self.spark, p):
                return p
        return None

    def write(self, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the next version and return its location."""
        nxt = (self.versions() or [0])[-1] + 1
        p = f"{self.root}/v={nxt:06d}"
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(p)
        return p

    def append(self, df: DataFrame, name: str) -> None:
        """Add rows to the current version under ``name``; rows added under it before are kept instead."""
        d = f"{self.current_path()}.added/{name}"
        if committed_attempt(self.spark, d) is None:
            df.write.parquet(f"{d}/attempt={uuid.uuid4().hex}")

    def read(self, schema=None) -> DataFrame:
        """The current version with the rows added to it."""
        p = self.current_path()
        if p is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        added = [committed_attempt(self.spark, f"{p}.added/{n}") for n in list_dirs(self.spark, f"{p}.added")]
        paths = [p, *filter(None, added)]
        if schema is None:
            schema = self.spark.read.parquet(p).schema
        parts = [self.spark.read.schema(schema).parquet(x).select(*schema.fieldNames()) for x in paths]
        return reduce(DataFrame.unionByName, parts)
