"""Stream stored Parquet tables as they grow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def stream_path(path: str) -> str:
    """A file-stream path for a table stored as one file or as a folder.

    A file stream source needs a folder unless its path is a glob, so the
    last path segment is wrapped in a one-name glob (``{name}``), which
    matches that file or folder and nothing else.
    """
    head, _, name = path.rstrip("/").rpartition("/")
    return f"{head}/{{{name}}}" if head else f"{{{name}}}"


def read_stream(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of a table in arrival order.

    Files are taken oldest first, so a table appended in id order is
    streamed in id order; ``max_files_per_trigger`` bounds a micro-batch.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    return reader.parquet(stream_path(path))
