"""Where jobs keep their outputs and intermediate tables.

Every location is under the folder the cluster names in
``spark.checkpoint.dir``: it is shared by all executors, so a written table
survives the loss of any of them.  A job never writes to machine-local
temporary space.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "climark.warehouse.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder, read from the session."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def warehouse_dir(spark: SparkSession) -> str:
    """Root of the stored tables: ``climark.warehouse.dir`` or a folder in the shared dir."""
    d = spark.conf.get(WAREHOUSE_CONF, None)
    return d.rstrip("/") if d else f"{shared_dir(spark)}/climark-warehouse"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing else ever writes there."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{warehouse_dir(spark)}/runs/{job}-{stamp}-{uuid.uuid4().hex[:8]}"
