"""Loads that stop and resume end as one uninterrupted load."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from climark import queries as q
from climark.schema import TYPED_COLUMNS
from climark.sources.tables import read_table, station_days
from climark.streaming import jobs
from climark.streaming import load as sload
from tests.duck import same_rows

CHUNKS = 5


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def batch_load(spark, folder):
    rows = q.load_daily_files(spark, folder)
    return rows.collect()


def _arrive(spark, folder, dest, chunks):
    """Write daily_lines into ``dest`` a few line ranges at a time, so files complete across batches."""
    lines = read_table(spark, folder, "daily_lines")
    top = int(lines.agg(F.max("line_no")).first()[0])
    step = top // CHUNKS + 1
    for i in chunks:
        part = lines.where((F.col("line_no") >= i * step) & (F.col("line_no") < (i + 1) * step))
        tmp = f"{dest}-staging-{i}"
        part.coalesce(1).write.parquet(tmp)
        os.makedirs(dest, exist_ok=True)
        for name in sorted(os.listdir(tmp)):
            if name.endswith(".parquet"):
                shutil.move(f"{tmp}/{name}", f"{dest}/chunk-{i:03d}.parquet")


def test_stream_load_equals_batch_load(spark, folder, scratch, batch_load):
    src, root = f"{scratch}/lines", f"{scratch}/load"
    files, typed = read_table(spark, folder, "delivered_files"), station_days(spark, folder)
    _arrive(spark, folder, src, range(0, 2))
    query, _ = sload.start_load(spark, src, files, typed, root, max_files_per_trigger=1)
    jobs.run_until_idle(query)
    _arrive(spark, folder, src, range(2, CHUNKS))
    query, job = sload.start_load(spark, src, files, typed, root, max_files_per_trigger=1)
    jobs.run_until_idle(query)
    got = job.appended()
    no_id = [c for c in TYPED_COLUMNS if c != "id"]
    ok, msg = same_rows(got.select(*no_id).collect(), [tuple(getattr(r, c) for c in no_id) for r in batch_load])
    assert ok, msg
    stored_max = typed.agg(F.max("id")).first()[0]
    assert got.agg(F.min("id")).first()[0] > stored_max
    assert got.select("id").distinct().count() == got.count()


def test_rerun_after_stop_equals_one_load(spark, folder, batch_load):
    got = q.rerun_load_after_stop(spark, folder)
    want = [tuple(r) for r in station_days(spark, folder).select(*TYPED_COLUMNS).collect()]
    want += [tuple(getattr(r, c) for c in TYPED_COLUMNS) for r in batch_load]
    ok, msg = same_rows(got.select(*TYPED_COLUMNS).collect(), want)
    assert ok, msg
