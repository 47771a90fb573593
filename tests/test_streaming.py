"""Streaming jobs end equal to the batch jobs, over small batches and restarts.

The stored typed rows are rewritten as several files in id order so the
file stream sees them arrive a few at a time; part of the files is streamed,
the query stops, the rest arrives and the same checkpoint resumes.
"""

import os
import shutil

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from climark import queries as q
from climark.operators import annual, climate, quality
from climark.schema import ANNUAL_KEYS
from climark.sources.tables import station_days
from climark.streaming import cleaning, jobs
from tests.duck import same_rows

CHUNKS = 6


def _arrive(spark, folder, dest, chunks):
    """Write the given id-ordered chunks of station_days into ``dest``, one file each."""
    rows = station_days(spark, folder)
    bounds = rows.agg(F.min("id"), F.max("id")).first()
    lo, hi = int(bounds[0]), int(bounds[1])
    step = (hi - lo) // CHUNKS + 1
    for i in chunks:
        part = rows.where((F.col("id") >= lo + i * step) & (F.col("id") < lo + (i + 1) * step))
        tmp = f"{dest}-staging-{i}"
        part.coalesce(1).write.parquet(tmp)
        os.makedirs(dest, exist_ok=True)
        for name in sorted(os.listdir(tmp)):
            if name.endswith(".parquet"):
                shutil.move(f"{tmp}/{name}", f"{dest}/chunk-{i:03d}.parquet")


def _two_runs(spark, folder, scratch, start):
    src = f"{scratch}/source"
    _arrive(spark, folder, src, range(0, CHUNKS // 2))
    first = start(src)
    jobs.run_until_idle(first if not isinstance(first, tuple) else first[0])
    _arrive(spark, folder, src, range(CHUNKS // 2, CHUNKS))
    second = start(src)
    jobs.run_until_idle(second if not isinstance(second, tuple) else second[0])
    return second


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def test_stream_clean_equals_batch(spark, folder, scratch):
    root = f"{scratch}/clean"
    _two_runs(spark, folder, scratch,
              lambda src: jobs.start_clean(spark, src, root, max_files_per_trigger=1))
    got = jobs.read_clean(spark, root)
    want = q.clean_station_days(spark, folder)
    assert got.columns == want.columns
    ok, msg = same_rows(got.collect(), want.collect())
    assert ok, msg


@pytest.mark.parametrize("summarise,keys,batch", [
    (annual.annual_summary, ANNUAL_KEYS, q.annual_summary_clean),
    (lambda c: climate.yearly_mean_temperature(climate.lowland(c)), ["annee"], q.yearly_mean_temperature),
    (quality.flag_counts, ["data_quality"], q.quality_flag_counts),
])
def test_stream_summary_equals_batch(spark, folder, scratch, summarise, keys, batch):
    root = f"{scratch}/summary"
    _, log = _two_runs(spark, folder, scratch, lambda src: jobs.start_summary(
        spark, src, root, summarise, keys, max_files_per_trigger=2))
    got = log.current()
    want = batch(spark, folder)
    assert sorted(got.columns) == sorted(want.columns)
    ok, msg = same_rows(got.select(*want.columns).collect(), want.collect())
    assert ok, msg


def test_late_copy_never_replaces_first(spark, scratch):
    # Made-up rows: one station-day sent three times, the first copy empty.
    from climark.schema import TYPED
    import datetime as dt
    base = dict(num_poste="01000001", nom_station="SITE A", lat=45.0, lon=5.0, altitude=100.0,
                date=dt.date(2020, 1, 1), annee=2020, mois=1, temp_moyenne=None, temp_max=None,
                temp_min=None, precipitation=None, duree_gel=10.0, vent_moyen=None, departement="01")
    rows = [dict(base, id=1), dict(base, id=2, temp_moyenne=5.0), dict(base, id=3, temp_moyenne=9.0),
            dict(base, id=4, date=None, temp_moyenne=1.0), dict(base, id=5, date=None, temp_moyenne=2.0)]
    src = f"{scratch}/tiny"
    for r in rows:
        spark.createDataFrame([r], TYPED).coalesce(1).write.mode("append").parquet(src)
    root = f"{scratch}/tiny-out"
    jobs.run_until_idle(jobs.start_clean(spark, src, root, max_files_per_trigger=1))
    got = sorted((r.id, r.temp_moyenne) for r in jobs.read_clean(spark, root).collect())
    assert got == [(2, 5.0), (4, 1.0), (5, 2.0)]


def test_days_of_several_years_share_one_state(spark, data_dir, scratch):
    rows = station_days(spark, f"{data_dir}/sf0.001").where("num_poste = '13999001' AND annee BETWEEN 1995 AND 1999")
    rows.coalesce(1).write.parquet(f"{scratch}/rows")
    query = jobs.start_clean(spark, f"{scratch}/rows", f"{scratch}/run")
    jobs.run_until_idle(query)
    assert rows.select("annee").distinct().count() == 5
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]) == 1


def test_copies_are_dropped_where_rows_are_read():
    # Made-up rows: each day of two stations is sent three times, and one station reports in two periods.
    import datetime as dt
    sent = [("A", 0), ("A", 1), ("A", cleaning.PERIOD_DAYS), ("B", 0)]
    rows = [dict.fromkeys(cleaning.TYPED_COLUMNS) | {"id": 100 - 10 * copy + i, "num_poste": name, "date": dt.date(1970, 1, 1) + dt.timedelta(day)}
            for copy in range(3) for i, (name, day) in enumerate(sent)]
    packed = [r for batch in cleaning._pack(iter(pa.Table.from_pylist(rows, cleaning.ROWS).to_batches(max_chunksize=5))) for r in batch.to_pylist()]
    assert [(r["num_poste"], r[cleaning.PERIOD]) for r in packed] == [("A", 0), ("A", 1), ("B", 0)]
    assert [cleaning._unpacked([r[cleaning.PACKED]])["id"].to_pylist() for r in packed] == [[80, 81], [82], [83]]
