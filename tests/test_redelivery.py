"""Redelivered departments and additions to a clean table, on readings made up for the tests."""

import datetime as dt

from climark.plans.load import LoadJob, load_logged
from climark.plans.redelivery import redelivered_rows, redelivery_changes, replace_departments
from climark.plans.storage import VersionedTable
from climark.plans.typed_store import TypedStore
from climark.schema import CLEAN, CLEAN_COLUMNS, TYPED, TYPED_COLUMNS

HEADER = "NUM_POSTE;NOM_USUEL;LAT;LON;ALTI;AAAAMMJJ;RR;TN;TX;TM"


def _files(spark, rows):
    """Delivery log of (file name, department, declared lines); a count of None means not received."""
    files = spark.createDataFrame(rows, "file_name string, departement string, declared_lines bigint")
    return files.selectExpr(
        "file_name", "departement", "true AS compressed",
        "IF(declared_lines IS NULL, NULL, timestamp'2024-01-01') AS received_at", "declared_lines",
    )


def _lines(spark, files):
    rows = [(name, n, line) for name, data in files.items() for n, line in enumerate([HEADER, *data], 1)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def _typed(spark, rows):
    """Stored rows of (id, station, day of January 2020, mean temperature)."""
    values = [
        {**dict.fromkeys(TYPED_COLUMNS), "id": i, "num_poste": s, "date": dt.date(2020, 1, d), "annee": 2020, "mois": 1,
         "temp_moyenne": t, "departement": s[:2]}
        for i, s, d, t in rows
    ]
    return spark.createDataFrame([tuple(v.values()) for v in values], TYPED)


def test_only_whole_redeliveries_replace_stored_rows(spark, scratch):
    typed = _typed(spark, [(1, "21000001", 1, 4.0), (2, "21000001", 2, 5.0), (3, "22000001", 1, 6.0), (4, "21000001", 1, 9.0)])
    lines = _lines(spark, {
        "a": ["21000001;A;47;5;200;20200101;;;;4", "21000001;A;47;5;200;20200103;;;;-0"], "b": ["22000001;B;47;5;200;20200101;;;;7"],
        "d": ["23000001;C;47;5;200;20200101;;;;8"],
    })
    files = _files(spark, [("a", "21", 3), ("b", "22", 2), ("c", "22", None), ("d", "23", 2)])
    table, annual = VersionedTable(spark, f"{scratch}/typed"), VersionedTable(spark, f"{scratch}/annual")
    rows = replace_departments(lines, files, typed, table, annual, f"{scratch}/s1").collect()
    assert sorted((r.id, r.num_poste, r.date.day, r.temp_moyenne) for r in rows) == [
        (3, "22000001", 1, 6.0), (5, "21000001", 1, 4.0), (6, "21000001", 3, 0.0)]
    assert sum(r.precipitations_totales is None for r in annual.read().collect()) == 2
    changes = redelivery_changes(*redelivered_rows(lines, files, typed, f"{scratch}/s2"), typed).collect()
    assert sorted((r.date.day, r.measure, r.change, r.old_value, r.new_value) for r in changes) == [
        (2, "temp_moyenne", "removed", 5.0, None), (3, "temp_moyenne", "added", None, 0.0)]


def test_loaded_rows_join_the_clean_table_once(spark, scratch):
    kept = _typed(spark, [(1, "21000001", 1, 4.0)]).selectExpr("*", "'complete' AS data_quality")
    clean = VersionedTable(spark, f"{scratch}/clean")
    clean.write(kept.select(*CLEAN_COLUMNS))
    store = TypedStore(spark, f"{scratch}/store")
    lines, files = _lines(spark, {"b": ["22000001; b ;47;5;200;20200101;1;2;3;4"]}), _files(spark, [("b", "22", 2)])
    for _ in range(2):
        load_logged(LoadJob(store, clean=clean), lines, files)
        found = sorted((r.num_poste, r.data_quality) for r in clean.read(CLEAN).collect())
        assert found == [("21000001", "complete"), ("22000001", "partial")]
