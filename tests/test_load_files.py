"""Loads of delivered files: odd names and headers, broken archives, interrupted copies and several loads at once."""

import gzip
import json
import math
import shutil
import zlib
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from pathlib import Path

import pytest

from climark.operators.annual import annual_summary
from climark.plans import storage
from climark.plans.annual_table import refresh_annual_table
from climark.plans.load import LoadJob, load_logged
from climark.plans.typed_store import TypedStore, file_key
from climark.queries import LoadStopped, StoppingStore
from climark.sources.deliveries import Delivery, FileFolder, LineTable, folder_deliveries, logged_deliveries

HEADER = "NUM_POSTE;NOM_USUEL;LAT;LON;ALTI;AAAAMMJJ;RR;TN;TX;TM"


def test_similar_names_and_a_file_without_rows_all_load(spark, scratch):
    # Station readings made up for this test.
    rows = {"Q 21.csv": ["21000001;A;47;5;200;20200101;1;2;3;4"], "Q_21.csv": ["22000001;B;48;5;210;20200102;1;2;3;4"], "Q_23.csv": []}
    lines = [(name, n + 1, line) for name, data in rows.items() for n, line in enumerate([HEADER, *data])]
    files = [(name, name[2:4] if name != "Q_21.csv" else "22", False, len(data) + 1) for name, data in rows.items()]
    lines = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    files = spark.createDataFrame(files, "file_name string, departement string, compressed boolean, declared_lines bigint")
    files = files.selectExpr("file_name", "departement", "compressed", "timestamp'2024-01-01' AS received_at", "declared_lines")
    store = TypedStore(spark, f"{scratch}/store")
    for _ in range(2):
        load_logged(LoadJob(store), lines, files)
        assert sorted(r.num_poste for r in store.read().collect()) == ["21000001", "22000001"]


def test_second_load_parses_no_line_and_departments_can_be_chosen(spark, scratch):
    # Station readings made up for this test.
    lines = [(f"Q_{d}.csv", n, line) for d in ("21", "22") for n, line in ((1, HEADER), (2, f"{d}000001;A;47;5;200;20200101;1;2;3;4"))]
    lines = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    files = spark.createDataFrame([("Q_21.csv", "21"), ("Q_22.csv", "22")], "file_name string, departement string")
    files = files.selectExpr("*", "false AS compressed", "timestamp'2024-01-01' AS received_at", "2L AS declared_lines")
    store = TypedStore(spark, f"{scratch}/store")
    job = LoadJob(store)
    load_logged(job, lines, files, departments=["22"])
    assert [r.num_poste for r in store.read().collect()] == ["22000001"]
    load_logged(job, lines, files)
    assert store.read().count() == 2
    parsed = len(storage.list_dirs(spark, f"{store.root}/parsed"))
    assert {r.status for r in load_logged(job, lines, files).collect()} == {"already_loaded"}
    assert len(storage.list_dirs(spark, f"{store.root}/parsed")) == parsed


def test_summary_takes_every_number_that_parses(spark):
    # Readings made up for this test: an infinity, a huge number, and seven decimals at a rounding boundary.
    rows = [("a", 10.0), ("a", float("inf")), ("b", 1e30), ("b", 1e30), ("c", 0.0149999), ("c", 0.0150001), ("d", 0.0049999)]
    typed = spark.createDataFrame(rows, "num_poste string, temp_moyenne double").selectExpr(
        "*", "'S' AS nom_station", "1D AS lat", "2D AS lon", "3D AS altitude", "2020 AS annee", "1D AS temp_max",
        "-1D AS temp_min", "temp_moyenne AS precipitation", "CAST(NULL AS DOUBLE) AS vent_moyen",
    )
    got = {r.num_poste: r for r in annual_summary(typed).collect()}
    assert {k: r.temp_moy_annuelle for k, r in got.items()} == {"a": float("inf"), "b": 1e30, "c": 0.02, "d": 0.0}
    assert got["b"].precipitations_totales == 2e30 and got["c"].vent_moyen_annuel is None


def _days(department, days):
    """Data lines made up for these tests, one for each day number."""
    return [f"{department}000001;Äpfel ;47,5;5;200;{20200101 + d % 28};{d % 7};2;3;4" for d in range(days)]


def _write(folder, name, lines):
    data = "\n".join([HEADER, *lines]).encode()
    data = gzip.compress(data) if name.endswith(".gz") else data
    Path(folder, name).write_bytes(data)
    return data


def test_broken_archives_load_nothing_without_any_declared_count(spark, scratch):
    folder = Path(scratch, "delivered")
    folder.mkdir()
    _write(folder, "Q_21_a.csv.gz", _days("21", 50))
    half = _write(folder, "Q_22_a.csv.gz", [f"{line};{zlib.crc32(str(i).encode())}" for i, line in enumerate(_days("22", 20000))])
    (folder / "Q_22_a.csv.gz").write_bytes(half[: len(half) // 2])
    no_end = _write(folder, "Q_23_a.csv.gz", _days("23", 50))
    (folder / "Q_23_a.csv.gz").write_bytes(no_end[:-4])
    wrong_sum = bytearray(_write(folder, "Q_24_a.csv.gz", _days("24", 50)))
    wrong_sum[-6] ^= 255
    (folder / "Q_24_a.csv.gz").write_bytes(wrong_sum)
    store = TypedStore(spark, f"{scratch}/store")
    deliveries = [*folder_deliveries(spark, str(folder)), Delivery("Q_25_a.csv", "25")]
    plan = LoadJob(store).run(FileFolder(spark, str(folder)), deliveries)
    assert {r.departement: r.status for r in plan.collect()} == {"21": "loaded", "22": "cut_short", "23": "cut_short", "24": "cut_short", "25": "missing"}
    rows = store.read().collect()
    assert {r.departement for r in rows} == {"21"} and sorted(r.id for r in rows) == list(range(1, 51))
    assert {(r.nom_station, r.lat) for r in rows} == {("Äpfel ", 47.5)}


def test_folder_loads_in_the_chosen_order_with_ids_in_line_order(spark, scratch):
    folder = Path(scratch, "Q [x]")
    folder.mkdir()
    for name, days in (("Q_22_b.csv", 900), ("Q_22_a+1.csv.gz", 3), ("Q_21_a.csv", 2), ("notes.txt", 1), ("Q_23_a.csv", 4)):
        _write(folder, name, _days(name[2:4], days))
    assert [d.file_name for d in folder_deliveries(spark, str(folder))] == ["Q_21_a.csv", "Q_22_a+1.csv.gz", "Q_22_b.csv", "Q_23_a.csv"]
    store = TypedStore(spark, f"{scratch}/store")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        LoadJob(store).run(FileFolder(spark, str(folder)), folder_deliveries(spark, str(folder), ["22", "21"]))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    rows = sorted(store.read().collect(), key=lambda r: r.id)
    expected = [("22", d) for d in range(3)] + [("22", d) for d in range(900)] + [("21", d) for d in range(2)]
    assert [(r.id, r.departement, r.date.day, r.precipitation) for r in rows] == [(i, dep, 1 + d % 28, d % 7) for i, (dep, d) in enumerate(expected, 1)]


def test_lines_of_one_archive_are_dealt_out_and_keep_their_order(spark, scratch, monkeypatch):
    monkeypatch.setattr("climark.sources.deliveries.BLOCK_LINES", 64)
    _write(scratch, "Q_21_a.csv.gz", [*_days("21", 300), "21000001;no date", *_days("21", 5)])
    facts = FileFolder(spark, scratch).stage([Delivery("Q_21_a.csv.gz", "21")], f"{scratch}/staged")["Q_21_a.csv.gz"]
    assert (facts.lines, facts.rows, len(facts.blocks)) == (307, 305, 5)
    rows = spark.read.parquet(facts.staged).orderBy("block", "place").collect()
    assert [r.date.day for r in rows] == [1 + d % 28 for d in [*range(300), *range(5)]]


def test_columns_are_bound_by_name_in_any_order(spark, scratch):
    # Readings made up for this test: reordered, extra and absent columns, quotes, copies and faults.
    files = {
        "a": ["NUM_POSTE;TX;QTX;TN;AAAAMMJJ;NOM_USUEL", '21000001;5,5;9;1.5;20200101;"A ""b"";c"', "21000001;mq;9;1d;20200230;x", "21000002;NaN;9;-0x1;20200102"],
        "b": ["AAAAMMJJ;NUM_POSTE", "20200103;22000001;surplus", "20200103;22000001;surplus"],
        "c": ["DATE;NUM_POSTE", "20200103;23000001"],
        "d": ["AAAAMMJJ;NUM_POSTE", "20200103;24000000001"],
    }
    lines = [(name, n, line) for name, data in files.items() for n, line in enumerate(data, 1)]
    table = spark.createDataFrame(lines + lines[:3], "file_name string, line_no bigint, line string")
    deliveries = [Delivery(name, f"2{i}", True, len(data)) for i, (name, data) in enumerate(files.items(), 1)]
    facts = LineTable(table).stage(deliveries, f"{scratch}/staged")
    assert {n: (f.fault(len(files[n])), f.rows) for n, f in facts.items()} == {"a": (None, 2), "b": (None, 2), "c": ("no_date_column", 0), "d": ("value_too_long", 1)}
    assert facts["a"].fault(5) == "cut_short"
    rows = spark.read.parquet(f"{scratch}/staged").where("date IS NOT NULL AND file_name = 'a'").orderBy("place").collect()
    assert [(r.num_poste, r.nom_station, r.temp_max, r.temp_min, r.lat, r.departement) for r in rows] == [
        ("21000001", 'A "b";c', 5.5, 1.5, None, "21"), ("21000002", None, None, None, None, "21")]


def _delivery(spark, names):
    lines = [(name, n, line) for name in names for n, line in enumerate([HEADER, *_days(name, 20)], 1)]
    files = spark.createDataFrame([(n, n, 21) for n in names], "file_name string, departement string, declared_lines bigint")
    return spark.createDataFrame(lines, "file_name string, line_no bigint, line string"), files.selectExpr("*", "timestamp'2024-01-01' AS received_at")


def test_only_committed_files_are_read(spark, scratch):
    lines, files = _delivery(spark, ["21"])
    store = TypedStore(spark, f"{scratch}/store")
    load_logged(LoadJob(store), lines, files)
    committed = json.loads(storage.read_text(spark, f"{store.commits}/{file_key('21')}"))
    # A copy that stopped halfway, and a file added to a committed folder, hold rows that nothing names.
    source = Path(store.root, committed[0])
    half = Path(store.root, "data/load=copied", *source.parts[-3:-1])
    half.mkdir(parents=True)
    shutil.copy(source, half)
    shutil.copy(source, source.with_name("part-late.parquet"))
    assert store.read().count() == 20
    assert not store.publish("data/load=copied", file_key("21"))


@pytest.mark.parametrize("together", [2, 4])
def test_loads_at_the_same_time_store_each_file_once(spark, scratch, together):
    lines, files = _delivery(spark, ["21", "22", "23"])
    store = TypedStore(spark, f"{scratch}/store")
    with ThreadPoolExecutor(together) as pool:
        list(pool.map(lambda _: load_logged(LoadJob(TypedStore(spark, store.root)), lines, files), range(together)))
    rows = store.read().collect()
    assert len(rows) == 60 and len({r.id for r in rows}) == 60
    for name in ("21", "22", "23"):
        own = sorted((r for r in rows if r.departement == name), key=lambda r: r.id)
        assert [r.date.day for r in own] == list(range(1, 21))


def test_a_stopped_load_is_completed_before_a_new_choice(spark, scratch):
    lines, files = _delivery(spark, ["21", "22", "23"])
    store = TypedStore(spark, f"{scratch}/store")
    job = LoadJob(store)
    planned, top = job.plan(LineTable(lines), [d for d in logged_deliveries(files) if d.departement != "23"])
    store.record({"files": planned}, top)  # the load stops here
    status = {r.file_name: r.status for r in load_logged(job, lines, files, ["22", "23"]).collect()}
    assert status == {"22": "loaded", "23": "loaded"}
    assert sorted((r.id, r.departement) for r in store.read().collect()) == [(i, str(21 + (i - 1) // 20)) for i in range(1, 61)]


def test_the_annual_summary_grows_by_new_rows_only(spark, scratch):
    lines, files = _delivery(spark, ["21", "22", "23"])
    store, root = TypedStore(spark, f"{scratch}/store"), f"{scratch}/annual"
    job = LoadJob(store, annual_root=root)
    for chosen in (["21"], ["22", "23"], ["23"]):
        load_logged(job, lines, files, chosen)
    covered = [json.loads(storage.read_text(spark, f"{root}/sums/{n}"))["covers"] for n in storage.list_files(spark, f"{root}/sums")]
    assert covered == [sorted([file_key("21"), "stored rows"]), sorted([file_key("22"), file_key("23")])]
    kept, rebuilt = (sorted(map(tuple, rows.collect())) for rows in (refresh_annual_table(store, root), annual_summary(store.read())))
    assert len(kept) == 3 and all(a == b or math.isclose(a, b) for x, y in zip(kept, rebuilt) for a, b in zip(x, y))


def test_a_resumed_load_commits_the_rows_already_written(spark, scratch):
    lines, files = _delivery(spark, ["21", "22", "23"])
    store = StoppingStore(spark, f"{scratch}/store")
    for stop in (1, 1, 3):
        store.files_left = stop
        with suppress(LoadStopped):
            load_logged(LoadJob(store), lines, files)
    assert len(storage.list_dirs(spark, f"{store.root}/data")) == 1
    assert sorted((r.id, r.departement) for r in store.read().collect()) == [(i, str(21 + (i - 1) // 20)) for i in range(1, 61)]


def test_rows_that_were_not_written_to_the_end_are_written_again(spark, scratch):
    lines, files = _delivery(spark, ["21", "22"])
    store = TypedStore(spark, f"{scratch}/store")
    planned, top = LoadJob(store).plan(LineTable(lines), logged_deliveries(files))
    store.note_written(store.record({"files": planned}, top), "data/load=half")
    load_logged(LoadJob(store), lines, files)
    assert sorted(r.id for r in store.read().collect()) == list(range(1, 41))


def test_stored_rows_are_judged_for_the_first_load_only(spark, scratch, monkeypatch):
    lines, files = _delivery(spark, ["21", "22", "23"])
    earlier = TypedStore(spark, f"{scratch}/earlier")
    load_logged(LoadJob(earlier), lines, files, ["21"])
    earlier.read().write.parquet(f"{scratch}/stored")
    store = TypedStore(spark, f"{scratch}/store", [f"{scratch}/stored"])
    read = []
    monkeypatch.setattr(store, "read_stored", lambda: read.append(1) or TypedStore.read_stored(store))
    told = [{r.file_name: r.status for r in load_logged(LoadJob(store), lines, files).collect()} for _ in range(2)]
    assert told == [{"21": "already_loaded", "22": "loaded", "23": "loaded"}, dict.fromkeys(("21", "22", "23"), "already_loaded")]
    assert len(read) == 1
    assert sorted(r.id for r in store.read().collect()) == list(range(1, 61))
