"""Repeated station-days are found without sorting the stored rows where they are read."""

import datetime as dt

import pytest

from climark.operators.cleaning import (
    clean_observations,
    cleaning_audit,
    correction_counts,
    dedup_keep_first,
    duplicate_station_days,
    first_observations,
)
from climark.operators.quality import quality_report
from climark.schema import CLEAN, TYPED
from climark.sources.tables import station_days


@pytest.mark.parametrize("find", [dedup_keep_first, duplicate_station_days])
def test_rows_are_dealt_out_before_they_are_sorted(spark, data_dir, find):
    plan = find(station_days(spark, f"{data_dir}/sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Sort" not in plan.partition("Exchange")[2]


def test_first_row_of_each_station_day_stays(spark):
    day = dt.date(2001, 2, 3)
    # Rows made up for this test: a repeated day, and rows without a station, which are no copies of each other.
    keys = [(3, "01000001"), (1, "01000001"), (2, "01000002"), (5, None), (4, None)]
    columns = TYPED.fieldNames()
    rows = [tuple({"id": i, "num_poste": s, "date": day, "annee": 2001, "mois": 2, "departement": "01"}.get(c) for c in columns) for i, s in keys]
    kept = dedup_keep_first(spark.createDataFrame(rows, TYPED))
    assert kept.columns == columns
    assert sorted(r.id for r in kept.collect()) == [1, 2, 4, 5]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _observations(spark, rows):
    """Rows of (id, station, name, daily maximum), made up for these tests, all of one day unless ``date`` is given."""
    day = {"date": dt.date(2001, 2, 3), "annee": 2001, "mois": 2, "departement": "01"}
    values = [day | dict(zip(("id", "num_poste", "nom_station", "temp_max", "date"), row)) for row in rows]
    return spark.createDataFrame([tuple(v.get(c) for c in TYPED.fieldNames()) for v in values], TYPED)


def test_report_reads_each_table_once(spark, data_dir, scratch):
    typed = station_days(spark, f"{data_dir}/sf0.001")
    first_observations(typed).write.parquet(f"{scratch}/kept")
    clean_observations(typed).write.parquet(f"{scratch}/clean")
    kept, clean = spark.read.schema(TYPED).parquet(f"{scratch}/kept"), spark.read.schema(CLEAN).parquet(f"{scratch}/clean")
    assert _plan(quality_report(typed, clean, corrections=correction_counts(typed, kept=kept))).count("FileScan") == 3


def test_report_of_odd_rows(spark):
    def told(rows):
        typed = _observations(spark, rows)
        report = quality_report(typed, clean_observations(typed)).orderBy("position").collect()
        assert [r.position for r in report] == list(range(1, len(report) + 1))
        return [r.value for r in report if r.section == "summary"], [(r.metric, r.value) for r in report if r.section == "quality"]

    assert told([]) == (["0", "0", "0", None, None, None, "0"], [])
    assert told([(1, "01000001", "A", None)]) == (["1", "0", "1", "0.0", None, None, "0"], [])
    rows = [(1, "01000001", "A", 5.0), (1, "01000001", "A", 5.0), (2, None, None, 5.0), (3, None, "a ", 99.0), (4, "01000002", "B", None)]
    assert told(rows) == (["5", "3", "2", "60.0", "2001-02-03", "2001-02-03", "1"], [("partial", "3")])


def test_audit_finds_duplicates_in_one_shuffle(spark, data_dir, scratch):
    typed = station_days(spark, f"{data_dir}/sf0.001")
    first_observations(typed).write.parquet(f"{scratch}/kept")
    plan = _plan(cleaning_audit(typed, kept=spark.read.schema(TYPED).parquet(f"{scratch}/kept")))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (3, 1)


def test_audit_of_repeated_ids_and_missing_keys(spark):
    day = dt.date(2001, 2, 3)
    rows = [
        (3, "01000001", "A", 5.0), (1, "01000001", "A", 6.0), (1, "01000001", "A", 6.0), (2, "01000001", "A", None),
        (5, None, "A", 5.0), (6, None, "A", 5.0), (7, "01000002", "A", 5.0, None), (8, "01000002", "A", 5.0, None), (9, "01000002", "A", 5.0, day),
    ]
    audit = cleaning_audit(_observations(spark, rows)).collect()
    assert sorted((r.id, r.rule, r.kept_id) for r in audit) == [(2, "empty", None), (3, "duplicate", 1)]
