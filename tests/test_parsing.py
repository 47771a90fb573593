"""Delivered lines against a plain Python reading of them, and single values with results worked out by hand."""

import csv
import datetime as dt
import re

import pytest

from climark import queries as q
from climark.functions.dates import add_calendar_parts, parse_date
from climark.functions.numbers import parse_number
from climark.functions.text import department_of, null_if_missing
from climark.sources.daily_lines import parse_daily_lines, rejected_daily_lines, split_line
from climark.sources.deliveries import _typed
from climark.sources.tables import read_table

MISSING = {"", "mq", "MQ", "NaN", "NA", "N/A", "NULL", "null", "nan", "None"}
COLUMNS = ["NUM_POSTE", "NOM_USUEL", "LAT", "LON", "ALTI", "TM", "TX", "TN", "RR", "DG", "FFM"]


def test_single_values(spark):
    # Values made up for this test.
    rows = spark.createDataFrame([("20240229", "3,5"), ("20230229", " 3.2"), ("2019021", "1,234.5"), ("2003-07-14", "1d"), ("NaN", "-.5e1"), (None, "0x1p3")], "d string, n string")
    got = add_calendar_parts(rows.select(parse_date(rows.d).alias("date"), parse_number(rows.n).alias("n"), null_if_missing(rows.d).alias("d"), department_of(rows.n).alias("dep"))).collect()
    assert [r.date for r in got] == [dt.date(2024, 2, 29)] + [None] * 5
    assert [r.n for r in got] == [3.5, 3.2, None, None, -5.0, None]
    assert (got[0].annee, got[0].mois, got[0].dep) == (2024, 2, "3,") and got[1].annee is None
    assert [r.d for r in got][3:] == ["2003-07-14", None, None]


def _number(text):
    text = None if text is None else text.replace(",", ".").strip(" ")
    return float(text) if text and re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[+-]?(?i:inf|infinity)", text) else None


def _date(text):
    try:
        return dt.datetime.strptime(text, "%Y%m%d").date() if re.fullmatch(r"\d{8}", text or "") else None
    except ValueError:
        return None


@pytest.mark.parametrize("part", ["sf0.001", "odd"])
def test_lines_parse_as_python_reads_them(spark, data_dir, part):
    folder = f"{data_dir}/{part}"
    received = {r.file_name: r.departement for r in read_table(spark, folder, "delivered_files").where("received_at IS NOT NULL").collect()}
    lines = {(r.file_name, r.line_no): r.line for r in read_table(spark, folder, "daily_lines").collect() if r.file_name in received}
    parsed, rejected = {}, {}
    for (name, number), line in lines.items():
        if number == 1:
            continue
        header = lines[name, 1].split(";")
        fields = dict(zip(header, next(csv.reader([line], delimiter=";"), [])))
        fields = {k: None if v in MISSING else v for k, v in fields.items()}
        date = _date(fields.get("AAAAMMJJ"))
        if date is None:
            rejected[name, number] = "invalid_date" if "AAAAMMJJ" in header else "no_date_column"
            continue
        texts, numbers = [fields.get(c) for c in COLUMNS[:2]], [_number(fields.get(c)) for c in COLUMNS[2:]]
        parsed[name, number] = (*texts, *numbers[:3], date, date.year, date.month, *numbers[3:], received[name])
    assert {(r.file_name, r.line_no): tuple(r)[2:] for r in q.parse_daily_lines(spark, folder).collect()} == parsed
    assert {(r.file_name, r.line_no): r.reason for r in q.rejected_daily_lines(spark, folder).collect()} == rejected and parsed


def test_each_line_is_parsed_once(spark, data_dir):
    lines, files = (read_table(spark, f"{data_dir}/sf0.001", name) for name in ("daily_lines", "delivered_files"))
    staged = _typed(lines, {"a.csv": "NUM_POSTE;AAAAMMJJ;RR"}, {"a.csv": "01"}).where("date IS NOT NULL")
    for rows in (parse_daily_lines(lines, files), rejected_daily_lines(lines, files), staged):
        assert rows._jdf.queryExecution().optimizedPlan().toString().count("from_csv") == 1


def test_only_lines_with_quotes_or_control_characters_need_the_csv_parser(spark):
    # Lines made up for this test.
    lines = {"a;;b;": ["a", None, "b", None], "a;b": ["a", "b", None, None], 'x;"y;""z""";;1': ["x", 'y;"z"', None, "1"], " a;\tb ;c;d;e": [" a", "\tb ", "c", "d"], "": [None] * 4}
    cut = spark.createDataFrame([(line,) for line in [*lines, None]], "line string").select("line", split_line(4).alias("fields"))
    got = {r.line: [x or None for x in [*(r.fields or []), *[None] * 4][:4]] for r in cut.collect()}
    assert got == lines | {None: [None] * 4}
    assert "THEN transform(array(from_csv(" in cut._jdf.queryExecution().optimizedPlan().toString()
