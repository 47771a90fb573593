"""Parse delivered ``;``-separated department files stored as text lines.

Each file's header (line 1) is split once per file; data lines are parsed by
Spark's CSV reader (``from_csv``: ``"`` quoting, doubled quotes inside
quotes) into positional fields, and every wanted column is bound to the
position its name has in that file's header.  Files therefore may order,
add or omit columns freely.  The header table holds one row per file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climark.config import (
    DATE_HEADER,
    HEADER_COLUMNS,
    MAX_NOM_STATION_LENGTH,
    MAX_NUM_POSTE_LENGTH,
    MISSING_TOKENS,
    NUMBER_HEADERS,
    TEXT_HEADERS,
)
from climark.functions.dates import parse_date
from climark.functions.numbers import parse_number
from climark.functions.text import null_if_missing

# The parser takes a new input buffer for each line; by default that is 2 MB.
CSV_OPTIONS = {"sep": ";", "quote": '"', "escape": '"', "mode": "PERMISSIVE", "inputBufferSize": "1024"}
NEEDS_PARSER = r'["\x00-\x08\x0A-\x1F]'

PARSED_COLUMNS = [
    "file_name", "line_no", "num_poste", "nom_station", "lat", "lon", "altitude", "date",
    "annee", "mois", "temp_moyenne", "temp_max", "temp_min", "precipitation", "duree_gel",
    "vent_moyen", "departement",
]


def received_files(files: DataFrame) -> DataFrame:
    """Files that arrived, once each (a delivery logged twice counts once)."""
    return files.where(F.col("received_at").isNotNull()).dropDuplicates(["file_name"])


def received_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of received files with their department; repeated line numbers once.

    A file re-delivered whole repeats each ``(file_name, line_no)``; the
    de-duplication is a partial aggregate, combined on the map side.
    """
    rec = received_files(files).select("file_name", "departement")
    return lines.join(rec, "file_name").dropDuplicates(["file_name", "line_no"])


def file_headers(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per received file: header fields and the 1-based position of each wanted column (0 if absent).

    Only line 1 of each file is read, a filter the Parquet scan pushes down,
    so the header table costs a small fraction of a pass over the lines.
    """
    names = received_files(files).select("file_name")
    h = (
        lines.where(F.col("line_no") == 1).join(names, "file_name")
        .dropDuplicates(["file_name"])
        .select("file_name", F.split(F.col("line"), ";", -1).alias("header"))
    )
    return h.select(
        "file_name",
        F.size("header").alias("width"),
        *[F.array_position("header", name).cast("int").alias(f"_pos_{name}") for name in HEADER_COLUMNS],
    )


def split_line(width: int) -> Column:
    """The fields of ``line`` as an array, at least those of the first ``width`` that it has, one row for each line.

    Only lines with quotes or control characters need the CSV parser, which takes most of a
    line's time; all others are cut at each separator.  Exploding the one array of fields keeps
    this in a step of its own.  As a plain column it would be repeated for every field that a
    later filter or column reads.
    """
    names = [f"f{i}" for i in range(max(width, 1))]
    parsed = F.from_csv("line", ", ".join(f"{name} STRING" for name in names), CSV_OPTIONS)
    quoted = F.transform(F.array(parsed), lambda csv: F.array(*[csv[name] for name in names]))
    return F.explode(F.when(F.col("line").rlike(NEEDS_PARSER), quoted).otherwise(F.array(F.split("line", CSV_OPTIONS["sep"], -1))))


def _field(fields: Column, name: str) -> Column:
    pos = F.col(f"_pos_{name}")
    raw = F.when(pos > 0, F.try_element_at(fields, pos))
    return null_if_missing(raw, MISSING_TOKENS)


def bind_fields(received: DataFrame, headers: DataFrame, width: int) -> DataFrame:
    """Data lines with every wanted field bound by header name, still as text.

    Adds ``has_date_column``; ``width`` is the widest header, so surplus
    trailing fields on a line are dropped by the CSV parser.
    """
    data = received.where(F.col("line_no") > 1).join(headers, "file_name", "left")
    return data.select("*", split_line(width).alias("_fields")).select(
        "file_name", "line_no", "line", "departement",
        F.coalesce(F.col(f"_pos_{DATE_HEADER}") > 0, F.lit(False)).alias("has_date_column"),
        *[_field(F.col("_fields"), name).alias(f"_raw_{name}") for name in HEADER_COLUMNS],
    )


def header_width(headers: DataFrame) -> int:
    """Widest header of the received files (one small aggregate)."""
    w = headers.agg(F.max("width")).first()[0]
    return int(w or 1)


def type_fields(bound: DataFrame, own: Sequence[str] = ()) -> DataFrame:
    """Typed observation columns from bound text fields; ``date`` NULL when invalid.

    The ``own`` columns are kept as they are.
    """
    typed = {HEADER_COLUMNS[h]: F.col(f"_raw_{h}") for h in TEXT_HEADERS}
    # One expression parses all numbers: written out for each column, the generated code would be too long to compile.
    bound = bound.withColumn("_numbers", F.transform(F.array(*[f"_raw_{h}" for h in NUMBER_HEADERS]), parse_number))
    typed.update({HEADER_COLUMNS[h]: F.get("_numbers", F.lit(i)) for i, h in enumerate(NUMBER_HEADERS)})
    date = F.when(F.col("has_date_column"), parse_date(F.col(f"_raw_{DATE_HEADER}")))
    return bound.select(
        "file_name", "line_no", "line", "has_date_column", "departement", *own,
        date.alias("date"), *[c.alias(n) for n, c in typed.items()],
    ).withColumns({"annee": F.year("date"), "mois": F.month("date")})


def bound_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Every data line of every received file, typed, valid or not."""
    headers = file_headers(lines, files)
    return type_fields(bind_fields(received_lines(lines, files), headers, header_width(headers)))


def parse_daily_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Typed observation rows: one per data line with a real ``YYYYMMDD`` date."""
    return bound_lines(lines, files).where(F.col("date").isNotNull()).select(*PARSED_COLUMNS)


def rejected_daily_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Data lines that give no row, with the reason: no date column or invalid date."""
    return (
        bound_lines(lines, files)
        .where(F.col("date").isNull())
        .select(
            "file_name", "line_no", "line",
            F.when(F.col("has_date_column"), "invalid_date").otherwise("no_date_column").alias("reason"),
        )
    )


def too_long() -> Column:
    """True when a text value exceeds the width the typed table accepts."""
    return (F.length("num_poste") > MAX_NUM_POSTE_LENGTH) | (F.length("nom_station") > MAX_NOM_STATION_LENGTH)
