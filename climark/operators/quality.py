"""Data-quality profiles of the typed and clean tables, and the cleaning report.

Statistics that share a table share one aggregate, so a profile is one
scan; the report is a small table assembled from these one-row results.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from climark.config import DEFAULT_BOUNDS, MISSING_RATE_COLUMNS
from climark.functions.rounding import rounded_mean, sql_rounded_ratio
from climark.operators.cleaning import CLEAN_ROWS_CTE, CORRECTION_COUNTS_SQL, correction_counts


def percent(part: Column, whole: Column, digits: int = 1) -> Column:
    """``100 * part / whole`` rounded half away from zero; NULL when ``whole`` is 0."""
    return rounded_mean((part * 100).cast("decimal(38,0)"), whole, digits)


def table_profile(typed: DataFrame) -> DataFrame:
    """Row count, date span and number of distinct exact station names."""
    return typed.agg(
        F.count("*").alias("total"),
        F.min("date").alias("periode_min"),
        F.max("date").alias("periode_max"),
        F.count_distinct("nom_station").alias("stations"),
    )


def _missing_aggs() -> list[Column]:
    return [F.count("*").alias("rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"_null_{name}") for name, c in MISSING_RATE_COLUMNS
    ]


def _missing_pcts() -> list[Column]:
    return [percent(F.col(f"_null_{name}"), F.col("rows")).alias(name) for name, _ in MISSING_RATE_COLUMNS]


def missing_value_rates(clean: DataFrame) -> DataFrame:
    """Percentage of NULLs in each of the six measures, to 1 decimal."""
    return clean.agg(*_missing_aggs()).select(*_missing_pcts())


def missing_rates_by_department(clean: DataFrame) -> DataFrame:
    """Row count and missing percentages of the six measures per department."""
    return (
        clean.groupBy("departement")
        .agg(*_missing_aggs())
        .select("departement", "rows", *_missing_pcts())
    )


def flag_counts(clean: DataFrame) -> DataFrame:
    """Rows per quality flag, unordered (also runs as a streaming aggregate)."""
    return clean.groupBy("data_quality").agg(F.count("*").alias("n"))


def quality_flag_counts(clean: DataFrame) -> DataFrame:
    """Rows per quality flag, largest first."""
    return flag_counts(clean).orderBy(F.desc("n"), F.asc("data_quality"))


def quality_by_department_year(clean: DataFrame) -> DataFrame:
    """Complete and partial rows per department and year."""
    return clean.groupBy("departement", "annee").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("data_quality") == "complete").alias("complete"),
        F.count_if(F.col("data_quality") == "partial").alias("partial"),
    )


def retention(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows before and after cleaning, rows removed and the share kept."""
    b = before.agg(F.count("*").alias("rows_before"))
    a = after.agg(F.count("*").alias("rows_after"))
    return b.crossJoin(a).select(
        "rows_before", "rows_after",
        (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"),
        percent(F.col("rows_after"), F.col("rows_before")).alias("pct_kept"),
    )


def _fmt_pct(c: Column) -> Column:
    return F.when(c.isNotNull(), F.format_string("%.1f", c))


def _entry(section: str, order: int, place: Column, metric: Column, value: Column) -> Column:
    return F.struct(
        F.lit(order).alias("_section_order"), place.cast("long").alias("_order"),
        F.lit(section).alias("section"), metric.alias("metric"), value.cast("string").alias("value"),
    )


def _entries(section: str, order: int, metrics: list[tuple[str, Column]]) -> Column:
    return F.array(*[_entry(section, order, F.lit(i), F.lit(m), v) for i, (m, v) in enumerate(metrics)])


def quality_report(
    before: DataFrame,
    after: DataFrame,
    bounds: Mapping[str, tuple[float, float]] = DEFAULT_BOUNDS,
    corrections: DataFrame | None = None,
) -> DataFrame:
    """The cleaning report as a table of ``(position, section, metric, value)``.

    Sections, in order: summary, corrections, missing rates, flag counts and
    thresholds.  Values are plain text: integers without separators,
    percentages with one decimal, ISO dates, NULL kept as NULL.

    ``corrections`` are the :func:`correction_counts` of ``before``, if already known.
    """
    if corrections is None:
        corrections = correction_counts(before, bounds)
    # Each row before cleaning was empty, a duplicate or reached the last step, so these counts add up to all rows.
    counted = corrections.agg(
        F.sum(F.when(F.col("step").isin("empty_rows", "duplicates", "names_standardized"), F.col("n"))).alias("rows_before"),
        F.collect_list(_entry("corrections", 2, F.col("position"), F.col("step"), F.col("n"))).alias("corrections"),
    )
    # The clean rows are read once, into a row for each flag and name; these give the totals and the flag counts.
    named = after.groupBy("data_quality", "nom_station").agg(
        F.count("*").alias("rows"), F.min("date").alias("start"), F.max("date").alias("end"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{name}") for name, c in MISSING_RATE_COLUMNS],
    )
    stats = named.rollup("data_quality").agg(
        F.grouping("data_quality").alias("_all"),
        F.sum("rows").alias("rows"),
        F.min("start").alias("period_start"),
        F.max("end").alias("period_end"),
        F.count_distinct("nom_station").alias("stations"),
        *[F.sum(f"_null_{name}").alias(f"_null_{name}") for name, _ in MISSING_RATE_COLUMNS],
    )
    # Without clean rows there is no row of totals either; the join then leaves its columns NULL.
    wide = counted.join(stats, F.lit(True), "left").withColumn("rows_after", F.coalesce("rows", F.lit(0)))
    summary = _entries("summary", 1, [
        ("rows_before", F.col("rows_before")),
        ("rows_after", F.col("rows_after")),
        ("rows_removed", F.col("rows_before") - F.col("rows_after")),
        ("pct_kept", _fmt_pct(percent(F.col("rows_after"), F.col("rows_before")))),
        ("period_start", F.date_format("period_start", "yyyy-MM-dd")),
        ("period_end", F.date_format("period_end", "yyyy-MM-dd")),
        ("stations", F.coalesce("stations", F.lit(0))),
    ])
    missing = _entries("missing", 3, [
        (name, _fmt_pct(percent(F.col(f"_null_{name}"), F.col("rows_after"))))
        for name, _ in MISSING_RATE_COLUMNS
    ])
    thresholds = _entries("thresholds", 5, [
        (c, F.lit(f"[{float(lo)!r}, {float(hi)!r}]")) for c, (lo, hi) in bounds.items()
    ])
    # Flags stand in the order of their rows, largest first.
    flag = F.array(_entry("quality", 4, -F.col("rows"), F.col("data_quality"), F.col("rows")))
    whole = F.coalesce("_all", F.lit(1)) == 1
    parts = wide.select(
        F.explode(F.when(whole, F.concat(summary, "corrections", missing, thresholds)).otherwise(flag)).alias("e")
    ).select("e.*")
    # The report holds a few dozen rows, so one ordering task numbers them.
    pos = Window.orderBy("_section_order", "_order", "metric")
    return parts.select(
        F.row_number().over(pos).cast("int").alias("position"), "section", "metric", "value"
    )


# Reference SQL (DuckDB) of the profiles.
TABLE_PROFILE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total, min(date) AS periode_min, max(date) AS periode_max,
  CAST(count(DISTINCT nom_station) AS BIGINT) AS stations
FROM station_days"""


def _missing_sql(group: str | None) -> str:
    cols = ", ".join(
        f"{sql_rounded_ratio(f'100 * count(CASE WHEN {c} IS NULL THEN 1 END)', 'count(*)', 1)} AS {name}"
        for name, c in MISSING_RATE_COLUMNS
    )
    if group is None:
        return f"WITH {CLEAN_ROWS_CTE}\nSELECT {cols} FROM clean"
    return (f"WITH {CLEAN_ROWS_CTE}\nSELECT {group}, CAST(count(*) AS BIGINT) AS rows, {cols}"
            f" FROM clean GROUP BY {group}")


MISSING_VALUE_RATES_SQL = _missing_sql(None)
MISSING_RATES_BY_DEPARTMENT_SQL = _missing_sql("departement")

QUALITY_FLAG_COUNTS_SQL = f"""WITH {CLEAN_ROWS_CTE}
SELECT data_quality, CAST(count(*) AS BIGINT) AS n FROM clean GROUP BY data_quality"""

QUALITY_BY_DEPARTMENT_YEAR_SQL = f"""WITH {CLEAN_ROWS_CTE}
SELECT departement, annee, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(CASE WHEN data_quality = 'complete' THEN 1 END) AS BIGINT) AS complete,
  CAST(count(CASE WHEN data_quality = 'partial' THEN 1 END) AS BIGINT) AS partial
FROM clean GROUP BY departement, annee"""

RETENTION_SUMMARY_SQL = f"""WITH {CLEAN_ROWS_CTE},
b AS (SELECT count(*) AS rows_before FROM station_days),
a AS (SELECT count(*) AS rows_after FROM clean)
SELECT CAST(rows_before AS BIGINT) AS rows_before, CAST(rows_after AS BIGINT) AS rows_after,
  CAST(rows_before - rows_after AS BIGINT) AS rows_removed,
  {sql_rounded_ratio('100 * rows_after', 'rows_before', 1)} AS pct_kept
FROM b, a"""

_REPORT_VALUES = f"""WITH {CLEAN_ROWS_CTE},
b AS (SELECT count(*) AS n FROM station_days),
a AS (SELECT count(*) AS n, min(date) AS d0, max(date) AS d1, count(DISTINCT nom_station) AS st,
        {", ".join(f"count(CASE WHEN {c} IS NULL THEN 1 END) AS {name}" for name, c in MISSING_RATE_COLUMNS)}
      FROM clean),
corr AS ({{corrections}}),
flags AS (SELECT data_quality, count(*) AS n FROM clean GROUP BY data_quality),
rows AS (
  SELECT 1 AS so, 0 AS o, 'summary' AS section, 'rows_before' AS metric, CAST(b.n AS VARCHAR) AS value FROM b
  UNION ALL SELECT 1, 1, 'summary', 'rows_after', CAST(a.n AS VARCHAR) FROM a
  UNION ALL SELECT 1, 2, 'summary', 'rows_removed', CAST(b.n - a.n AS VARCHAR) FROM a, b
  UNION ALL SELECT 1, 3, 'summary', 'pct_kept', printf('%.1f', {sql_rounded_ratio('100 * a.n', 'b.n', 1)}) FROM a, b
  UNION ALL SELECT 1, 4, 'summary', 'period_start', strftime(a.d0, '%Y-%m-%d') FROM a
  UNION ALL SELECT 1, 5, 'summary', 'period_end', strftime(a.d1, '%Y-%m-%d') FROM a
  UNION ALL SELECT 1, 6, 'summary', 'stations', CAST(a.st AS VARCHAR) FROM a
  UNION ALL SELECT 2, position, 'corrections', step, CAST(n AS VARCHAR) FROM corr
  {" ".join(f"UNION ALL SELECT 3, {i}, 'missing', '{name}', printf('%.1f', {sql_rounded_ratio(f'100 * a.{name}', 'a.n', 1)}) FROM a" for i, (name, _) in enumerate(MISSING_RATE_COLUMNS))}
  UNION ALL SELECT 4, row_number() OVER (ORDER BY n DESC, data_quality), 'quality', data_quality, CAST(n AS VARCHAR) FROM flags
  UNION ALL SELECT 5, 0, 'thresholds', 'temp_min', '[-40.0, 40.0]'
  UNION ALL SELECT 5, 1, 'thresholds', 'temp_max', '[-30.0, 50.0]'
  UNION ALL SELECT 5, 2, 'thresholds', 'temp_moyenne', '[-35.0, 45.0]'
  UNION ALL SELECT 5, 3, 'thresholds', 'precipitation', '[0.0, 500.0]'
  UNION ALL SELECT 5, 4, 'thresholds', 'vent_moyen', '[0.0, 100.0]')
SELECT CAST(row_number() OVER (ORDER BY so, o) AS INTEGER) AS position, section, metric, value FROM rows"""

QUALITY_REPORT_SQL = _REPORT_VALUES.replace("{corrections}", CORRECTION_COUNTS_SQL)
