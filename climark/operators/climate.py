"""Aggregates behind the climate dashboard.

All of them read clean rows of lowland stations (altitude strictly below
500 m; NULL altitude excluded), optionally for a set of years.  Rows whose
measure is NULL are left out, so a station that does not report a measure
never counts as zero.  Totals and day counts are formed per station and
year first, then averaged over stations, so results do not track the size
of the network.  Every aggregation is a partial/final pair: map tasks
combine their rows before the shuffle, and the shuffled data is at most one
row per group and task.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climark.config import (
    DROUGHT_MM,
    HOT_DAY_THRESHOLD,
    HOTTEST_YEARS_N,
    LOWLAND_MAX_ALTITUDE,
    WARMEST_STATIONS_N,
    WETTEST_STATIONS_N,
)
from climark.functions.rounding import (
    exact_sum,
    rounded_mean,
    rounded_sum,
    sql_rounded_mean,
    sql_rounded_sum,
)
from climark.operators.cleaning import CLEAN_ROWS_CTE

STATION_POSITION = ["num_poste", "nom_station", "lat", "lon"]


def lowland(
    clean: DataFrame,
    years: Iterable[int] | None = None,
    max_altitude: float = LOWLAND_MAX_ALTITUDE,
) -> DataFrame:
    """Dashboard input: lowland rows, optionally for some years only.

    Both predicates reach the Parquet scan of a stored clean table.  The span of the
    years is also a condition on ``date``, a key of the de-duplication, so it reaches
    the scan when the rows are cleaned on the way.
    """
    rows = clean.where(F.col("altitude") < max_altitude)
    if years is not None:
        years = sorted(int(y) for y in years)
        rows = rows.where(F.col("annee").isin(years))
        if years:
            rows = rows.where(F.col("date").between(date(years[0], 1, 1), date(years[-1], 12, 31)))
    return rows


def mean_by(rows: DataFrame, keys: list[str], measure: str, out: str, digits: int = 2) -> DataFrame:
    """Exactly rounded mean of ``measure`` per group, over its non-NULL rows."""
    return (
        rows.where(F.col(measure).isNotNull())
        .groupBy(*keys)
        .agg(exact_sum(F.col(measure)).alias("_s"), F.count(measure).alias("_n"))
        .select(*keys, rounded_mean(F.col("_s"), F.col("_n"), digits).alias(out))
    )


def station_key() -> Column:
    """Station identity for per-station totals: the id, NULL ids as one station."""
    return F.col("num_poste")


def yearly_mean_temperature(rows: DataFrame) -> DataFrame:
    """Mean daily temperature per year; each daily row weighs the same."""
    return mean_by(rows, ["annee"], "temp_moyenne", "temp_moy")


def station_mean_temperature(rows: DataFrame) -> DataFrame:
    """Mean temperature per station id, name and position (pin map)."""
    return mean_by(rows, STATION_POSITION, "temp_moyenne", "temp_moy")


def _station_year_totals(rows: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    keys = ["num_poste", "annee"] + (extra_keys or [])
    return (
        rows.where(F.col("precipitation").isNotNull())
        .groupBy(*keys)
        .agg(exact_sum(F.col("precipitation")).alias("total"))
    )


def yearly_precipitation(rows: DataFrame) -> DataFrame:
    """Mean over stations of each station's yearly rain total, mm to 1 decimal."""
    return (
        _station_year_totals(rows)
        .groupBy("annee")
        .agg(F.sum("total").alias("_s"), F.count("total").alias("_n"))
        .select("annee", rounded_mean(F.col("_s"), F.col("_n"), 1).alias("precip_mm"))
    )


def yearly_max_temperature(rows: DataFrame) -> DataFrame:
    """Highest daily maximum of each year."""
    return (
        rows.where(F.col("temp_max").isNotNull())
        .groupBy("annee")
        .agg(F.max("temp_max").alias("temp_record"))
    )


def summer_heat_by_station(rows: DataFrame) -> DataFrame:
    """Mean daily maximum in June to August per station id, name and position."""
    summer = rows.where(F.col("mois").isin(6, 7, 8))
    return mean_by(summer, STATION_POSITION, "temp_max", "temp_max_moy")


def warmest_stations(rows: DataFrame, n: int = WARMEST_STATIONS_N) -> DataFrame:
    """Top ``n`` station names by mean temperature; stations sharing a name pool rows.

    Sorted on the rounded value, ties by name in code-point order; planned
    as a per-partition top-k followed by a final merge of ``n`` rows each.
    """
    named = rows.where(F.col("nom_station").isNotNull())
    return (
        mean_by(named, ["nom_station"], "temp_moyenne", "temp_moy")
        .orderBy(F.desc("temp_moy"), F.asc("nom_station"))
        .limit(n)
    )


def station_name_temperature_series(rows: DataFrame, names: Iterable[str] | None = None) -> DataFrame:
    """Mean temperature per station name and year, optionally for some names."""
    named = rows.where(F.col("nom_station").isNotNull())
    if names is not None:
        named = named.where(F.col("nom_station").isin(list(names)))
    return mean_by(named, ["nom_station", "annee"], "temp_moyenne", "temp_moy")


def _mean_of_station_counts(rows: DataFrame, measure: str, hit: Column, out: str) -> DataFrame:
    per_station = (
        rows.where(F.col(measure).isNotNull())
        .groupBy(station_key().alias("num_poste"), "annee")
        .agg(F.count_if(hit).alias("days"))
    )
    return (
        per_station.groupBy("annee")
        .agg(F.sum("days").cast("decimal(24,0)").alias("_s"), F.count("days").alias("_n"))
        .select("annee", rounded_mean(F.col("_s"), F.col("_n"), 2).alias(out))
    )


def frost_days_per_year(rows: DataFrame) -> DataFrame:
    """Mean over station-years reporting frost duration of days with any frost."""
    return _mean_of_station_counts(rows, "duree_gel", F.col("duree_gel") > 0, "frost_days")


def yearly_mean_wind(rows: DataFrame) -> DataFrame:
    """Mean daily wind speed per year."""
    return mean_by(rows, ["annee"], "vent_moyen", "vent_moy")


def hot_days_per_year(rows: DataFrame, threshold: float = HOT_DAY_THRESHOLD) -> DataFrame:
    """Mean over station-years of days with maximum strictly above ``threshold``."""
    return _mean_of_station_counts(rows, "temp_max", F.col("temp_max") > threshold, "hot_days")


MONTH_COLUMNS = [f"m{m:02d}" for m in range(1, 13)]


def monthly_temperature_heatmap(rows: DataFrame) -> DataFrame:
    """Mean temperature by year (rows) and month (columns ``m01``..``m12``).

    A pivot written as conditional aggregates in a single grouping, so the
    twelve columns always exist and the table is aggregated in one shuffle.
    """
    t = rows.where(F.col("temp_moyenne").isNotNull())
    aggs = []
    for m in range(1, 13):
        v = F.when(F.col("mois") == m, F.col("temp_moyenne"))
        aggs += [exact_sum(v).alias(f"_s{m}"), F.count(v).alias(f"_n{m}")]
    g = t.groupBy("annee").agg(*aggs)
    return g.select(
        "annee",
        *[rounded_mean(F.col(f"_s{m}"), F.col(f"_n{m}"), 2).alias(MONTH_COLUMNS[m - 1])
          for m in range(1, 13)],
    )


def hottest_years(rows: DataFrame, n: int = HOTTEST_YEARS_N) -> DataFrame:
    """The ``n`` years with the highest daily maximum, ties by earlier year."""
    return yearly_max_temperature(rows).orderBy(F.desc("temp_record"), F.asc("annee")).limit(n)


def precipitation_extremes(rows: DataFrame, drought_mm: float = DROUGHT_MM) -> DataFrame:
    """Yearly spread of station rain totals against a drought line.

    ``dry_stations`` counts totals strictly below the line; ``is_drought``
    compares the rounded mean with it.
    """
    line = F.lit(drought_mm).cast("decimal(24,6)")
    g = _station_year_totals(rows).groupBy("annee").agg(
        F.min("total").alias("_lo"),
        F.sum("total").alias("_s"),
        F.count("total").alias("_n"),
        F.max("total").alias("_hi"),
        F.count_if(F.col("total") < line).alias("dry_stations"),
    )
    mean = rounded_mean(F.col("_s"), F.col("_n"), 1)
    return g.select(
        "annee",
        rounded_sum(F.col("_lo"), 1).alias("min_mm"),
        mean.alias("mean_mm"),
        rounded_sum(F.col("_hi"), 1).alias("max_mm"),
        F.col("dry_stations").cast("long").alias("dry_stations"),
        (mean < drought_mm).alias("is_drought"),
    )


def wettest_stations(rows: DataFrame, n: int = WETTEST_STATIONS_N) -> DataFrame:
    """Top ``n`` station names by mean yearly rain total, ties by name."""
    totals = _station_year_totals(rows.where(F.col("nom_station").isNotNull()), ["nom_station"])
    return (
        totals.groupBy("nom_station")
        .agg(F.sum("total").alias("_s"), F.count("total").alias("_n"))
        .select("nom_station", rounded_mean(F.col("_s"), F.col("_n"), 1).alias("precip_mm"))
        .orderBy(F.desc("precip_mm"), F.asc("nom_station"))
        .limit(n)
    )


def monthly_precipitation(rows: DataFrame) -> DataFrame:
    """Mean rain total of each calendar month over all stations and years."""
    totals = _station_year_totals(rows, ["mois"])
    return (
        totals.groupBy("mois")
        .agg(F.sum("total").alias("_s"), F.count("total").alias("_n"))
        .select("mois", rounded_mean(F.col("_s"), F.col("_n"), 1).alias("precip_mm"))
    )


def department_year_temperature(rows: DataFrame) -> DataFrame:
    """Mean temperature and day count per department and year."""
    return (
        rows.where(F.col("temp_moyenne").isNotNull())
        .groupBy("departement", "annee")
        .agg(exact_sum(F.col("temp_moyenne")).alias("_s"), F.count("*").alias("n_days"))
        .select("departement", "annee", "n_days",
                rounded_mean(F.col("_s"), F.col("n_days"), 2).alias("temp_moy"))
    )


# Reference SQL (DuckDB) of the dashboard aggregates, over the clean rows.
_LOW = f"WITH {CLEAN_ROWS_CTE},\nlow AS (SELECT * FROM clean WHERE altitude < 500)"

YEARLY_MEAN_TEMPERATURE_SQL = f"""{_LOW}
SELECT annee, {sql_rounded_mean('temp_moyenne', 2)} AS temp_moy
FROM low WHERE temp_moyenne IS NOT NULL GROUP BY annee"""

STATION_MEAN_TEMPERATURE_SQL = f"""{_LOW}
SELECT num_poste, nom_station, lat, lon, {sql_rounded_mean('temp_moyenne', 2)} AS temp_moy
FROM low WHERE temp_moyenne IS NOT NULL GROUP BY num_poste, nom_station, lat, lon"""

YEARLY_PRECIPITATION_SQL = f"""{_LOW},
t AS (SELECT num_poste, annee, sum(CAST(precipitation AS DECIMAL(18,6))) AS total
      FROM low WHERE precipitation IS NOT NULL GROUP BY num_poste, annee)
SELECT annee, {sql_rounded_mean('total', 1)} AS precip_mm FROM t GROUP BY annee"""

YEARLY_MAX_TEMPERATURE_SQL = f"""{_LOW}
SELECT annee, max(temp_max) AS temp_record FROM low WHERE temp_max IS NOT NULL GROUP BY annee"""

SUMMER_HEAT_BY_STATION_SQL = f"""{_LOW}
SELECT num_poste, nom_station, lat, lon, {sql_rounded_mean('temp_max', 2)} AS temp_max_moy
FROM low WHERE mois IN (6, 7, 8) AND temp_max IS NOT NULL GROUP BY num_poste, nom_station, lat, lon"""

WARMEST_STATIONS_SQL = f"""{_LOW},
m AS (SELECT nom_station, {sql_rounded_mean('temp_moyenne', 2)} AS temp_moy
      FROM low WHERE nom_station IS NOT NULL AND temp_moyenne IS NOT NULL GROUP BY nom_station)
SELECT * FROM m ORDER BY temp_moy DESC, nom_station COLLATE "binary" ASC LIMIT 20"""

STATION_NAME_TEMPERATURE_SERIES_SQL = f"""{_LOW}
SELECT nom_station, annee, {sql_rounded_mean('temp_moyenne', 2)} AS temp_moy
FROM low WHERE nom_station IS NOT NULL AND temp_moyenne IS NOT NULL GROUP BY nom_station, annee"""

FROST_DAYS_PER_YEAR_SQL = f"""{_LOW},
t AS (SELECT num_poste, annee, count(CASE WHEN duree_gel > 0 THEN 1 END) AS days
      FROM low WHERE duree_gel IS NOT NULL GROUP BY num_poste, annee)
SELECT annee, {sql_rounded_mean('days', 2)} AS frost_days FROM t GROUP BY annee"""

YEARLY_MEAN_WIND_SQL = f"""{_LOW}
SELECT annee, {sql_rounded_mean('vent_moyen', 2)} AS vent_moy
FROM low WHERE vent_moyen IS NOT NULL GROUP BY annee"""

HOT_DAYS_PER_YEAR_SQL = f"""{_LOW},
t AS (SELECT num_poste, annee, count(CASE WHEN temp_max > 35 THEN 1 END) AS days
      FROM low WHERE temp_max IS NOT NULL GROUP BY num_poste, annee)
SELECT annee, {sql_rounded_mean('days', 2)} AS hot_days FROM t GROUP BY annee"""

MONTHLY_TEMPERATURE_HEATMAP_SQL = f"""{_LOW}
SELECT annee, {", ".join(
    f"{sql_rounded_mean(f'CASE WHEN mois = {m} THEN temp_moyenne END', 2)} AS m{m:02d}"
    for m in range(1, 13))}
FROM low WHERE temp_moyenne IS NOT NULL GROUP BY annee"""

HOTTEST_YEARS_SQL = f"""{_LOW}
SELECT annee, max(temp_max) AS temp_record FROM low WHERE temp_max IS NOT NULL
GROUP BY annee ORDER BY temp_record DESC, annee ASC LIMIT 10"""

PRECIPITATION_EXTREMES_SQL = f"""{_LOW},
t AS (SELECT num_poste, annee, sum(CAST(precipitation AS DECIMAL(18,6))) AS total
      FROM low WHERE precipitation IS NOT NULL GROUP BY num_poste, annee),
y AS (SELECT annee, CAST(round(min(total), 1) AS DOUBLE) AS min_mm,
        {sql_rounded_mean('total', 1)} AS mean_mm,
        CAST(round(max(total), 1) AS DOUBLE) AS max_mm,
        CAST(count(CASE WHEN total < 500 THEN 1 END) AS BIGINT) AS dry_stations
      FROM t GROUP BY annee)
SELECT *, mean_mm < 500 AS is_drought FROM y"""

WETTEST_STATIONS_SQL = f"""{_LOW},
t AS (SELECT num_poste, nom_station, annee, sum(CAST(precipitation AS DECIMAL(18,6))) AS total
      FROM low WHERE nom_station IS NOT NULL AND precipitation IS NOT NULL
      GROUP BY num_poste, nom_station, annee),
m AS (SELECT nom_station, {sql_rounded_mean('total', 1)} AS precip_mm FROM t GROUP BY nom_station)
SELECT * FROM m ORDER BY precip_mm DESC, nom_station COLLATE "binary" ASC LIMIT 10"""

MONTHLY_PRECIPITATION_SQL = f"""{_LOW},
t AS (SELECT num_poste, annee, mois, sum(CAST(precipitation AS DECIMAL(18,6))) AS total
      FROM low WHERE precipitation IS NOT NULL GROUP BY num_poste, annee, mois)
SELECT CAST(mois AS INTEGER) AS mois, {sql_rounded_mean('total', 1)} AS precip_mm FROM t GROUP BY mois"""

DEPARTMENT_YEAR_TEMPERATURE_SQL = f"""{_LOW}
SELECT departement, annee, CAST(count(*) AS BIGINT) AS n_days, {sql_rounded_mean('temp_moyenne', 2)} AS temp_moy
FROM low WHERE temp_moyenne IS NOT NULL GROUP BY departement, annee"""


# Reference period of the monthly normals (inclusive years).
NORMAL_YEARS = (1991, 2020)


def station_monthly_anomaly(rows: DataFrame, base: tuple[int, int] = NORMAL_YEARS) -> DataFrame:
    """Each station's monthly mean temperature against its own normal for that month.

    The normal is the station's mean daily temperature in that calendar
    month over the years of ``base``.  One pass forms exact monthly sums per
    station, year and month; the normals are re-aggregated from those
    partials, so the daily rows are read once.  ``anomaly`` is the monthly
    mean minus the normal, both rounded to 2 decimals.  Months of stations
    without any reading in the base period have no normal and no row.
    """
    lo, hi = base
    t = rows.where(F.col("num_poste").isNotNull() & F.col("temp_moyenne").isNotNull())
    monthly = t.groupBy("num_poste", "annee", "mois").agg(
        exact_sum(F.col("temp_moyenne")).alias("_s"), F.count("temp_moyenne").alias("_n")
    )
    normals = (
        monthly.where(F.col("annee").between(lo, hi))
        .groupBy("num_poste", "mois")
        .agg(F.sum("_s").alias("_ns"), F.sum("_n").alias("_nn"))
        .select("num_poste", "mois", rounded_mean(F.col("_ns"), F.col("_nn"), 2).alias("normal"))
    )
    out = monthly.select(
        "num_poste", "annee", "mois", rounded_mean(F.col("_s"), F.col("_n"), 2).alias("temp_moy")
    ).join(normals, ["num_poste", "mois"])
    return out.select(
        "num_poste", "annee", "mois", "temp_moy", "normal",
        F.round(F.col("temp_moy") - F.col("normal"), 2).alias("anomaly"),
    )


STATION_MONTHLY_ANOMALY_SQL = f"""WITH {CLEAN_ROWS_CTE},
t AS (SELECT * FROM clean WHERE num_poste IS NOT NULL AND temp_moyenne IS NOT NULL),
m AS (SELECT num_poste, annee, mois, {sql_rounded_mean('temp_moyenne', 2)} AS temp_moy
      FROM t GROUP BY num_poste, annee, mois),
n AS (SELECT num_poste, mois, {sql_rounded_mean('temp_moyenne', 2)} AS normal
      FROM t WHERE annee BETWEEN {NORMAL_YEARS[0]} AND {NORMAL_YEARS[1]} GROUP BY num_poste, mois)
SELECT m.num_poste, m.annee, m.mois, m.temp_moy, n.normal, round(m.temp_moy - n.normal, 2) AS anomaly
FROM m JOIN n ON m.num_poste = n.num_poste AND m.mois = n.mois"""
