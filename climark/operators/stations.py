"""Per-station views of the clean table: identities, coverage, trends, history."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climark.config import LOWLAND_MAX_ALTITUDE, WARMING_TREND_MIN_YEARS
from climark.operators.cleaning import CLEAN_ROWS_CTE

IDENTITY = ["num_poste", "nom_station", "lat", "lon", "altitude"]


def station_identity_variants(clean: DataFrame) -> DataFrame:
    """Each distinct name, position and altitude a station id was stored under.

    The variant count per station is a window over the already aggregated
    variants, a handful of rows per station.
    """
    v = (
        clean.where(F.col("num_poste").isNotNull())
        .groupBy(*IDENTITY)
        .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
             F.count("*").alias("n_rows"))
    )
    return v.withColumn("n_variants", F.count("*").over(Window.partitionBy("num_poste")))


def station_year_coverage(clean: DataFrame) -> DataFrame:
    """Rows, complete rows, date span and measured days per station and year."""
    return clean.groupBy("num_poste", "annee").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("data_quality") == "complete").alias("complete_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("temp_moyenne").alias("tm_days"),
        F.count("precipitation").alias("rr_days"),
    )


def stations_per_department(clean: DataFrame, max_altitude: float = LOWLAND_MAX_ALTITUDE) -> DataFrame:
    """Distinct station ids and names, rows and lowland names per department."""
    return clean.groupBy("departement").agg(
        F.count_distinct("num_poste").alias("station_ids"),
        F.count_distinct("nom_station").alias("station_names"),
        F.count("*").alias("rows"),
        F.count_distinct(F.when(F.col("altitude") < max_altitude, F.col("nom_station"))).alias("lowland_names"),
    )


def station_warming_trend(clean: DataFrame, min_years: int = WARMING_TREND_MIN_YEARS) -> DataFrame:
    """Least-squares slope of yearly mean temperature on year, per decade.

    Yearly means pool all names and positions of a station id; each year
    weighs the same.  Stations with fewer than ``min_years`` years are left
    out.
    """
    yearly = (
        clean.where(F.col("num_poste").isNotNull() & F.col("temp_moyenne").isNotNull())
        .groupBy("num_poste", "annee")
        .agg(F.avg("temp_moyenne").alias("y"))
    )
    return (
        yearly.groupBy("num_poste")
        .agg(
            F.count("*").alias("n_years"),
            F.min("annee").alias("first_year"),
            F.max("annee").alias("last_year"),
            F.avg("y").alias("mean_temp"),
            (F.regr_slope(F.col("y"), F.col("annee").cast("double")) * 10).alias("slope_per_decade"),
        )
        .where(F.col("n_years") >= min_years)
    )


def station_daily_history(
    clean: DataFrame,
    station: str,
    from_date: _dt.date | str | None = None,
    to_date: _dt.date | str | None = None,
) -> DataFrame:
    """One station's clean daily rows over an inclusive date range.

    The station id matches exactly.  Both predicates are on the
    deduplication key, so Catalyst pushes them below the window into the
    scan, where a table clustered by station and date skips most row groups.
    """
    rows = clean.where(F.col("num_poste") == F.lit(station))
    if from_date is not None:
        rows = rows.where(F.col("date") >= F.lit(from_date).cast("date"))
    if to_date is not None:
        rows = rows.where(F.col("date") <= F.lit(to_date).cast("date"))
    return rows.select(
        "date", "id", "nom_station", "lat", "lon", "altitude", "temp_moyenne", "temp_max",
        "temp_min", "precipitation", "duree_gel", "vent_moyen", "data_quality",
    )


# Reference SQL (DuckDB).
STATION_IDENTITY_VARIANTS_SQL = f"""WITH {CLEAN_ROWS_CTE},
v AS (SELECT num_poste, nom_station, lat, lon, altitude, min(date) AS first_date, max(date) AS last_date,
        CAST(count(*) AS BIGINT) AS n_rows
      FROM clean WHERE num_poste IS NOT NULL GROUP BY num_poste, nom_station, lat, lon, altitude)
SELECT *, CAST(count(*) OVER (PARTITION BY num_poste) AS BIGINT) AS n_variants FROM v"""

STATION_YEAR_COVERAGE_SQL = f"""WITH {CLEAN_ROWS_CTE}
SELECT num_poste, annee, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(CASE WHEN data_quality = 'complete' THEN 1 END) AS BIGINT) AS complete_rows,
  min(date) AS first_date, max(date) AS last_date,
  CAST(count(temp_moyenne) AS BIGINT) AS tm_days, CAST(count(precipitation) AS BIGINT) AS rr_days
FROM clean GROUP BY num_poste, annee"""

STATIONS_PER_DEPARTMENT_SQL = f"""WITH {CLEAN_ROWS_CTE}
SELECT departement, CAST(count(DISTINCT num_poste) AS BIGINT) AS station_ids,
  CAST(count(DISTINCT nom_station) AS BIGINT) AS station_names, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT CASE WHEN altitude < 500 THEN nom_station END) AS BIGINT) AS lowland_names
FROM clean GROUP BY departement"""

STATION_WARMING_TREND_SQL = f"""WITH {CLEAN_ROWS_CTE},
y AS (SELECT num_poste, annee, avg(temp_moyenne) AS y FROM clean
      WHERE num_poste IS NOT NULL AND temp_moyenne IS NOT NULL GROUP BY num_poste, annee)
SELECT num_poste, CAST(count(*) AS BIGINT) AS n_years, CAST(min(annee) AS INTEGER) AS first_year,
  CAST(max(annee) AS INTEGER) AS last_year, avg(y) AS mean_temp,
  10 * regr_slope(y, CAST(annee AS DOUBLE)) AS slope_per_decade
FROM y GROUP BY num_poste HAVING count(*) >= 10"""

STATION_DAILY_HISTORY_SQL = f"""WITH {CLEAN_ROWS_CTE}
SELECT date, id, nom_station, lat, lon, altitude, temp_moyenne, temp_max, temp_min, precipitation,
  duree_gel, vent_moyen, data_quality
FROM clean WHERE num_poste = '13999001'"""
