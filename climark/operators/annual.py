"""Annual station summary: one row per station id, name, position and year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climark.functions.rounding import (
    any_parts,
    mean_of_parts,
    sql_rounded_mean,
    sql_rounded_sum,
    sum_of_parts,
)
from climark.operators.cleaning import CLEAN_ROWS_CTE
from climark.schema import ANNUAL_KEYS

_MEANS = {
    "temp_moy_annuelle": "temp_moyenne",
    "temp_max_annuelle": "temp_max",
    "temp_min_annuelle": "temp_min",
    "vent_moyen_annuel": "vent_moyen",
}


_PARTS = [*_MEANS.values(), "precipitation"]


def annual_parts(df: DataFrame) -> DataFrame:
    """Partial sums of the annual summary, which those of other rows can be added to."""
    return df.where(F.col("temp_moyenne").isNotNull()).groupBy(*ANNUAL_KEYS).agg(
        F.sum("altitude").alias("altitude_sum"), F.count("altitude").alias("altitude_n"),
        *[part.alias(f"{c}_{name}") for c in _PARTS for name, part in any_parts(F.col(c)).items()],
        F.count_if(F.col("temp_min") < 0).alias("jours_gel"),
    )


def merge_annual_parts(parts: DataFrame) -> DataFrame:
    """One row of partial sums for each station and year, from several tables of them."""
    keep = [c for c in parts.columns if c not in ANNUAL_KEYS]
    return parts.groupBy(*ANNUAL_KEYS).agg(*[(F.max(c) if c.endswith("_large") else F.sum(c)).alias(c) for c in keep])


def summarise_annual_parts(parts: DataFrame) -> DataFrame:
    """The annual summary of merged partial sums."""
    part = lambda c: {name: F.col(f"{c}_{name}") for name in ("exact", "rough", "n", "large")}
    return parts.select(
        "num_poste", "nom_station", "lat", "lon", F.try_divide("altitude_sum", "altitude_n").alias("altitude"), "annee",
        *[mean_of_parts(part(_MEANS[out]), 2).alias(out) for out in ("temp_moy_annuelle", "temp_max_annuelle", "temp_min_annuelle")],
        sum_of_parts(part("precipitation"), 1).alias("precipitations_totales"),
        mean_of_parts(part("vent_moyen"), 2).alias("vent_moyen_annuel"), F.col("jours_gel").cast("long").alias("jours_gel"),
    )


def annual_summary(df: DataFrame) -> DataFrame:
    """Yearly means, rain total and frost days per station, name, position and year.

    Only rows with a daily mean temperature count.  A station renamed or
    moved during a year gives several rows; NULL key parts group together.
    Means are rounded to 2 decimals and the total to 1, exactly;
    ``jours_gel`` counts days with ``temp_min < 0``.  Works on typed or
    cleaned rows alike.
    """
    return summarise_annual_parts(annual_parts(df))


def _annual_summary_sql(source: str) -> str:
    return f"""
SELECT num_poste, nom_station, lat, lon, avg(altitude) AS altitude, annee,
  {sql_rounded_mean('temp_moyenne', 2)} AS temp_moy_annuelle,
  {sql_rounded_mean('temp_max', 2)} AS temp_max_annuelle,
  {sql_rounded_mean('temp_min', 2)} AS temp_min_annuelle,
  {sql_rounded_sum('precipitation', 1)} AS precipitations_totales,
  {sql_rounded_mean('vent_moyen', 2)} AS vent_moyen_annuel,
  CAST(count(CASE WHEN temp_min < 0 THEN 1 END) AS BIGINT) AS jours_gel
FROM {source} WHERE temp_moyenne IS NOT NULL
GROUP BY num_poste, nom_station, lat, lon, annee"""


# Reference SQL (DuckDB): the summary over the stored typed rows, and over
# the clean rows.
REFRESH_ANNUAL_SUMMARY_SQL = _annual_summary_sql("station_days")
ANNUAL_SUMMARY_CLEAN_SQL = f"WITH {CLEAN_ROWS_CTE}\n{_annual_summary_sql('clean')}"
