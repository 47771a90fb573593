"""Department and region views, and their boundary geometries.

Means by region are formed from exact per-department sums and counts, so
the daily fact rows never join the lookup: only the aggregated departments
(a few rows per department) are matched to regions and boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climark.functions.rounding import exact_sum, rounded_mean, sql_rounded_mean
from climark.operators.climate import _LOW
from climark.operators.cleaning import CLEAN_ROWS_CTE

DEPARTMENT_LAYER = "departements"
REGION_LAYER = "regions"


def attach_region(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``region_code`` and ``region_name``; NULL for unmapped departments.

    The lookup has one row per department, so no fact row is dropped or repeated.
    """
    dim = lookup.select("departement", "region_code", "region_name")
    return df.join(dim, "departement", "left").select(*df.columns, "region_code", "region_name")


def _department_sums(rows: DataFrame, keys: list[str]) -> DataFrame:
    return (
        rows.where(F.col("temp_moyenne").isNotNull())
        .groupBy("departement", *keys)
        .agg(exact_sum(F.col("temp_moyenne")).alias("_s"), F.count("*").alias("_n"))
    )


def department_mean_temperature(rows: DataFrame) -> DataFrame:
    """Mean temperature per department, as ``(code, temp_moy)``."""
    return _department_sums(rows, []).select(
        F.col("departement").alias("code"), rounded_mean(F.col("_s"), F.col("_n"), 2).alias("temp_moy")
    )


def _region_sums(rows: DataFrame, lookup: DataFrame, keys: list[str]) -> DataFrame:
    dim = lookup.select("departement", "region_code", "region_name")
    return (
        _department_sums(rows, keys)
        .join(dim, "departement")
        .groupBy("region_code", *keys)
        .agg(F.min("region_name").alias("region_name"), F.sum("_s").alias("_s"), F.sum("_n").alias("_n"))
    )


def region_mean_temperature(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Mean temperature over all daily rows of each region's departments."""
    return _region_sums(rows, lookup, []).select(
        F.col("region_code").alias("code"), F.col("region_name").alias("region"),
        rounded_mean(F.col("_s"), F.col("_n"), 2).alias("temp_moy"),
    )


def region_year_temperature(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Mean temperature and day count per region and year."""
    return _region_sums(rows, lookup, ["annee"]).select(
        "region_code", "annee", "region_name", F.col("_n").cast("long").alias("n_days"),
        rounded_mean(F.col("_s"), F.col("_n"), 2).alias("temp_moy"),
    )


def attach_boundaries(df: DataFrame, boundaries: DataFrame, layer: str) -> DataFrame:
    """Add the ``geometry`` of the same-coded feature of one layer; NULL if none."""
    shapes = (
        boundaries.where(F.col("layer") == layer).select("code", "geometry")
    )
    return df.join(shapes, "code", "left")


def department_choropleth(rows: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Department means with their boundary geometry."""
    return attach_boundaries(department_mean_temperature(rows), boundaries, DEPARTMENT_LAYER)


def region_choropleth(rows: DataFrame, lookup: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Region means with their boundary geometry; region and department codes stay apart."""
    return attach_boundaries(region_mean_temperature(rows, lookup), boundaries, REGION_LAYER).select(
        "code", "region", "temp_moy", "geometry"
    )


def map_layers(rows: DataFrame, lookup: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Every area of both layers with its mean temperature, NULL where there is none.

    Columns: layer, code, nom, temp_moy, geometry.  Department and region codes stay apart.
    """
    means = department_mean_temperature(rows).withColumn("layer", F.lit(DEPARTMENT_LAYER)).unionByName(
        region_mean_temperature(rows, lookup).select(F.lit(REGION_LAYER).alias("layer"), "code", "temp_moy"))
    return boundaries.join(means, ["layer", "code"], "left").select("layer", "code", "nom", "temp_moy", "geometry")


def map_features(layers: DataFrame) -> DataFrame:
    """The areas of :func:`map_layers` as GeoJSON features: layer, code and feature."""
    properties = F.to_json(F.struct("code", "nom", "temp_moy"), {"ignoreNullFields": "false"})
    return layers.select("layer", "code", F.concat(
        F.lit('{"type":"Feature","properties":'), properties, F.lit(',"geometry":'), F.coalesce("geometry", F.lit("null")), F.lit("}")).alias("feature"))


# Reference SQL (DuckDB).
DEPARTMENT_MEAN_TEMPERATURE_SQL = f"""{_LOW}
SELECT departement AS code, {sql_rounded_mean('temp_moyenne', 2)} AS temp_moy
FROM low WHERE temp_moyenne IS NOT NULL GROUP BY departement"""

REGION_MEAN_TEMPERATURE_SQL = f"""{_LOW}
SELECT r.region_code AS code, min(r.region_name) AS region, {sql_rounded_mean('l.temp_moyenne', 2)} AS temp_moy
FROM low l JOIN dept_regions r ON l.departement = r.departement
WHERE l.temp_moyenne IS NOT NULL GROUP BY r.region_code"""

REGION_YEAR_TEMPERATURE_SQL = f"""{_LOW}
SELECT r.region_code, l.annee, min(r.region_name) AS region_name, CAST(count(*) AS BIGINT) AS n_days,
  {sql_rounded_mean('l.temp_moyenne', 2)} AS temp_moy
FROM low l JOIN dept_regions r ON l.departement = r.departement
WHERE l.temp_moyenne IS NOT NULL GROUP BY r.region_code, l.annee"""

OBSERVATIONS_WITH_REGION_SQL = f"""WITH {CLEAN_ROWS_CTE}
SELECT c.*, r.region_code, r.region_name FROM clean c LEFT JOIN dept_regions r ON c.departement = r.departement"""

READ_BOUNDARIES_SQL = """
WITH f AS (
  SELECT layer, unnest(CAST(json_extract(geojson, '$.features') AS JSON[])) AS feat FROM geo_layers)
SELECT layer, json_extract_string(feat, '$.properties.code') AS code,
  json_extract_string(feat, '$.properties.nom') AS nom,
  json_extract_string(feat, '$.geometry.type') AS geometry_type,
  CAST(json_extract(feat, '$.geometry') AS VARCHAR) AS geometry
FROM f"""
