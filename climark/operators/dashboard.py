"""All dashboard charts from one aggregate of the daily rows.

The cube holds exact partial sums for each station, name, position, department, year and month.
Every chart sums parts of it, so the daily rows are read once for all of them, and each result
equals that of the chart's own query in :mod:`climark.operators.climate` and :mod:`climark.operators.geo`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climark.config import DROUGHT_MM, HOT_DAY_THRESHOLD, HOTTEST_YEARS_N, WARMEST_STATIONS_N, WETTEST_STATIONS_N
from climark.functions.rounding import exact_sum, rounded_mean, rounded_sum
from climark.operators.climate import MONTH_COLUMNS, STATION_POSITION
from climark.operators.geo import DEPARTMENT_LAYER, REGION_LAYER, attach_boundaries

CUBE_KEYS = [*STATION_POSITION, "departement", "annee", "mois"]
SUMMED = ["temp_moyenne", "temp_max", "precipitation", "vent_moyen"]


def dashboard_cube(rows: DataFrame) -> DataFrame:
    """Sums and counts of the lowland ``rows`` per station identity, department, year and month."""
    sums = [f(c) for c in SUMMED for f in (lambda c: exact_sum(F.col(c)).alias(f"{c}_sum"), lambda c: F.count(c).alias(f"{c}_n"))]
    return rows.groupBy(*CUBE_KEYS).agg(
        *sums, F.max("temp_max").alias("temp_max_top"), F.count_if(F.col("temp_max") > HOT_DAY_THRESHOLD).alias("hot_days"),
        F.count("duree_gel").alias("duree_gel_n"), F.count_if(F.col("duree_gel") > 0).alias("frost_days"),
    )


def _mean(cube: DataFrame, keys: list[str], measure: str, out: str) -> DataFrame:
    """Mean of a measure over the daily rows that report it."""
    return (
        cube.where(F.col(f"{measure}_n") > 0).groupBy(*keys)
        .agg(F.sum(f"{measure}_sum").alias("total"), F.sum(f"{measure}_n").alias("n"))
        .select(*keys, rounded_mean(F.col("total"), F.col("n"), 2).alias(out))
    )


def _rain_totals(cube: DataFrame, *extra: str) -> DataFrame:
    """Rain of each station and year that reports any."""
    return cube.where("precipitation_n > 0").groupBy("num_poste", "annee", *extra).agg(F.sum("precipitation_sum").alias("total"))


def _mean_total(totals: DataFrame, key: str) -> DataFrame:
    return totals.groupBy(key).agg(F.sum("total").alias("s"), F.count("*").alias("n")).select(key, rounded_mean(F.col("s"), F.col("n"), 1).alias("precip_mm"))


def _mean_days(cube: DataFrame, days: str, reported: str) -> DataFrame:
    """Mean over the station-years that report a measure of the days counted for it."""
    stations = cube.where(F.col(reported) > 0).groupBy("num_poste", "annee").agg(F.sum(days).alias("days"))
    years = stations.groupBy("annee").agg(F.sum("days").cast("decimal(24,0)").alias("s"), F.count("*").alias("n"))
    return years.select("annee", rounded_mean(F.col("s"), F.col("n"), 2).alias(days))


def _heatmap(cube: DataFrame) -> DataFrame:
    of_month = lambda m, c: F.sum(F.when(F.col("mois") == m, F.col(c)))
    sums = [f.alias(name) for m in range(1, 13) for f, name in ((of_month(m, "temp_moyenne_sum"), f"s{m}"), (of_month(m, "temp_moyenne_n"), f"n{m}"))]
    months = [rounded_mean(F.col(f"s{m}"), F.col(f"n{m}"), 2).alias(name) for m, name in enumerate(MONTH_COLUMNS, 1)]
    return cube.where("temp_moyenne_n > 0").groupBy("annee").agg(*sums).select("annee", *months)


def _rain_extremes(cube: DataFrame) -> DataFrame:
    years = _rain_totals(cube).groupBy("annee").agg(
        F.min("total").alias("low"), F.sum("total").alias("s"), F.count("*").alias("n"), F.max("total").alias("high"),
        F.count_if(F.col("total") < F.lit(DROUGHT_MM).cast("decimal(24,6)")).alias("dry_stations"),
    )
    mean = rounded_mean(F.col("s"), F.col("n"), 1)
    return years.select(
        "annee", rounded_sum(F.col("low"), 1).alias("min_mm"), mean.alias("mean_mm"), rounded_sum(F.col("high"), 1).alias("max_mm"),
        "dry_stations", (mean < DROUGHT_MM).alias("is_drought"),
    )


def dashboard_charts(cube: DataFrame, lookup: DataFrame, boundaries: DataFrame) -> dict[str, DataFrame]:
    """The seventeen chart datasets, each from the cube alone."""
    named = cube.where("nom_station IS NOT NULL")
    records = cube.where("temp_max_n > 0").groupBy("annee").agg(F.max("temp_max_top").alias("temp_record"))
    of_region = cube.join(lookup.select("departement", "region_code", "region_name"), "departement")
    regions = _mean(of_region, ["region_code"], "temp_moyenne", "temp_moy").join(
        lookup.groupBy("region_code").agg(F.min("region_name").alias("region")), "region_code").withColumnRenamed("region_code", "code")
    departments = _mean(cube, ["departement"], "temp_moyenne", "temp_moy").withColumnRenamed("departement", "code")
    return {
        "temperature_trend": _mean(cube, ["annee"], "temp_moyenne", "temp_moy"),
        "station_temperatures": _mean(cube, STATION_POSITION, "temp_moyenne", "temp_moy"),
        "annual_precipitation": _mean_total(_rain_totals(cube), "annee"),
        "max_temperature_records": records,
        "summer_heat": _mean(cube.where("mois BETWEEN 6 AND 8"), STATION_POSITION, "temp_max", "temp_max_moy"),
        "warmest_cities": _mean(named, ["nom_station"], "temp_moyenne", "temp_moy").orderBy(F.desc("temp_moy"), "nom_station").limit(WARMEST_STATIONS_N),
        "city_temperature_series": _mean(named, ["nom_station", "annee"], "temp_moyenne", "temp_moy"),
        "department_choropleth": attach_boundaries(departments, boundaries, DEPARTMENT_LAYER),
        "region_choropleth": attach_boundaries(regions, boundaries, REGION_LAYER).select("code", "region", "temp_moy", "geometry"),
        "frost_days": _mean_days(cube, "frost_days", "duree_gel_n"),
        "wind_trend": _mean(cube, ["annee"], "vent_moyen", "vent_moy"),
        "hot_days": _mean_days(cube, "hot_days", "temp_max_n"),
        "monthly_heatmap": _heatmap(cube),
        "hottest_years": records.orderBy(F.desc("temp_record"), "annee").limit(HOTTEST_YEARS_N),
        "precipitation_extremes": _rain_extremes(cube),
        "wettest_cities": _mean_total(_rain_totals(named, "nom_station"), "nom_station").orderBy(F.desc("precip_mm"), "nom_station").limit(WETTEST_STATIONS_N),
        "monthly_precipitation": _mean_total(_rain_totals(cube, "mois"), "mois"),
    }
