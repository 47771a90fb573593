"""Approximate statistics for very large tables.

Quantiles use Spark's Greenwald-Khanna sketch, distinct counts HyperLogLog++.
Both are mergeable partial aggregates, so no group's rows are ever gathered
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sketch accuracy: relative rank error 1/10000 for quantiles, 1% relative
# standard deviation for distinct counts.
QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.01


def approx_yearly_temperature_quantiles(rows: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact day count and approximate 10th, 50th and 90th percentiles per year.

    Every returned value is one of the year's values.
    """
    q = F.percentile_approx("temp_moyenne", [0.1, 0.5, 0.9], accuracy)
    return (
        rows.where(F.col("temp_moyenne").isNotNull())
        .groupBy("annee")
        .agg(F.count("*").alias("n_days"), q.alias("_q"))
        .select("annee", "n_days", *[F.col("_q")[i].alias(p) for i, p in enumerate(["p10", "p50", "p90"])])
    )


def approx_station_name_count(clean: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct non-NULL station names."""
    return clean.agg(F.approx_count_distinct("nom_station", rsd).alias("stations"))


def approx_stations_per_year(rows: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct reporting station ids per year."""
    return rows.groupBy("annee").agg(F.approx_count_distinct("num_poste", rsd).alias("stations"))
