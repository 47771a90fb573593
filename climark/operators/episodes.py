"""Heatwave episodes: runs of consecutive hot days per station.

A hot day is a clean row whose daily maximum reaches ``threshold``; an
episode is a maximal run of consecutive calendar days that are all hot at
one station, kept when it lasts at least ``min_days``.

The runs are found as gaps and islands: within a station-year, a hot day's
date minus its rank among that station-year's hot days is constant along a
run.  Ranking per station-year keeps every window small, even for a station
that holds a large share of all rows.  Runs that touch a year end are then
joined across years over the small table of runs, one window per station.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climark.operators.cleaning import CLEAN_ROWS_CTE

HEATWAVE_THRESHOLD = 30.0
HEATWAVE_MIN_DAYS = 3


def heatwave_episodes(
    clean: DataFrame, threshold: float = HEATWAVE_THRESHOLD, min_days: int = HEATWAVE_MIN_DAYS
) -> DataFrame:
    """One row per episode: station, first and last day, length and peak maximum."""
    hot = (
        clean.where(
            F.col("num_poste").isNotNull() & F.col("date").isNotNull() & (F.col("temp_max") >= threshold)
        )
        .select("num_poste", "date", "temp_max", F.year("date").alias("_y"))
    )
    # A repeated station-day shares its rank, so copies never split a run.
    rank = F.dense_rank().over(Window.partitionBy("num_poste", "_y").orderBy("date"))
    runs = (
        hot.withColumn("_island", F.date_sub(F.col("date"), rank))
        .groupBy("num_poste", "_y", "_island")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.max("temp_max").alias("peak_temp_max"),
        )
    )
    by_start = Window.partitionBy("num_poste").orderBy("start_date")
    prev_end = F.max("end_date").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    starts_new = (prev_end.isNull() | (F.col("start_date") > F.date_add(prev_end, 1))).cast("int")
    episodes = (
        runs.withColumn("_new", starts_new)
        .withColumn("_episode", F.sum("_new").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("num_poste", "_episode")
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            F.max("peak_temp_max").alias("peak_temp_max"),
        )
        .withColumn("n_days", (F.datediff("end_date", "start_date") + 1).cast("long"))
    )
    return episodes.where(F.col("n_days") >= min_days).select(
        "num_poste", "start_date", "end_date", "n_days", "peak_temp_max"
    )


# Reference SQL (DuckDB): islands over each station's whole history at once.
HEATWAVE_EPISODES_SQL = f"""WITH {CLEAN_ROWS_CTE},
hot AS (
  SELECT DISTINCT num_poste, date, temp_max FROM clean
  WHERE num_poste IS NOT NULL AND date IS NOT NULL AND temp_max >= {HEATWAVE_THRESHOLD}),
days AS (SELECT num_poste, date, max(temp_max) AS temp_max FROM hot GROUP BY num_poste, date),
g AS (
  SELECT *, date - CAST(row_number() OVER (PARTITION BY num_poste ORDER BY date) AS INTEGER) AS grp FROM days)
SELECT num_poste, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS BIGINT) AS n_days,
  max(temp_max) AS peak_temp_max
FROM g GROUP BY num_poste, grp HAVING count(*) >= {HEATWAVE_MIN_DAYS}"""
