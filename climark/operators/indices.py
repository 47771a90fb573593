"""Frost seasons, climate indices, return levels, records and outliers per station.

Every function reads clean rows, which hold each station-day once, and pools the
names and positions of a station.  A window or group per station is therefore at
most one row per calendar day, however large a share of the deliveries it has.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climark.functions.rounding import VALUE_SCALE
from climark.operators.cleaning import CLEAN_ROWS_CTE

RETURN_PERIODS = (2, 5, 10, 20, 50, 100)
EULER_MASCHERONI = 0.5772156649
TEMPERATURES = ("temp_moyenne", "temp_max", "temp_min")


def _days(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("num_poste").isNotNull())


def first_last_frost(clean: DataFrame) -> DataFrame:
    """First autumn and last spring day below 0 °C per station and winter (July to June)."""
    spring = F.month("date") < 7
    frost = F.col("temp_min") < 0
    return (
        _days(clean).where(F.col("temp_min").isNotNull())
        .groupBy("num_poste", (F.year("date") - spring.cast("int")).alias("winter"))
        .agg(
            F.min(F.when(frost & ~spring, F.col("date"))).alias("first_autumn_frost"),
            F.max(F.when(frost & spring, F.col("date"))).alias("last_spring_frost"),
        )
    )


def _day_count(condition: Column) -> Column:
    """Days that meet ``condition``; NULL when none has a reading."""
    return F.sum(condition.cast("long"))


def station_climate_indices(clean: DataFrame) -> DataFrame:
    """Heat, cold, heavy rain, and dry and wet spells per station and year.

    Rows are first grouped into runs of consecutive dry or wet days, then into
    station-years, so one shuffle serves the five-day totals, the runs and the counts.
    """
    year = ["num_poste", "annee"]
    rain, wet = F.col("precipitation"), F.col("precipitation") >= 1
    five = Window.partitionBy(*year).orderBy(F.unix_date("date")).rangeBetween(-4, 0)
    same_kind = Window.partitionBy(*year, "_wet").orderBy("date")
    runs = (
        _days(clean)
        .select(*year, "date", "temp_max", "temp_min", "precipitation", wet.alias("_wet"))
        .withColumn("_five", F.when(F.count(rain).over(five) == 5, F.sum(rain).over(five)))
        .withColumn("_run", F.date_sub("date", F.row_number().over(same_kind)))
        .groupBy(*year, "_wet", "_run")
        .agg(
            F.count("*").alias("_length"),
            _day_count(F.col("temp_max") > 25).alias("summer_days"),
            _day_count(F.col("temp_max") < 0).alias("ice_days"),
            _day_count(F.col("temp_min") > 20).alias("tropical_nights"),
            _day_count(rain >= 10).alias("heavy_rain_days"),
            F.max(rain).alias("max_1day_mm"),
            F.max("_five").alias("max_5day_mm"),
        )
    )
    counts = ["summer_days", "ice_days", "tropical_nights", "heavy_rain_days"]
    return runs.groupBy(*year).agg(
        *[F.sum(c).alias(c) for c in counts],
        F.max("max_1day_mm").alias("max_1day_mm"),
        F.max("max_5day_mm").alias("max_5day_mm"),
        F.max(F.when(F.col("_wet"), 0).when(~F.col("_wet"), F.col("_length"))).alias("dry_spell"),
        F.max(F.when(~F.col("_wet"), 0).when(F.col("_wet"), F.col("_length"))).alias("wet_spell"),
    )


def rainfall_return_levels(
    clean: DataFrame, periods: Sequence[int] = RETURN_PERIODS, min_days: int = 300, min_years: int = 10
) -> DataFrame:
    """Daily rainfall each station should expect once in each of ``periods`` years.

    A Gumbel distribution is fitted by moments to the yearly maxima of years with at
    least ``min_days`` readings, for stations with at least ``min_years`` such years.
    """
    maxima = (
        _days(clean).where(F.col("precipitation").isNotNull())
        .groupBy("num_poste", "annee")
        .agg(F.count("*").alias("_days"), F.max("precipitation").alias("_max"))
        .where(F.col("_days") >= min_days)
    )
    stations = (
        maxima.groupBy("num_poste")
        .agg(F.count("*").alias("n_years"), F.avg("_max").alias("_mean"), F.stddev_samp("_max").alias("_dev"))
        .where(F.col("n_years") >= min_years)
    )
    # Standard deviations above the mean at which a Gumbel variable has each return period.
    factors = [
        F.struct(
            F.lit(int(t)).alias("period"),
            F.lit(-math.sqrt(6) / math.pi * (EULER_MASCHERONI + math.log(-math.log(1 - 1 / t)))).alias("factor"),
        )
        for t in periods
    ]
    return stations.withColumn("_t", F.explode(F.array(*factors))).select(
        "num_poste", "_t.period", "n_years", (F.col("_mean") + F.col("_dev") * F.col("_t.factor")).alias("level_mm")
    )


def monthly_records_broken(clean: DataFrame, min_years: int = 10) -> DataFrame:
    """Days on which a station broke its heat or cold record for the calendar month.

    Records set less than ``min_years`` after the station's first reading in that month
    still stand but are not listed.
    """
    earlier = Window.partitionBy("num_poste", "mois").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)

    def record(kind: str, column: str, best, sign: int, broken) -> Column:
        # Among equal values the earliest date must win, so maxima compare negated day numbers.
        value = F.col(column)
        dated = F.struct(value.alias("value"), (F.unix_date("date") * sign).alias("day"))
        old = best(F.when(value.isNotNull(), dated)).over(earlier)
        first = F.first(F.when(value.isNotNull(), F.col("annee")), ignorenulls=True).over(earlier)
        return F.when(
            broken(value, old["value"]) & (F.col("annee") - first >= min_years),
            F.struct(
                F.lit(kind).alias("kind"), value.alias("value"), old["value"].alias("old_value"),
                F.date_from_unix_date(old["day"] * sign).alias("old_date"),
            ),
        )

    return (
        _days(clean)
        .select(
            "num_poste", "date",
            record("high", "temp_max", F.max, -1, lambda new, old: new > old).alias("_high"),
            record("low", "temp_min", F.min, 1, lambda new, old: new < old).alias("_low"),
        )
        .select("num_poste", "date", F.explode(F.array_compact(F.array("_high", "_low"))).alias("_r"))
        .select("num_poste", "date", "_r.*")
    )


def suspect_temperatures(clean: DataFrame, min_values: int = 30) -> DataFrame:
    """Temperatures over three interquartile ranges outside their station's quartiles for the month.

    Quartiles are interpolated between the two nearest ranks.  Limits are compared as
    exact decimals, four times their size, so a value equal to a limit is never listed.
    """
    group = ["measure", "num_poste", "mois"]
    everything = Window.partitionBy(*group)
    ranked = (
        _days(clean)
        .select("id", "num_poste", "mois", "date", F.explode(F.array(*[
            F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in TEMPERATURES
        ])).alias("_m"))
        .select("id", "num_poste", "mois", "date", "_m.*")
        .where(F.col("value").isNotNull())
        .withColumn("_v", F.col("value").cast(f"decimal({VALUE_SCALE + 4},{VALUE_SCALE})"))
        .withColumn("_rank", F.row_number().over(everything.orderBy("_v")) - 1)
        .withColumn("_last", F.count("*").over(everything) - 1)
    )

    def four_quartiles(quarters: int) -> Column:
        position = F.col("_last") * quarters
        below = F.floor(position / 4)
        low = F.max(F.when(F.col("_rank") == below, F.col("_v"))).over(everything)
        high = F.max(F.when(F.col("_rank") == F.ceil(position / 4), F.col("_v"))).over(everything)
        part = (position % 4).cast("decimal(1,0)")
        return low * 4 + (high - low) * part

    return (
        ranked.withColumns({"_q1": four_quartiles(1), "_q3": four_quartiles(3)})
        .withColumns({"_low": F.col("_q1") * 4 - F.col("_q3") * 3, "_high": F.col("_q3") * 4 - F.col("_q1") * 3})
        .where((F.col("_last") + 1 >= min_values) & ~(F.col("_v") * 4).between(F.col("_low"), F.col("_high")))
        .select(
            "id", "measure", "num_poste", "date", "value",
            (F.col("_low").cast("double") / 4).alias("low_limit"),
            (F.col("_high").cast("double") / 4).alias("high_limit"),
        )
    )


# Reference SQL (DuckDB).
FIRST_LAST_FROST_SQL = f"""WITH {CLEAN_ROWS_CTE},
d AS (
  SELECT num_poste, date, temp_min, CAST(year(date - INTERVAL 6 MONTH) AS INTEGER) AS winter FROM clean
  WHERE num_poste IS NOT NULL AND temp_min IS NOT NULL)
SELECT num_poste, winter,
  min(date) FILTER (temp_min < 0 AND year(date) = winter) AS first_autumn_frost,
  max(date) FILTER (temp_min < 0 AND year(date) > winter) AS last_spring_frost
FROM d GROUP BY num_poste, winter"""

STATION_CLIMATE_INDICES_SQL = f"""WITH {CLEAN_ROWS_CTE},
d AS (SELECT * FROM clean WHERE num_poste IS NOT NULL),
five AS (
  SELECT a.num_poste, a.annee, a.date, sum(b.precipitation) AS total
  FROM d a JOIN d b ON a.num_poste = b.num_poste AND a.annee = b.annee AND b.date BETWEEN a.date - 4 AND a.date
  GROUP BY ALL HAVING count(b.precipitation) = 5),
five_max AS (SELECT num_poste, annee, max(total) AS max_5day_mm FROM five GROUP BY ALL),
islands AS (
  SELECT num_poste, annee, precipitation >= 1 AS wet, date - CAST(row_number() OVER (
    PARTITION BY num_poste, annee, precipitation >= 1 ORDER BY date) AS INTEGER) AS island
  FROM d WHERE precipitation IS NOT NULL),
spells AS (SELECT num_poste, annee, wet, count(*) AS n FROM islands GROUP BY num_poste, annee, wet, island),
longest AS (
  SELECT num_poste, annee, coalesce(max(n) FILTER (NOT wet), 0) AS dry_spell, coalesce(max(n) FILTER (wet), 0) AS wet_spell
  FROM spells GROUP BY ALL),
counts AS (
  SELECT num_poste, annee,
    CASE WHEN count(temp_max) > 0 THEN count(*) FILTER (temp_max > 25) END AS summer_days,
    CASE WHEN count(temp_max) > 0 THEN count(*) FILTER (temp_max < 0) END AS ice_days,
    CASE WHEN count(temp_min) > 0 THEN count(*) FILTER (temp_min > 20) END AS tropical_nights,
    CASE WHEN count(precipitation) > 0 THEN count(*) FILTER (precipitation >= 10) END AS heavy_rain_days,
    max(precipitation) AS max_1day_mm
  FROM d GROUP BY ALL)
SELECT num_poste, annee, summer_days, ice_days, tropical_nights, heavy_rain_days, max_1day_mm, max_5day_mm, dry_spell, wet_spell
FROM counts LEFT JOIN five_max USING (num_poste, annee) LEFT JOIN longest USING (num_poste, annee)"""

RAINFALL_RETURN_LEVELS_SQL = f"""WITH {CLEAN_ROWS_CTE},
m AS (
  SELECT num_poste, annee, max(precipitation) AS top FROM clean
  WHERE num_poste IS NOT NULL AND precipitation IS NOT NULL GROUP BY num_poste, annee HAVING count(*) >= 300),
s AS (
  SELECT num_poste, count(*) AS n_years, avg(top) AS mean, stddev_samp(top) * sqrt(6) / pi() AS b
  FROM m GROUP BY num_poste HAVING count(*) >= 10)
SELECT num_poste, period, n_years, mean - b * ({EULER_MASCHERONI} + ln(-ln(1 - 1 / period))) AS level_mm
FROM s, (SELECT unnest({list(RETURN_PERIODS)}) AS period)"""

MONTHLY_RECORDS_BROKEN_SQL = f"""WITH {CLEAN_ROWS_CTE},
v AS (
  SELECT num_poste, mois, annee, date, 'high' AS kind, temp_max AS value, temp_max AS height FROM clean
  UNION ALL SELECT num_poste, mois, annee, date, 'low', temp_min, -temp_min FROM clean),
w AS (
  SELECT *, max(height) OVER earlier AS old_height, min(annee) OVER earlier AS first_year
  FROM v WHERE num_poste IS NOT NULL AND value IS NOT NULL
  WINDOW earlier AS (PARTITION BY kind, num_poste, mois ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT w.num_poste, w.date, w.kind, w.value, any_value(o.value) AS old_value, min(o.date) AS old_date
FROM w JOIN v o ON o.kind = w.kind AND o.num_poste = w.num_poste AND o.mois = w.mois AND o.height = w.old_height
WHERE w.height > w.old_height AND w.annee - w.first_year >= 10
GROUP BY ALL"""

SUSPECT_TEMPERATURES_SQL = f"""WITH {CLEAN_ROWS_CTE},
v AS (
  UNPIVOT (SELECT id, num_poste, mois, date, temp_moyenne, temp_max, temp_min FROM clean WHERE num_poste IS NOT NULL)
  ON temp_moyenne, temp_max, temp_min INTO NAME measure VALUE value),
q AS (
  SELECT measure, num_poste, mois, quantile_cont(CAST(value AS DECIMAL(18,8)), 0.25) AS q1,
    quantile_cont(CAST(value AS DECIMAL(18,8)), 0.75) AS q3
  FROM v GROUP BY ALL HAVING count(*) >= 30)
SELECT id, measure, num_poste, date, value, CAST(4 * q1 - 3 * q3 AS DOUBLE) AS low_limit,
  CAST(4 * q3 - 3 * q1 AS DOUBLE) AS high_limit
FROM v JOIN q USING (measure, num_poste, mois)
WHERE CAST(value AS DECIMAL(18,8)) < 4 * q1 - 3 * q3 OR CAST(value AS DECIMAL(18,8)) > 4 * q3 - 3 * q1"""
