"""The official site of a station on each day, from a registry of dated sites.

Registered periods of one station may overlap, leave gaps, be repeated or end
before they begin.  They are first turned into periods that do not overlap, each
with the one site that counts; a daily row then meets at most one period, so the
join neither multiplies rows nor has to choose among matches afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climark.operators.cleaning import CLEAN_ROWS_CTE
from climark.schema import MEASURES

SITE_COLUMNS = ("site_id", "site_name", "site_lat", "site_lon", "site_altitude")


def site_periods(sites: DataFrame) -> DataFrame:
    """Periods without overlap: num_poste, first_day, next_day (null while open) and the site's columns.

    On a day that several sites of a station cover, the one valid since the latest day
    counts, then the one registered last.  Days that no site covers are in no period.
    A station's changes are matched with its own sites only, a handful of rows each.
    """
    valid = sites.where("num_poste IS NOT NULL AND valid_from IS NOT NULL AND (valid_to IS NULL OR valid_to >= valid_from)").select(
        "num_poste", "valid_from", "valid_to", "site_id", "site_name",
        F.col("lat").alias("site_lat"), F.col("lon").alias("site_lon"), F.col("altitude").alias("site_altitude"),
    )
    ends = valid.where("valid_to IS NOT NULL").select("num_poste", F.date_add("valid_to", 1).alias("first_day"))
    changes = valid.select("num_poste", F.col("valid_from").alias("first_day")).union(ends).distinct()
    next_day = F.lead("first_day").over(Window.partitionBy("num_poste").orderBy("first_day"))
    covers = F.expr("valid_from <= first_day AND (valid_to IS NULL OR valid_to >= first_day)")
    return (
        changes.withColumn("next_day", next_day)
        .join(valid, "num_poste").where(covers)
        .groupBy("num_poste", "first_day", "next_day")
        .agg(F.max(F.struct("valid_from", *SITE_COLUMNS)).alias("site"))
        .select("num_poste", "first_day", "next_day", *(f"site.{c}" for c in SITE_COLUMNS))
    )


def observations_at_registered_site(clean: DataFrame, sites: DataFrame) -> DataFrame:
    """Every clean row with the site registered for its station on that day, or nulls where none is."""
    periods = site_periods(sites).withColumnRenamed("num_poste", "site_station")
    on_day = F.expr("num_poste = site_station AND date >= first_day AND (next_day IS NULL OR date < next_day)")
    rows = clean.select("id", "num_poste", "date", *MEASURES, "data_quality")
    return rows.join(periods, on_day, "left").select("id", "num_poste", "date", *SITE_COLUMNS, *MEASURES, "data_quality")


# Reference SQL (DuckDB): all sites that hold on a row's day, ranked.
OBSERVATIONS_AT_REGISTERED_SITE_SQL = f"""WITH {CLEAN_ROWS_CTE},
numbered AS (SELECT *, row_number() OVER () AS n FROM clean)
SELECT c.id, c.num_poste, c.date, s.site_id, s.site_name, s.lat AS site_lat, s.lon AS site_lon,
  s.altitude AS site_altitude, {", ".join(f"c.{m}" for m in MEASURES)}, c.data_quality
FROM numbered c LEFT JOIN station_sites s
  ON s.num_poste = c.num_poste AND c.date >= s.valid_from AND (s.valid_to IS NULL OR c.date <= s.valid_to)
QUALIFY row_number() OVER (PARTITION BY c.n ORDER BY s.valid_from DESC NULLS LAST, s.site_id DESC NULLS LAST,
  s.site_name DESC NULLS LAST, s.lat DESC NULLS LAST, s.lon DESC NULLS LAST, s.altitude DESC NULLS LAST) = 1"""
