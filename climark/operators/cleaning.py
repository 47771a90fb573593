"""Cleaning rules for typed daily observations, applied in a fixed order.

1. drop rows whose four core measures are all NULL;
2. keep the lowest id of each non-NULL ``(num_poste, date)``;
3. NULL each value outside its inclusive range (the row stays);
4. NULL both extremes where ``temp_min > temp_max``;
5. standardise station names;
6. flag rows ``complete`` or ``partial``.

Steps 1 and 3-6 are row-local projections and filters that fuse into one
code-generated stage; step 2 is the only shuffle.  The input table is never
changed: callers write the result to its own location.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from climark.config import CORE_MEASURES, DEFAULT_BOUNDS
from climark.functions.text import standardize_name
from climark.schema import CLEAN_COLUMNS, TYPED_COLUMNS

DEDUP_KEYS: tuple[str, ...] = ("num_poste", "date")


def all_null(columns: Sequence[str]) -> Column:
    """True when every listed column is NULL."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNull()
    return cond


def all_present(columns: Sequence[str]) -> Column:
    """True when no listed column is NULL."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def ensure_quality_column(df: DataFrame) -> DataFrame:
    """Add ``data_quality`` set to ``partial`` if the table has no such column."""
    if "data_quality" in df.columns:
        return df
    return df.withColumn("data_quality", F.lit("partial"))


def drop_empty_rows(df: DataFrame, core: Sequence[str] = CORE_MEASURES) -> DataFrame:
    """Step 1: drop rows without any core measure; wind or frost alone do not count."""
    return df.where(~all_null(core))


def dedup_keep_first(
    df: DataFrame, keys: Sequence[str] = DEDUP_KEYS, order: str = "id"
) -> DataFrame:
    """Step 2: keep, per non-NULL key, the row with the lowest ``order`` value.

    The winner is chosen by id alone, whatever its values.  A row with a NULL
    key part is never a duplicate: its own id joins the window key, so it
    forms a group of one.  Rows are dealt out by key before they are sorted:
    sorted where they are read, a whole stretch of a densely packed file
    would have to fit the memory of one task.
    """
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    group = [*keys, "_own"]
    dealt = df.withColumn("_own", F.when(any_null, F.col(order))).repartition(*group)
    w = Window.partitionBy(*group).orderBy(order)
    return dealt.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank", "_own")


def out_of_range(column: str, bounds: tuple[float, float]) -> Column:
    """True when the value is present and outside its inclusive range."""
    lo, hi = bounds
    return F.col(column).isNotNull() & ~F.col(column).between(lo, hi)


def nullify_out_of_range(
    df: DataFrame, bounds: Mapping[str, tuple[float, float]] = DEFAULT_BOUNDS
) -> DataFrame:
    """Step 3: NULL values outside their range; the bounds themselves are valid."""
    return df.withColumns(
        {c: F.when(~out_of_range(c, b), F.col(c)) for c, b in bounds.items()}
    )


def incoherent() -> Column:
    """True when the daily minimum exceeds the daily maximum."""
    return F.col("temp_min") > F.col("temp_max")


def nullify_incoherent(df: DataFrame) -> DataFrame:
    """Step 4: NULL both extremes when ``temp_min > temp_max``.

    Both columns are set in one projection, so the second test still sees
    the first column's value.  Equal values or a NULL side stay.
    """
    bad = incoherent()
    return df.withColumns({
        "temp_min": F.when(bad, F.lit(None).cast("double")).otherwise(F.col("temp_min")),
        "temp_max": F.when(bad, F.lit(None).cast("double")).otherwise(F.col("temp_max")),
    })


def standardize_names(df: DataFrame) -> DataFrame:
    """Step 5: trim spaces and upper-case ``nom_station``."""
    return df.withColumn("nom_station", standardize_name(F.col("nom_station")))


def flag_quality(df: DataFrame, core: Sequence[str] = CORE_MEASURES) -> DataFrame:
    """Step 6: ``complete`` when all core measures are present, else ``partial``."""
    return df.withColumn(
        "data_quality", F.when(all_present(core), "complete").otherwise("partial")
    )


def first_observations(typed: DataFrame) -> DataFrame:
    """Steps 1 and 2: the rows that cleaning keeps, their values not yet corrected."""
    return typed.select(*TYPED_COLUMNS).transform(drop_empty_rows).transform(dedup_keep_first)


def correct_observations(
    kept: DataFrame, bounds: Mapping[str, tuple[float, float]] = DEFAULT_BOUNDS
) -> DataFrame:
    """Steps 3 to 6 on the rows that cleaning keeps, with the clean-table columns."""
    return (
        kept.transform(lambda d: nullify_out_of_range(d, bounds))
        .transform(nullify_incoherent)
        .transform(standardize_names)
        .transform(flag_quality)
        .select(*CLEAN_COLUMNS)
    )


def clean_observations(
    typed: DataFrame, bounds: Mapping[str, tuple[float, float]] = DEFAULT_BOUNDS
) -> DataFrame:
    """All six steps in order, with the clean-table columns.

    Rows emptied by steps 3-4 stay, as the rules run once.
    """
    return correct_observations(first_observations(typed), bounds)


def clean_until_stable(
    typed: DataFrame, bounds: Mapping[str, tuple[float, float]] = DEFAULT_BOUNDS
) -> DataFrame:
    """The fixpoint of repeating the rules on their own output.

    After one pass every key is unique, every value is in range, no pair is
    incoherent and names are standard, so a second pass can only drop the
    rows that steps 3-4 emptied; a third pass changes nothing.  The fixpoint
    is therefore one pass followed by step 1, computed without iterating.
    """
    return clean_observations(typed, bounds).transform(drop_empty_rows)


def duplicate_station_days(typed: DataFrame) -> DataFrame:
    """Station-days held by two or more non-empty rows.

    ``same_values`` is true when all copies agree on every column but id:
    the minimum and maximum of the row struct are equal exactly when all
    structs are equal (NULLs compare equal).  Whole rows are compared in sorted
    groups, so rows are dealt out by key before they are sorted, as in step 2.
    """
    others = [c for c in TYPED_COLUMNS if c != "id"]
    row = F.struct(*[F.col(c) for c in others])
    return (
        drop_empty_rows(typed)
        .where(F.col("num_poste").isNotNull())
        .repartition("num_poste", "date")
        .groupBy("num_poste", "date")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("id").alias("kept_id"),
            F.max("id").alias("last_id"),
            F.min(row).alias("_lo"),
            F.max(row).alias("_hi"),
        )
        .where("n_rows > 1")
        .select(
            "num_poste", "date", "n_rows", "kept_id", "last_id",
            F.col("_lo").eqNullSafe(F.col("_hi")).alias("same_values"),
        )
    )


def _dropped_duplicates(non_empty: DataFrame) -> DataFrame:
    """Rows step 2 drops, with the id that survives for their key.

    Each row is set beside the minimum id of its key in one shuffle of these
    three columns.  A row with a NULL key part is never a duplicate.
    """
    keyed = non_empty.where(F.col("num_poste").isNotNull() & F.col("date").isNotNull()).select("id", "num_poste", "date")
    first = F.min("id").over(Window.partitionBy("num_poste", "date"))
    return keyed.withColumn("kept_id", first).where(F.col("id") != F.col("kept_id"))


def values_in_range(bounds: Mapping[str, tuple[float, float]], prefix: str = "") -> dict[str, Column]:
    """Each bounded measure, read from its column with ``prefix``, after step 3."""
    return {c: F.when(~out_of_range(f"{prefix}{c}", b), F.col(f"{prefix}{c}")) for c, b in bounds.items()}


def correction_counts(
    typed: DataFrame, bounds: Mapping[str, tuple[float, float]] = DEFAULT_BOUNDS, kept: DataFrame | None = None
) -> DataFrame:
    """Rows each step changes, each counted on the input of its step.

    Nine rows: empty rows, duplicates, one per range rule, incoherent pairs
    and the names step, which counts every row it sees.  All steps after the
    de-duplication are counted in one aggregate over its rows, which are
    passed as ``kept`` when already stored.
    """
    totals = typed.agg(
        F.count("*").alias("_total"), F.count_if(all_null(CORE_MEASURES)).alias("_empty")
    )
    kept = dedup_keep_first(drop_empty_rows(typed)) if kept is None else kept
    valid = {c: F.col(c) for c in ("temp_min", "temp_max")} | values_in_range(bounds)
    wide = totals.crossJoin(kept.agg(
        F.count("*").alias("_kept"),
        *[F.count_if(out_of_range(c, b)).alias(f"range_{c}") for c, b in bounds.items()],
        F.count_if(valid["temp_min"] > valid["temp_max"]).alias("incoherent"),
    ))
    steps = (
        [("empty_rows", F.col("_empty")),
         ("duplicates", F.col("_total") - F.col("_empty") - F.col("_kept"))]
        + [(f"range_{c}", F.col(f"range_{c}")) for c in bounds]
        + [("incoherent", F.col("incoherent")), ("names_standardized", F.col("_kept"))]
    )
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(name).alias("step"), v.cast("long").alias("n"))
        for i, (name, v) in enumerate(steps, start=1)
    ])).alias("s")).select("s.*")


_AUDIT = T.StructType([
    T.StructField("rule", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("old_number", T.DoubleType()),
    T.StructField("old_name", T.StringType()),
])


def _change(rule: str, column: str | None, number: Column | None, name: Column | None) -> Column:
    return F.struct(
        F.lit(rule).alias("rule"),
        F.lit(column).cast("string").alias("column_name"),
        (number if number is not None else F.lit(None)).cast("double").alias("old_number"),
        (name if name is not None else F.lit(None)).cast("string").alias("old_name"),
    )


def cleaning_audit(
    typed: DataFrame, bounds: Mapping[str, tuple[float, float]] = DEFAULT_BOUNDS, kept: DataFrame | None = None
) -> DataFrame:
    """One row per change cleaning makes: drops, nulled values, renamed stations.

    Value changes are gathered as an array of change structs per row and
    exploded, so all of them come from one pass over the deduplicated rows,
    which are passed as ``kept`` when already stored.
    """
    cols = ["id", "rule", "column_name", "old_number", "old_name", "kept_id"]
    empty = typed.where(all_null(CORE_MEASURES)).select(
        "id", F.lit("empty").alias("rule"), F.lit(None).cast("string").alias("column_name"),
        F.lit(None).cast("double").alias("old_number"), F.lit(None).cast("string").alias("old_name"),
        F.lit(None).cast("long").alias("kept_id"),
    )
    non_empty = drop_empty_rows(typed)
    dups = _dropped_duplicates(non_empty).select(
        "id", F.lit("duplicate").alias("rule"), F.lit(None).cast("string").alias("column_name"),
        F.lit(None).cast("double").alias("old_number"), F.lit(None).cast("string").alias("old_name"),
        "kept_id",
    )
    deduped = dedup_keep_first(non_empty) if kept is None else kept
    raw = {c: F.col(f"_raw_{c}") for c in bounds}
    staged = deduped.select(
        "id", "nom_station", *[F.col(c).alias(f"_raw_{c}") for c in bounds]
    )
    after3 = values_in_range(bounds, "_raw_")
    bad = after3["temp_min"] > after3["temp_max"]
    new_name = standardize_name(F.col("nom_station"))
    changes = (
        [F.when(out_of_range(f"_raw_{c}", b), _change("range", c, raw[c], None))
         for c, b in bounds.items()]
        + [F.when(bad, _change("incoherent", "temp_min", after3["temp_min"], None)),
           F.when(bad, _change("incoherent", "temp_max", after3["temp_max"], None)),
           F.when(~new_name.eqNullSafe(F.col("nom_station")),
                  _change("name", "nom_station", None, F.col("nom_station")))]
    )
    values = (
        staged.select("id", F.explode(F.filter(F.array(*changes), lambda x: x.isNotNull())).alias("c"))
        .select("id", "c.*", F.lit(None).cast("long").alias("kept_id"))
    )
    return empty.unionByName(dups).unionByName(values).select(*cols)


# Reference SQL (DuckDB) for the clean rows: the same six steps, with
# deduplication as NOT EXISTS over an earlier id of the same key.
CLEAN_ROWS_CTE = """
s1 AS (
  SELECT * FROM station_days
  WHERE NOT (temp_moyenne IS NULL AND temp_max IS NULL AND temp_min IS NULL AND precipitation IS NULL)),
s2 AS (
  SELECT * FROM s1 a
  WHERE a.num_poste IS NULL OR NOT EXISTS (
    SELECT 1 FROM s1 b WHERE b.num_poste = a.num_poste AND b.date = a.date AND b.id < a.id)),
s3 AS (
  SELECT id, num_poste, nom_station, lat, lon, altitude, date, annee, mois,
    CASE WHEN temp_moyenne BETWEEN -35 AND 45 THEN temp_moyenne END AS temp_moyenne,
    CASE WHEN temp_max BETWEEN -30 AND 50 THEN temp_max END AS temp_max,
    CASE WHEN temp_min BETWEEN -40 AND 40 THEN temp_min END AS temp_min,
    CASE WHEN precipitation BETWEEN 0 AND 500 THEN precipitation END AS precipitation,
    duree_gel,
    CASE WHEN vent_moyen BETWEEN 0 AND 100 THEN vent_moyen END AS vent_moyen,
    departement
  FROM s2),
clean AS (
  SELECT id, num_poste, upper(trim(nom_station, ' ')) AS nom_station, lat, lon, altitude, date,
    annee, mois, temp_moyenne,
    CASE WHEN temp_min > temp_max THEN NULL ELSE temp_max END AS temp_max,
    CASE WHEN temp_min > temp_max THEN NULL ELSE temp_min END AS temp_min,
    precipitation, duree_gel, vent_moyen, departement,
    CASE WHEN temp_moyenne IS NOT NULL AND temp_max IS NOT NULL AND temp_min IS NOT NULL
          AND precipitation IS NOT NULL AND NOT coalesce(temp_min > temp_max, false)
         THEN 'complete' ELSE 'partial' END AS data_quality
  FROM s3)"""

CLEAN_STATION_DAYS_SQL = f"WITH {CLEAN_ROWS_CTE}\nSELECT * FROM clean"

CLEAN_UNTIL_STABLE_SQL = f"""WITH {CLEAN_ROWS_CTE}
SELECT * FROM clean
WHERE NOT (temp_moyenne IS NULL AND temp_max IS NULL AND temp_min IS NULL AND precipitation IS NULL)"""

DEDUP_STATION_DAYS_SQL = """
SELECT * FROM station_days a
WHERE a.num_poste IS NULL OR NOT EXISTS (
  SELECT 1 FROM station_days b WHERE b.num_poste = a.num_poste AND b.date = a.date AND b.id < a.id)"""

DUPLICATE_STATION_DAYS_SQL = """
WITH s1 AS (
  SELECT * FROM station_days
  WHERE NOT (temp_moyenne IS NULL AND temp_max IS NULL AND temp_min IS NULL AND precipitation IS NULL)
    AND num_poste IS NOT NULL)
SELECT num_poste, date, CAST(count(*) AS BIGINT) AS n_rows, min(id) AS kept_id, max(id) AS last_id,
  count(DISTINCT (nom_station, lat, lon, altitude, annee, mois, temp_moyenne, temp_max, temp_min,
                  precipitation, duree_gel, vent_moyen, departement)) = 1 AS same_values
FROM s1 GROUP BY num_poste, date HAVING count(*) > 1"""

CORRECTION_COUNTS_SQL = f"""
WITH s1 AS (
  SELECT * FROM station_days
  WHERE NOT (temp_moyenne IS NULL AND temp_max IS NULL AND temp_min IS NULL AND precipitation IS NULL)),
s2 AS (
  SELECT * FROM s1 a
  WHERE a.num_poste IS NULL OR NOT EXISTS (
    SELECT 1 FROM s1 b WHERE b.num_poste = a.num_poste AND b.date = a.date AND b.id < a.id)),
c AS (
  SELECT
    (SELECT count(*) FROM station_days) - (SELECT count(*) FROM s1) AS empty_rows,
    (SELECT count(*) FROM s1) - (SELECT count(*) FROM s2) AS duplicates,
    count(CASE WHEN NOT temp_min BETWEEN -40 AND 40 THEN 1 END) AS range_temp_min,
    count(CASE WHEN NOT temp_max BETWEEN -30 AND 50 THEN 1 END) AS range_temp_max,
    count(CASE WHEN NOT temp_moyenne BETWEEN -35 AND 45 THEN 1 END) AS range_temp_moyenne,
    count(CASE WHEN NOT precipitation BETWEEN 0 AND 500 THEN 1 END) AS range_precipitation,
    count(CASE WHEN NOT vent_moyen BETWEEN 0 AND 100 THEN 1 END) AS range_vent_moyen,
    count(CASE WHEN CASE WHEN temp_min BETWEEN -40 AND 40 THEN temp_min END
             > CASE WHEN temp_max BETWEEN -30 AND 50 THEN temp_max END THEN 1 END) AS incoherent,
    count(*) AS names_standardized
  FROM s2)
SELECT CAST(position AS INTEGER) AS position, step, CAST(n AS BIGINT) AS n FROM (
  SELECT 1 AS position, 'empty_rows' AS step, empty_rows AS n FROM c UNION ALL
  SELECT 2, 'duplicates', duplicates FROM c UNION ALL
  SELECT 3, 'range_temp_min', range_temp_min FROM c UNION ALL
  SELECT 4, 'range_temp_max', range_temp_max FROM c UNION ALL
  SELECT 5, 'range_temp_moyenne', range_temp_moyenne FROM c UNION ALL
  SELECT 6, 'range_precipitation', range_precipitation FROM c UNION ALL
  SELECT 7, 'range_vent_moyen', range_vent_moyen FROM c UNION ALL
  SELECT 8, 'incoherent', incoherent FROM c UNION ALL
  SELECT 9, 'names_standardized', names_standardized FROM c)"""

CLEANING_AUDIT_SQL = f"""WITH {CLEAN_ROWS_CTE},
empty AS (
  SELECT id, 'empty' AS rule, CAST(NULL AS VARCHAR) AS column_name, CAST(NULL AS DOUBLE) AS old_number,
    CAST(NULL AS VARCHAR) AS old_name, CAST(NULL AS BIGINT) AS kept_id
  FROM station_days
  WHERE temp_moyenne IS NULL AND temp_max IS NULL AND temp_min IS NULL AND precipitation IS NULL),
dup AS (
  SELECT a.id, 'duplicate', NULL, NULL, NULL,
    (SELECT min(b.id) FROM s1 b WHERE b.num_poste = a.num_poste AND b.date = a.date)
  FROM s1 a WHERE a.num_poste IS NOT NULL
    AND EXISTS (SELECT 1 FROM s1 b WHERE b.num_poste = a.num_poste AND b.date = a.date AND b.id < a.id)),
rng AS (
  SELECT id, 'range', 'temp_min', temp_min, NULL, NULL FROM s2 WHERE NOT temp_min BETWEEN -40 AND 40
  UNION ALL SELECT id, 'range', 'temp_max', temp_max, NULL, NULL FROM s2 WHERE NOT temp_max BETWEEN -30 AND 50
  UNION ALL SELECT id, 'range', 'temp_moyenne', temp_moyenne, NULL, NULL FROM s2 WHERE NOT temp_moyenne BETWEEN -35 AND 45
  UNION ALL SELECT id, 'range', 'precipitation', precipitation, NULL, NULL FROM s2 WHERE NOT precipitation BETWEEN 0 AND 500
  UNION ALL SELECT id, 'range', 'vent_moyen', vent_moyen, NULL, NULL FROM s2 WHERE NOT vent_moyen BETWEEN 0 AND 100),
inc AS (
  SELECT id, 'incoherent', 'temp_min', temp_min, NULL, NULL FROM s3 WHERE temp_min > temp_max
  UNION ALL SELECT id, 'incoherent', 'temp_max', temp_max, NULL, NULL FROM s3 WHERE temp_min > temp_max),
nm AS (
  SELECT id, 'name', 'nom_station', NULL, nom_station, NULL FROM s2
  WHERE upper(trim(nom_station, ' ')) IS DISTINCT FROM nom_station)
SELECT * FROM empty UNION ALL SELECT * FROM dup UNION ALL SELECT * FROM rng
UNION ALL SELECT * FROM inc UNION ALL SELECT * FROM nm"""

REORGANIZE_STATION_DAYS_SQL = "SELECT * FROM station_days"
