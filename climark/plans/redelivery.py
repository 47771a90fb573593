"""Take in a new history of departments that are already stored.

An ordinary load skips stored departments.  Here a department's rows are replaced whole,
provided that all files logged for it arrived, none has a fault and they hold some row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climark.operators.annual import annual_summary
from climark.plans import storage
from climark.plans.load import judged, numbered_rows, stored_departments
from climark.schema import MEASURES, TYPED, TYPED_COLUMNS
from climark.sources.deliveries import LineTable, logged_deliveries


def redelivered_rows(lines: DataFrame, files: DataFrame, typed: DataFrame, staged: str) -> tuple[list[str], DataFrame]:
    """The departments to replace, and their new rows with ids above every stored one.

    Parsed lines are written under ``staged``, so each line is parsed once.
    """
    deliveries = logged_deliveries(files)
    stored, top = stored_departments(typed, {d.departement for d in deliveries})
    deliveries = [d for d in deliveries if d.departement in stored]
    files = judged(deliveries, set(), LineTable(lines).stage([d for d in deliveries if d.received], staged))
    faulty = {f["departement"] for f in files if f["status"] != "loaded"}
    whole = sorted({f["departement"] for f in files if f["rows"]} - faulty)
    new = numbered_rows(typed.sparkSession, [f for f in files if f["departement"] in whole], top + 1)
    return whole, new.select(*TYPED_COLUMNS)


def replace_departments(
    lines: DataFrame, files: DataFrame, typed: DataFrame, table: storage.VersionedTable, annual: storage.VersionedTable,
    staged: str,
) -> DataFrame:
    """Write the typed table with redelivered departments replaced, and its annual summary.

    The result is a new version of ``table``: readers see the old rows until it is complete.
    """
    replaced, new = redelivered_rows(lines, files, typed, staged)
    kept = typed.where(F.col("departement").isNull() | ~F.col("departement").isin(replaced))
    table.write(kept.select(*TYPED_COLUMNS).unionByName(new), partition_by=["departement"])
    rows = table.read(TYPED)
    annual.write(annual_summary(rows))
    return rows


def redelivery_changes(replaced: list[str], new: DataFrame, typed: DataFrame) -> DataFrame:
    """Readings that replacing departments would change: one row per station, day and measure.

    The lowest id of a station-day counts on each side.  Both sides meet in one aggregate,
    which reduces repeated station-days before the shuffle.
    """
    old = typed.where(F.col("departement").isin(replaced))
    values = F.struct(*MEASURES)
    both = old.select("*", F.lit(True).alias("is_old")).unionByName(new.select("*", F.lit(False).alias("is_old")))
    days = (
        both.where(F.col("num_poste").isNotNull())
        .groupBy("num_poste", "date")
        .agg(
            F.min_by(values, F.when(F.col("is_old"), F.col("id"))).alias("old"),
            F.min_by(values, F.when(~F.col("is_old"), F.col("id"))).alias("new"),
        )
    )
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    readings = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"old.{m}").alias("old_value"), F.col(f"new.{m}").alias("new_value"))
        for m in MEASURES
    ])
    return (
        days.select("num_poste", "date", change.alias("change"), F.explode(readings).alias("r"))
        .where(~F.col("r.old_value").eqNullSafe(F.col("r.new_value")))
        .select("num_poste", "date", "r.measure", "change", "r.old_value", "r.new_value")
    )
