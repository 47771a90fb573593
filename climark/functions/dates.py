"""Date transforms for delivered ``YYYYMMDD`` fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EIGHT_DIGITS = r"^[0-9]{8}$"


def parse_date(c: Column) -> Column:
    """Date of an exactly-eight-digit ``YYYYMMDD`` text, NULL if not a real day.

    ``20230229``, ``2003-07-14`` and ``2019021`` all give NULL.  The pattern
    guard keeps the lenient parser from accepting other shapes.
    """
    return F.when(c.rlike(EIGHT_DIGITS), F.call_function("try_to_date", c, F.lit("yyyyMMdd")))


def add_calendar_parts(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Add ``annee`` and ``mois`` derived from the observation date."""
    d = F.col(date_col)
    return df.withColumns({"annee": F.year(d), "mois": F.month(d)})
