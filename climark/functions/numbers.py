"""Number parsing for delivered measure and position fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal or exponent notation, or an optionally signed infinity.  Anything
# else (``1,234.5`` after comma replacement, ``1d``, ``0x1p3``, ``abc``) is
# refused before the cast, which would otherwise accept Java literal forms.
NUMBER_PATTERN = (
    r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
    r"|^[+-]?(?i:inf|infinity)$"
)


def parse_number(c: Column) -> Column:
    """Double of a field that may use a decimal comma and surrounding spaces."""
    t = F.trim(F.replace(c, F.lit(","), F.lit(".")))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
