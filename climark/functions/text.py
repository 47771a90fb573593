"""Text transforms: missing-value tokens, station names, department codes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from climark.config import MISSING_TOKENS


def null_if_missing(c: Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """NULL when the field text is exactly one of the missing-value tokens."""
    return F.when(~c.isin(list(tokens)), c)


def standardize_name(c: Column) -> Column:
    """Trim U+0020 spaces at both ends (tabs stay) and upper-case in full Unicode.

    Accents are kept; ``trim`` removes only the space character.
    """
    return F.upper(F.trim(c))


def department_of(num_poste: Column, width: int = 2) -> Column:
    """Department code: the leading characters of a station id."""
    return F.substring(num_poste, 1, width)
