"""Column-level transforms: each returns a Spark ``Column`` expression.

They stay inside whole-stage code generation; none is a Python UDF.
"""

from climark.functions.dates import add_calendar_parts, parse_date
from climark.functions.numbers import parse_number
from climark.functions.rounding import (
    exact_sum,
    rounded_mean,
    rounded_sum,
    sql_rounded_mean,
    sql_rounded_ratio,
    sql_rounded_sum,
)
from climark.functions.text import department_of, null_if_missing, standardize_name

__all__ = [
    "add_calendar_parts",
    "department_of",
    "exact_sum",
    "null_if_missing",
    "parse_date",
    "parse_number",
    "rounded_mean",
    "rounded_sum",
    "sql_rounded_mean",
    "sql_rounded_ratio",
    "sql_rounded_sum",
    "standardize_name",
]
