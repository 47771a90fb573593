"""Exact decimal aggregation and half-away-from-zero rounding.

Reported means and totals are rounded on the exact decimal result, each
stored double taken as the decimal it prints as.  Rounding ``avg`` of doubles
(or even a decimal ``avg``, which keeps a bounded scale) can land on the
wrong side of a ``.xx5`` boundary once groups hold millions of rows, so the
mean is formed from an exact decimal sum and a count and rounded with exact
integer arithmetic.  Sums of decimals are exact and associative, so the
partial/final aggregation split gives the same answer on any partitioning.

The ``sql_*`` helpers spell the same computation in DuckDB SQL for the
reference queries used by the tests.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale at which stored doubles enter exact sums: all digits a double of 0.1 or
# more prints.  Seven digits before the point leave room for 10^10 values.
VALUE_SCALE = 18
VALUE_TYPE = f"decimal(25,{VALUE_SCALE})"
LARGEST_EXACT = 1e7
_UNIT = 10**VALUE_SCALE
# Scale of the reference SQL, whose integers would overflow at the scale above.
_SQL_SCALE = 6
_SQL_UNIT = 10**_SQL_SCALE


def exact_sum(c: Column) -> Column:
    """Aggregate: exact decimal sum of the non-null values of ``c``."""
    return F.sum(c.cast(VALUE_TYPE))


def rounded_sum(total: Column, digits: int) -> Column:
    """Round an exact decimal total half away from zero, as a double."""
    return F.round(total, digits).cast("double")


def rounded_mean(total: Column, count: Column, digits: int) -> Column:
    """``total / count`` rounded half away from zero to ``digits`` decimals.

    ``total`` is an exact decimal aggregate (see :func:`exact_sum`) and
    ``count`` the number of values it summed.  NULL when ``count`` is 0.
    The quotient is taken as ``floor((2|K| * 10^d + n) / 2n)`` on the
    unscaled integer ``K``, so no intermediate rounding happens.
    """
    k = (total * _UNIT).cast("decimal(38,0)")
    n = count.cast("decimal(20,0)")
    num = F.abs(k) * (2 * 10**digits) + n * _UNIT
    den = n * (2 * _UNIT)
    q = ((num - num % den) / den).cast("long")
    return F.when(count > 0, F.signum(k) * q / (10**digits))


def any_parts(c: Column) -> dict[str, Column]:
    """Aggregates from which :func:`mean_of_parts` and :func:`sum_of_parts` follow, for values not yet checked for range.

    Values of 10^7 or more, infinity included, do not fit exact sums: ``large`` tells that there is one.
    """
    return {"exact": exact_sum(F.when(F.abs(c) < LARGEST_EXACT, c)), "rough": F.sum(c), "n": F.count(c), "large": F.max(F.abs(c) >= LARGEST_EXACT)}


def mean_of_parts(parts: dict[str, Column], digits: int) -> Column:
    """Rounded mean: exact, or that of the doubles if some value is too large for exact sums."""
    rough = F.round(F.try_divide(parts["rough"], parts["n"]), digits)
    return F.when(parts["large"], rough).otherwise(rounded_mean(parts["exact"], parts["n"], digits))


def sum_of_parts(parts: dict[str, Column], digits: int) -> Column:
    """Rounded sum, under the same rule as :func:`mean_of_parts`."""
    return F.when(parts["large"], F.round(parts["rough"], digits)).otherwise(rounded_sum(parts["exact"], digits))


def _sql_unscaled_sum(x: str) -> str:
    return f"CAST(sum(CAST({x} AS DECIMAL(18,{_SQL_SCALE}))) * {_SQL_UNIT} AS HUGEINT)"


def sql_rounded_mean(x: str, digits: int) -> str:
    """DuckDB SQL for the exactly rounded mean of ``x`` (an aggregate)."""
    k = _sql_unscaled_sum(x)
    return (
        f"(CASE WHEN count({x}) > 0 THEN CAST(sign({k}) * ((abs({k}) * {2 * 10**digits}"
        f" + count({x}) * {_SQL_UNIT}) // (count({x}) * {2 * _SQL_UNIT})) AS DOUBLE) / {10**digits} END)"
    )


def sql_rounded_sum(x: str, digits: int) -> str:
    """DuckDB SQL for the exactly rounded sum of ``x`` (an aggregate)."""
    return f"CAST(round(sum(CAST({x} AS DECIMAL(18,{_SQL_SCALE}))), {digits}) AS DOUBLE)"


def sql_rounded_ratio(num: str, den: str, digits: int) -> str:
    """DuckDB SQL for ``num / den`` of two integer expressions, exactly rounded."""
    return (
        f"(CASE WHEN ({den}) > 0 THEN CAST((CAST({num} AS HUGEINT) * {2 * 10**digits} + ({den}))"
        f" // (CAST({den} AS HUGEINT) * 2) AS DOUBLE) / {10**digits} END)"
    )
