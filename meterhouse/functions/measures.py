"""Report metric expressions that behave the same with ANSI mode on or off."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, try_multiply, when


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `100 * numerator / denominator` as a double, or null if `denominator` is zero."""
    return try_divide(try_multiply(numerator, lit(100.0)), denominator)


def sum_if(condition: Column, column: str) -> Column:
    """Sum `column` over the rows matching `condition`, or return null if none match."""
    return F.sum(when(condition, col(column)))


def sum_if_or_zero(condition: Column, column: str) -> Column:
    """Like `sum_if`, but return 0 if no rows match. Intended for summing counts."""
    return coalesce(sum_if(condition, column), lit(0))
