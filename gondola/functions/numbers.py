"""Safe division helpers that return null instead of raising on division by zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide


def as_double(value: str | Column) -> Column:
    """Cast a column, given by name or as an expression, to double."""
    return (col(value) if isinstance(value, str) else value).cast("double")


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Return `numerator / denominator` in double precision."""
    return try_divide(as_double(numerator), as_double(denominator))


def percent(
    numerator: str | Column, denominator: str | Column, decimals: int | None = None
) -> Column:
    """Return `100 * numerator / denominator`, rounded half up when `decimals` is given."""
    percentage = ratio(100 * as_double(numerator), denominator)
    return percentage if decimals is None else F.round(percentage, decimals)
