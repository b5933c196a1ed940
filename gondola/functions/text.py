"""String formatting expressions for messages."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    concat,
    format_number,
    format_string,
    lit,
)

NULL_PLACEHOLDER = "None"


def fill_template(template: str, **values: Column) -> Column:
    """Fill each `{name}` placeholder from `values`, falling back to the column of that name.

    Nulls are rendered as 'None' so that one null value does not make the whole message null.
    """
    segments = []
    for literal, name, _, _ in Formatter().parse(template):
        segments.append(lit(literal))
        if name:
            segments.append(
                coalesce(
                    values.get(name, col(name)).cast("string"), lit(NULL_PLACEHOLDER)
                )
            )
    return concat(*segments)


def format_fixed_point(number: str | Column, decimals: int) -> Column:
    """Format a double with exactly `decimals` decimal places, rounding half to even."""
    return format_string(f"%.{decimals}f", bround(number, decimals))


def format_thousands(number: str | Column) -> Column:
    """Format a number as an integer with commas as thousands separators."""
    return format_number(number, 0)
