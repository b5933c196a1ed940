"""Date parsing and calendar arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, month, regexp_extract, year

ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
TIME_OF_DAY_PATTERN = r"(?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d+)?)?"
UNDATED_MONTH = 9999_99


def parse_iso_date(text: str | Column) -> Column:
    """Parse a YYYY-MM-DD date, allowing surrounding spaces and a time. Return null if invalid."""
    return regexp_extract(
        text, rf"\A *({ISO_DATE_PATTERN})(?: {TIME_OF_DAY_PATTERN})? *\z", 1
    ).try_cast("date")


def to_month_key(date_column: str | Column) -> Column:
    """Return the month as a YYYYMM integer. Null dates map to a sentinel that sorts last."""
    return coalesce(year(date_column) * 100 + month(date_column), lit(UNDATED_MONTH))
