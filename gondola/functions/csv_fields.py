"""Strict field splitting and type parsing for individual CSV lines.

Spark's `from_csv` requires one schema for all lines and parses malformed input permissively. These
expressions are used instead because store files vary in their headers and malformed lines must be
rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

from gondola.functions.dates import ISO_DATE_PATTERN

# The only formats accepted for each type, ordered from the narrowest type to the widest.
TYPE_PATTERNS = {
    "boolean": r"(?i:true|false)",
    "bigint": r"[+-]?\d++",
    "double": r"[+-]?(?:\d++\.?\d*+|\.\d++)",
    "date": ISO_DATE_PATTERN,
}
CSV_FIELD_PATTERN = r'((?:[^,"]++|"[^"]*+")*+),'


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quotes are unbalanced."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(CSV_FIELD_PATTERN))
    has_balanced_quotes = regexp_count(line, lit('"')) % 2 == 0
    return when(~line.contains('"'), split(line, ",")).when(
        has_balanced_quotes, transform(quoted_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)


def parse_strict(text: Column, type_name: str) -> Column:
    """Parse `text` as the given type, returning null for invalid values."""
    if type_name == "string":
        return text
    return when(
        text.rlike(rf"\A{TYPE_PATTERNS[type_name]}\z"), text.try_cast(type_name)
    )
