"""Column expressions for finding regex matches and their offsets in a text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    get,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once however often `func` references it."""
    return transform(array(value), func)[0]


def prefix_sums(numbers: Column) -> Column:
    """Return the prefix sums of a non-empty array.

    Uses a doubling (Hillis-Steele) scan, because appending would take quadratic time.
    """

    def add_shifted(acc: Column, step: Column) -> Column:
        return transform(acc, lambda x, i: x + coalesce(get(acc, i - step), lit(0)))

    def scan(values: Column) -> Column:
        powers = sequence(lit(0), log2(size(values)).cast("int"))
        steps = transform(powers, lambda power: F.pow(2, power).cast("int"))
        return aggregate(steps, values, add_shifted)

    return let(numbers, scan)


def find_matches_with_end_offsets(text: Column, pattern: str) -> Column:
    """Return leftmost non-overlapping matches as structs of `text` and `end` (in code points).

    Each end offset is the cumulative length of the matches and the gaps before them. The pattern
    must not match the empty string. A text without matches is scanned only once.
    """

    def add_end_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern, -1), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        ends = when(size(matches) > 0, prefix_sums(lengths)).otherwise(array())
        return zip_with(
            matches,
            ends,
            lambda match, end: struct(match.alias("text"), end.alias("end")),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), add_end_offsets)
