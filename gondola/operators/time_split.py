"""Exact chronological train/test split without a global sort."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    greatest,
    least,
    lit,
    stack,
    unix_date,
    when,
)

from gondola.operators.ordering import (
    BLOCK_ROWS,
    collapse_duplicates,
    nulls_last,
    running_total,
    explode_duplicates,
)
from gondola.session import checkpoint_frame

TRAIN, TEST = "train", "test"
TRAIN_FRACTION = Fraction(4, 5)


@dataclass(frozen=True)
class TrainTestSplit:
    """Train and test sets with pushed-down date filters, plus all rows labelled by `side`."""

    train: DataFrame
    test: DataFrame
    both: DataFrame


def split_by_time(
    df: DataFrame,
    date_col: str,
    tie_breakers: Sequence[str],
    train_fraction: Fraction = TRAIN_FRACTION,
    block_rows: int = BLOCK_ROWS,
) -> TrainTestSplit:
    """Assign the first floor(train_fraction * n) rows to the train set and the rest to the test set.

    Rows are ordered by date and tie breakers, with nulls last. Daily counts, bounded by the number
    of dates, identify the cutoff date. Only that date's rows are ranked: in one task if there are
    at most `block_rows`, otherwise across the cluster. Duplicates of a row may end up in both sets.
    """
    cutoff_day, day_row_count, train_count = _find_split_point(
        df, date_col, train_fraction
    )
    row_date = col(date_col)
    cutoff_date = date_from_unix_date(lit(cutoff_day))
    on_cutoff = row_date.eqNullSafe(cutoff_date)
    if cutoff_day is None:
        before_cutoff = row_date.isNotNull()
        after_cutoff = lit(False)
    else:
        before_cutoff = row_date < cutoff_date
        after_cutoff = (row_date > cutoff_date) | row_date.isNull()
    order_by = nulls_last(*tie_breakers, *df.drop(*tie_breakers).columns)
    if day_row_count <= block_rows:
        row_number = F.row_number().over(
            Window.partitionBy(date_col).orderBy(*order_by)
        )
        cutoff_rows = df.filter(on_cutoff).withColumn(
            "side", _split_label(row_number <= train_count)
        )
    else:
        cutoff_rows = _split_large_day(df.filter(on_cutoff), order_by, train_count)
    cutoff_rows = checkpoint_frame(cutoff_rows)

    def select_split(date_filter: Column, label: str) -> DataFrame:
        return df.filter(date_filter).unionByName(
            cutoff_rows.filter(col("side") == label).drop("side")
        )

    other_days = df.filter(~on_cutoff).withColumn("side", _split_label(before_cutoff))
    return TrainTestSplit(
        select_split(before_cutoff, TRAIN),
        select_split(after_cutoff, TEST),
        other_days.unionByName(cutoff_rows),
    )


def _find_split_point(
    df: DataFrame, date_col: str, train_fraction: Fraction
) -> tuple[int | None, int, int]:
    """Return the first test row's epoch day, with that day's total and training row counts."""
    day_counts = df.groupBy(unix_date(date_col)).count().collect()
    remaining = math.floor(
        train_fraction * sum(row_count for _, row_count in day_counts)
    )
    for epoch_day, row_count in sorted(
        day_counts, key=lambda row: (row[0] is None, row[0])
    ):
        if remaining < row_count:
            return epoch_day, row_count, remaining
        remaining -= row_count
    return None, 0, 0


def _split_label(is_train: Column) -> Column:
    return when(is_train, TRAIN).otherwise(TEST)


def _split_large_day(
    df: DataFrame, order_by: list[Column], train_count: int
) -> DataFrame:
    ranked = running_total(collapse_duplicates(df), [], order_by, "copies")
    train_copies = least(greatest(train_count - col("before"), lit(0)), "copies")
    split_counts = stack(
        lit(2), lit(TRAIN), train_copies, lit(TEST), col("copies") - train_copies
    )
    labelled = ranked.select(*df.columns, split_counts.alias("side", "copies"))
    return explode_duplicates(labelled).drop("copy_no")
