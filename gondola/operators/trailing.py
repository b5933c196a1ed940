"""Trailing window statistics that exclude the current row."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    when,
)

from gondola.functions.numbers import ratio
from gondola.operators.joins import broadcast_if_small, join_null_safe
from gondola.operators.ordering import BLOCK_ROWS, collapse_duplicates, running_total
from gondola.session import checkpoint_frame, force_repartition

# Squares of values up to this magnitude are summed as 64-bit integers, larger ones as decimals.
SMALL_VALUE = 1_000_000
WIDE_DECIMAL = "decimal(38,0)"


def _trailing_sum(value: Column, window: WindowSpec, lookback: int) -> Column:
    """Sum the preceding `lookback` rows as the difference of two running sums.

    Spark recomputes a sliding frame for every row, whereas a running sum costs one addition. The
    difference is exact for integers, so no rounding error accumulates along a series.
    """
    sum_through_frame, sum_before_frame = (
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -offset))
        for offset in (1, lookback + 1)
    )
    return sum_through_frame - coalesce(sum_before_frame, lit(0))


def _trailing_count(value: Column, window: WindowSpec, lookback: int) -> Column:
    return _trailing_sum(value.isNotNull().cast("int"), window, lookback)


def trailing_mean(value_col: str, window: WindowSpec, lookback: int) -> Column:
    """Return the mean of an integer column over the preceding `lookback` rows, ignoring nulls."""
    value = col(value_col)
    return ratio(
        _trailing_sum(value, window, lookback), _trailing_count(value, window, lookback)
    )


def with_trailing_z_score(
    df: DataFrame, value_col: str, window: WindowSpec, lookback: int, threshold: float
) -> DataFrame:
    """Score an integer column against its non-null values in the preceding `lookback` rows.

    Adds `trailing_mean`, `trailing_std` (sample), `z_score` and `is_anomaly`, which is true when
    abs(z_score) > `threshold`. A window with zero variance gives a null score and no anomaly.
    The moments are exact integers, so constant values have a standard deviation of exactly 0. The
    flag compares squared terms to avoid square root rounding error.
    """
    value = col(value_col)
    is_small = value.between(-SMALL_VALUE, SMALL_VALUE)
    moments = {
        "_n": _trailing_count(value, window, lookback),
        "_sum": _trailing_sum(value, window, lookback),
        "_squares": _trailing_sum(
            when(is_small, value * value).otherwise(0), window, lookback
        ),
        "_wide_squares": _trailing_sum(
            when(~is_small, value.cast(WIDE_DECIMAL) * value), window, lookback
        ),
    }

    # Scale both terms to keep them integral: n * (n - 1) * variance and n * (value - mean).
    n, total, squares, wide_squares = map(col, moments)
    scaled_var = when(
        wide_squares.isNull(), (n * squares - total * total).cast("double")
    ).otherwise(
        (n * (wide_squares + squares) - total.cast(WIDE_DECIMAL) * total).cast("double")
    )
    scaled_terms = {"_spread": scaled_var, "_gap": (n * value - total).cast("double")}

    scaled_var, scaled_diff = map(col, scaled_terms)
    exceeds_threshold = (
        scaled_diff * scaled_diff * (n - 1) > threshold * threshold * n * scaled_var
    )
    scores = {
        "trailing_mean": ratio(total, n),
        "trailing_std": sqrt(ratio(scaled_var, n * (n - 1))),
        "z_score": ratio(scaled_diff, sqrt(ratio(n * scaled_var, n - 1))),
        "is_anomaly": when(scaled_var > 0, exceeds_threshold).otherwise(False),
    }
    scored = df.withColumns(moments).withColumns(scaled_terms).withColumns(scores)
    return scored.drop(*moments, *scaled_terms)


def apply_trailing_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    lookback: int,
    transform: Callable[[DataFrame, WindowSpec], DataFrame],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Apply a window transform that looks back at most `lookback` rows to series of any length.

    `transform(df, window)` may add columns and drop rows. Short series use a plain window. Series
    longer than `block_rows` are split into blocks that each include the preceding `lookback` rows,
    so the blocks run in separate tasks and still give the same result as the unsplit series.
    """
    series_window = Window.partitionBy(*keys).orderBy(*order_by)
    skewed_keys = (
        df.groupBy(*keys).count().filter(col("count") > block_rows).drop("count")
    )
    skewed_key_count = skewed_keys.count()
    if skewed_key_count == 0:
        return transform(df, series_window)

    skewed_keys = broadcast_if_small(checkpoint_frame(skewed_keys), skewed_key_count)
    unskewed_result = transform(
        join_null_safe(df, skewed_keys, keys, "left_anti"), series_window
    )
    skewed_rows = join_null_safe(df, skewed_keys, keys, "left_semi")
    blocks = _overlapping_blocks(skewed_rows, keys, order_by, lookback, block_rows)
    block_result = transform(
        blocks, Window.partitionBy(*keys, "_block").orderBy("_position")
    )
    without_overlap = block_result.filter(col("_position") >= col("_block"))
    return unskewed_result.unionByName(without_overlap.select(*unskewed_result.columns))


def _overlapping_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    lookback: int,
    block_rows: int,
) -> DataFrame:
    """Add each row's `_position` in its series and replicate it to every `_block` that needs it.

    A block is identified by its start position. Duplicates are shuffled as a single row covering
    several positions and are only exploded within their blocks.
    """
    first = col("before")
    last = col("before") + col("copies") - 1
    start = col("_block")
    block_starts = sequence(
        first - first % block_rows, last + lookback, lit(block_rows)
    )
    positions = sequence(
        greatest(first, start - lookback), least(last, start + block_rows - 1)
    )
    ranked = running_total(collapse_duplicates(df), keys, order_by, "copies")
    blocks = force_repartition(
        ranked.withColumn("_block", explode(block_starts)), *keys, "_block"
    )
    return blocks.withColumn("_position", explode(positions))
