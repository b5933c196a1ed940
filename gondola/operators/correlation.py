"""Pearson correlation that returns null instead of failing on fewer than two rows or zero variance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    covar_pop,
    greatest,
    lit,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from gondola.functions.numbers import as_double, ratio


def count_complete_pairs(x: str, y: str) -> Column:
    """Return an aggregate that counts rows where both columns are non-null."""
    return count_if(col(x).isNotNull() & col(y).isNotNull())


def pearson(x: str, y: str) -> Column:
    """Return an aggregate for the correlation over rows where both columns are non-null."""
    is_complete = col(x).isNotNull() & col(y).isNotNull()
    xs = when(is_complete, as_double(x))
    ys = when(is_complete, as_double(y))
    both_vary = (F.min(xs) < F.max(xs)) & (F.min(ys) < F.max(ys))
    return when(both_vary, ratio(covar_pop(xs, ys), stddev_pop(xs) * stddev_pop(ys)))


def moments_by_key(
    df: DataFrame, keys: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Aggregate `value` per key into a struct `output_col` of the statistics a correlation needs."""
    value = as_double(value)
    moments = struct(
        count("*").alias("rows"),
        count(value).alias("n"),
        F.sum(value).alias("sum"),
        F.sum(value * value).alias("squares"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    )
    return df.groupBy(*keys).agg(moments.alias(output_col))


def pearson_over_pairs(x: Column, y: Column) -> Column:
    """Return an aggregate for the correlation over all (x, y) row pairs with the same key.

    `x` and `y` are the joined `moments_by_key` structs. The pairs within a key are a Cartesian
    product, so their sums can be derived from each side's sums without materializing the pairs.
    """
    has_pairs = (x["n"] > 0) & (y["n"] > 0)
    pair_count = F.sum(as_double(x["n"]) * y["n"])

    def mean(side: Column, other: Column, moment: str) -> Column:
        return ratio(F.sum(side[moment] * other["n"]), pair_count)

    def variance(side: Column, other: Column) -> Column:
        varies = F.min(when(has_pairs, side["low"])) < F.max(
            when(has_pairs, side["high"])
        )
        return when(
            varies, mean(side, other, "squares") - F.pow(mean(side, other, "sum"), 2)
        )

    covariance = ratio(F.sum(x["sum"] * y["sum"]), pair_count) - mean(
        x, y, "sum"
    ) * mean(y, x, "sum")
    return ratio(covariance, sqrt(greatest(variance(x, y) * variance(y, x), lit(0.0))))
