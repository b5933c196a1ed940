"""Join and union helpers shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, inline

from gondola.session import shuffle_partitions

BROADCAST_KEY_ROWS = 500_000


def join_aggregates(
    df: DataFrame, aggregates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join a possibly skewed DataFrame to one that was just aggregated on the join keys.

    There is no broadcast hint: Spark broadcasts `aggregates` if it is small and shuffles otherwise.
    Skew join optimization only applies when both sides come directly from a shuffle, so the
    coalesce, which merges no partitions, stops Spark from reusing the aggregation's partitioning.
    """
    return df.join(
        aggregates.coalesce(shuffle_partitions(df.sparkSession)), list(keys), "left"
    )


def lookup(df: DataFrame, dimension: DataFrame, key: str, *columns: str) -> DataFrame:
    """Add `columns` from a dimension table to `df`, with nulls for unmatched keys.

    The dimension is deduplicated on the join key, so duplicate keys can't fan out fact rows and
    Spark can eliminate the join from any plan that uses none of the columns.
    """
    return join_aggregates(
        df, dimension.select(key, *columns).dropDuplicates([key]), [key]
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if `row_count` is within the limit. Assumes a few fixed-width columns."""
    return broadcast(df) if row_count <= BROADCAST_KEY_ROWS else df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def aggregate_to_rows(df: DataFrame, agg_structs: Iterable[Column]) -> DataFrame:
    """Return one row per struct of aggregates, like a union of aggregations but in a single pass."""
    return df.agg(array(*agg_structs).alias("_summaries")).select(inline("_summaries"))
