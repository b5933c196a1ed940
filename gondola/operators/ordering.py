"""Order-dependent operators for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    spark_partition_id,
)

from gondola.operators.joins import join_null_safe
from gondola.session import checkpoint_frame, force_repartition

# Maximum number of rows from one group that are sent to a task as a single block.
BLOCK_ROWS = 20_000


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int = 1
) -> DataFrame:
    """Return the first `n` rows of each group.

    Spark applies the limit both before and after the shuffle, so each task sends at most `n` rows
    per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") <= n).drop("_place")


def nulls_last(*columns: str) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [asc_nulls_last(name) for name in columns]


def collapse_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows, recording the number of occurrences in `copies`."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    weight_col: str,
) -> DataFrame:
    """Add `before`, the summed weight of a group's preceding rows, and `total`, the group's sum.

    Rows are range-partitioned. Each partition is summed independently and offset by the totals of
    the preceding partitions, so the group-wide window only processes one row per partition.
    `order_by` must be unique within a group: aggregate ties into the weight first.
    """
    # Range boundaries are sampled, so checkpoint to keep the partition IDs stable across reads.
    partitioned = checkpoint_frame(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    offset_window = Window.partitionBy(*keys).orderBy("_slice")
    group_window = offset_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy(*keys, "_slice")
        .agg(F.sum(weight_col).alias(weight_col))
        .select(
            *keys,
            "_slice",
            _sum_before(weight_col, offset_window).alias("_offset"),
            F.sum(weight_col).over(group_window).alias("total"),
        )
    )
    partition_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    return (
        join_null_safe(partitioned, offsets, [*keys, "_slice"])
        .withColumn(
            "before", col("_offset") + _sum_before(weight_col, partition_window)
        )
        .drop("_slice", "_offset")
    )


def _sum_before(weight_col: str, window: WindowSpec) -> Column:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(weight_col).over(preceding_window), lit(0))


def explode_duplicates(df: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Repeat each row `copies` times, adding a zero-based `copy_no`.

    Rows with more than `block_rows` copies are split into blocks and repartitioned to avoid skew.
    """
    copies, start = col("copies"), col("_start")
    unsplit = df.filter(copies.between(1, block_rows)).withColumn(
        "_start", lit(0).cast("bigint")
    )
    block_starts = explode(sequence(lit(0), copies - 1, lit(block_rows)))
    blocks = df.filter(copies > block_rows).withColumn("_start", block_starts)
    repartitioned = force_repartition(blocks, *blocks.columns)
    copy_numbers = sequence(start, least(start + block_rows, copies) - 1)
    return (
        unsplit.unionByName(repartitioned)
        .withColumn("copy_no", explode(copy_numbers))
        .drop("copies", "_start")
    )
