"""Tables that are upserted by ID and partitioned by ID range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, pmod

from gondola.sources.tables import ChangeLog, MergeFunction, Table

MIN_IDS_PER_PARTITION = 250_000
INITIAL_PARTITIONS = 1_000
MAX_PARTITIONS = 4_096


def _get_partitioned_changelog(
    spark: SparkSession, path: str, merge_fn: MergeFunction, id_column: str, width: int
) -> ChangeLog:
    range_index = expr(f"{id_column} div {width}")
    return ChangeLog(spark, path, merge_fn, part=pmod(range_index, lit(MAX_PARTITIONS)))


def compute_ids_per_partition(row_count: int) -> int:
    """Return an ID range width that yields at most about 1,000 partitions for `row_count` rows."""
    return max(MIN_IDS_PER_PARTITION, row_count // INITIAL_PARTITIONS)


def create_id_partitioned_table(
    df: DataFrame, path: str, merge_fn: MergeFunction, id_column: str, width: int
) -> ChangeLog:
    """Write `df` as a table partitioned into ranges of `width` IDs.

    Changes are stored in the partition of their ID range, and each range is merged independently.
    Ranges wrap modulo `MAX_PARTITIONS`, which bounds the partition count when IDs are sparse.
    """
    table = _get_partitioned_changelog(
        df.sparkSession, path, merge_fn, id_column, width
    )
    return table.replace(df, {"id_column": id_column, "ids_per_part": width})


def open_id_partitioned_table(
    spark: SparkSession, path: str, merge_fn: MergeFunction
) -> ChangeLog:
    """Open a table written by `create_id_partitioned_table`, using its original partitioning."""
    metadata = Table(spark, path).notes()
    if "ids_per_part" not in metadata:
        raise FileNotFoundError(f"no table divided by id has been stored at {path}")
    return _get_partitioned_changelog(
        spark, path, merge_fn, metadata["id_column"], metadata["ids_per_part"]
    )
