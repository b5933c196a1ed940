"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from gondola.operators.joins import broadcast_if_small
from gondola.session import checkpoint_frame


def temp_column_name() -> str:
    """Return a unique temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and immediately delete its upstream shuffle files to limit disk usage."""
    checkpointed = checkpoint_frame(df)
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def exclude_doc_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Anti-join `docs` with `ids` on doc_id, shuffling texts only if `ids` can't be broadcast."""
    excluded_id_col = temp_column_name()
    ids = checkpoint_frame(ids.select(col("doc_id").alias(excluded_id_col)).distinct())
    join_condition = col("doc_id").eqNullSafe(col(excluded_id_col))
    return docs.join(broadcast_if_small(ids, ids.count()), join_condition, "left_anti")


def sample_by_id(docs: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to `sample_size` documents, one per doc_id, using an ID hash added as `draw`.

    The hash threshold is computed from the IDs alone, so only sampled texts are shuffled. The
    sample is deterministic regardless of row order or partitioning.
    """
    hashed = docs.withColumn("draw", xxhash64("doc_id"))
    lowest_hashes = hashed.select("draw").distinct().orderBy("draw").limit(sample_size)
    sampled = hashed.filter(col("draw") <= lowest_hashes.agg(F.max("draw")).first()[0])
    return (
        sampled.groupBy("draw").agg(F.min(F.struct("*")).alias("row")).select("row.*")
    )
