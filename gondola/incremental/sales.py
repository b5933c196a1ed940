"""Upserts of late-arriving lines and corrections from stores into the sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from gondola.incremental.id_ranges import (
    create_id_partitioned_table,
    compute_ids_per_partition,
    open_id_partitioned_table,
)
from gondola.operators.ordering import top_n_per_group
from gondola.session import checkpoint_frame
from gondola.sources import sales_files
from gondola.sources.schemas import SALES_LINE_SCHEMA
from gondola.sources.tables import ChangeLog, Table

# Columns that order changes by recency. They are stored per row, so processing order is irrelevant.
RECENCY_COLUMNS = {"arrived_at": "timestamp_ntz", "file_id": "bigint", "line_no": "int"}


def create_sales_table(
    lines: DataFrame, path: str, width: int | None = None
) -> ChangeLog:
    """Write the sales lines, one row per transaction, as the target table for later corrections."""
    null_recency = {
        name: lit(None).cast(data_type) for name, data_type in RECENCY_COLUMNS.items()
    }
    base_rows = (
        lines.select(*SALES_LINE_SCHEMA)
        .distinct()
        .withColumns({"origin": lit("kept")} | null_recency)
    )
    width = width or compute_ids_per_partition(lines.count())
    return create_id_partitioned_table(
        base_rows, path, _merge_corrections, "transaction_id", width
    )


def open_sales_table(spark: SparkSession, path: str) -> ChangeLog:
    return open_id_partitioned_table(spark, path, _merge_corrections)


def apply_corrections(sales: ChangeLog, quarantine: Table, files: DataFrame) -> None:
    """Upsert the accepted lines from `files` and quarantine the rejected ones.

    The latest change to a transaction replaces its entire row. Only the changes are written.
    The merge is idempotent and independent of file order, so it is safe to rerun after an
    interruption.
    """
    validated = checkpoint_frame(sales_files.validate_lines(files))
    quarantine.append_new(
        sales_files.rejected_lines(validated), ["file_id", "line_no"], "file_id"
    )
    accepted = sales_files.accepted_lines(validated).select(
        *SALES_LINE_SCHEMA, *RECENCY_COLUMNS
    )
    changes = _get_latest_changes(accepted)
    originals = sales.read(sales.parts_of(accepted)).filter(col("origin") != "inserted")
    matched_ids = originals.join(changes, "transaction_id", "left_semi").select(
        "transaction_id"
    )
    updates = matched_ids.distinct().withColumn("origin", lit("updated"))
    upserts = changes.join(updates, "transaction_id", "left").fillna(
        {"origin": "inserted"}
    )
    sales.add(upserts.select(*originals.columns))


def _get_latest_changes(changes: DataFrame) -> DataFrame:
    return top_n_per_group(
        changes, ["transaction_id"], [desc(name) for name in RECENCY_COLUMNS]
    )


def _merge_corrections(stored: DataFrame) -> DataFrame:
    """Merge the latest changes into the base rows. Small change sets avoid a base row shuffle."""
    is_base_row = col("origin") == "kept"
    changes = _get_latest_changes(stored.filter(~is_base_row))
    return (
        stored.filter(is_base_row)
        .join(changes, "transaction_id", "left_anti")
        .unionByName(changes)
    )


def read_current_sales(sales: ChangeLog) -> DataFrame:
    """Return the current sales lines with their origin and the file ID of their latest change."""
    return sales.current().select(*SALES_LINE_SCHEMA, "origin", "file_id")
