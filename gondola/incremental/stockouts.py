"""Upserts of open and closing stock-out reports, keeping one current row per event."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_last

from gondola.incremental.id_ranges import (
    MIN_IDS_PER_PARTITION,
    create_id_partitioned_table,
)
from gondola.operators.ordering import top_n_per_group
from gondola.sources.tables import ChangeLog

# Reports are ranked by these columns in descending order. Nulls sort last, so a closed event stays
# closed. Every column is a tie-breaker, so the result does not depend on arrival order.
PRECEDENCE_COLUMNS = (
    "restock_date",
    "duration_days",
    "estimated_lost_units",
    "estimated_lost_revenue",
    "stockout_date",
    "store_id",
    "sku_id",
    "root_cause",
)


def current_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate reports by `stockout_id`, keeping the highest-precedence row unchanged."""
    return top_n_per_group(
        reports, ["stockout_id"], [desc_nulls_last(name) for name in PRECEDENCE_COLUMNS]
    )


def create_event_table(
    reports: DataFrame, path: str, width: int = MIN_IDS_PER_PARTITION
) -> ChangeLog:
    return create_id_partitioned_table(
        current_reports(reports), path, current_reports, "stockout_id", width
    )


def upsert_reports(events: ChangeLog, reports: DataFrame) -> None:
    """Upsert reports into the event table. The operation is idempotent."""
    events.add(current_reports(reports))
