"""Sales and inventory anomaly detection using rolling z-scores within each series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, lag, row_number, when

from gondola.operators.ordering import BLOCK_ROWS, nulls_last
from gondola.operators.trailing import apply_trailing_window, with_trailing_z_score
from gondola.sources.schemas import SERIES_KEYS

HISTORY_ROWS = 30
Z_SCORE_THRESHOLD = 3
# One extra snapshot is needed to compute the oldest change in the trailing window.
LOOKBACK_SNAPSHOTS = HISTORY_ROWS + 1


def daily_sales_window() -> WindowSpec:
    """Return a per-series window ordered by date. One row per day bounds the partition size."""
    return Window.partitionBy(*SERIES_KEYS).orderBy(*nulls_last("sale_date"))


def snapshot_order() -> list[Column]:
    """Return the snapshot sort order within a series; the ID breaks ties on the same date."""
    return nulls_last("snapshot_date", "snapshot_id")


def _score_anomalies(
    observations: DataFrame, value_col: str, window: WindowSpec
) -> DataFrame:
    """Compute z-scores, dropping rows whose trailing window is incomplete or all null."""
    numbered = observations.withColumn("_step", row_number().over(window))
    scored = with_trailing_z_score(
        numbered, value_col, window, HISTORY_ROWS, Z_SCORE_THRESHOLD
    )
    has_history = (col("_step") > HISTORY_ROWS) & col("trailing_mean").isNotNull()
    return scored.filter(has_history).drop("_step")


def sales_anomalies(daily: DataFrame) -> DataFrame:
    """Score each sales day against the previous 30 and flag spikes and drops."""
    direction = when(col("z_score") > 0, "spike").otherwise("drop")
    daily_units = daily.select(*SERIES_KEYS, "sale_date", "daily_units_sold")
    return _score_anomalies(
        daily_units, "daily_units_sold", daily_sales_window()
    ).select(
        *daily_units.columns,
        col("trailing_mean").alias("rolling_mean_30d"),
        col("trailing_std").alias("rolling_std_30d"),
        "z_score",
        "is_anomaly",
        when(col("is_anomaly"), direction).alias("anomaly_type"),
    )


def inventory_anomalies(
    inventory: DataFrame, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Score each change between consecutive snapshots against the previous 30 changes.

    Every snapshot is an observation, including recounts and duplicates, so series length is
    unbounded and long series are processed in blocks.
    """

    def score_changes(snapshots: DataFrame, window: WindowSpec) -> DataFrame:
        changes = snapshots.withColumn(
            "prev_units_on_hand", lag("units_on_hand").over(window)
        )
        changes = changes.withColumn(
            "day_over_day_change", col("units_on_hand") - col("prev_units_on_hand")
        )
        return _score_anomalies(changes, "day_over_day_change", window).drop(
            "trailing_mean", "trailing_std"
        )

    snapshots = inventory.select(
        "snapshot_id", *SERIES_KEYS, "snapshot_date", "units_on_hand"
    )
    return apply_trailing_window(
        snapshots,
        SERIES_KEYS,
        snapshot_order(),
        LOOKBACK_SNAPSHOTS,
        score_changes,
        block_rows,
    )
