"""Incremental updates of stock-out labels from new inventory snapshots and stock-out events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_sub, explode, greatest

from gondola.functions.dates import to_month_key
from gondola.ml.datasets import HORIZON_DAYS, LABEL_COLUMN, with_stockout_label
from gondola.operators.joins import union_all
from gondola.sources.schemas import SERIES_KEYS
from gondola.sources.tables import Table
from gondola.warehouse.facts import is_stocked_out

SNAPSHOT_COLUMNS = ("snapshot_id", *SERIES_KEYS, "snapshot_date")


def open_label_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, to_month_key("snapshot_date"))


def _filter_in_stock(snapshots: DataFrame) -> DataFrame:
    return snapshots.filter(~is_stocked_out()).select(*SNAPSHOT_COLUMNS)


def build_labels(labels: Table, snapshots: DataFrame, stockouts: DataFrame) -> None:
    """Write one labelled row per in-stock snapshot. `first_label` preserves the initial label."""
    labelled = with_stockout_label(
        _filter_in_stock(snapshots).distinct(), stockouts, "first_label"
    )
    labels.replace(labelled.withColumn(LABEL_COLUMN, col("first_label")))


def refresh_labels(
    labels: Table,
    new_snapshots: DataFrame,
    new_stockouts: DataFrame,
    all_stockouts: DataFrame,
) -> None:
    """Insert new and late-arriving snapshots, and update labels made positive by new stock-outs.

    Only months that contain new snapshots or overlap the 14 days before a new stock-out are
    rewritten. A late-arriving snapshot may precede an already processed stock-out, so labels are
    computed from `all_stockouts`.
    """
    new_in_stock = _filter_in_stock(new_snapshots)
    lookback_bounds = array(
        *(date_sub("stockout_date", days) for days in (1, HORIZON_DAYS))
    )
    boundary_dates = new_stockouts.select(
        explode(lookback_bounds).alias("snapshot_date")
    ).dropna()
    affected_months = labels.parts_of(union_all([new_in_stock, boundary_dates]))
    snapshots = (
        union_all([labels.read(affected_months), new_in_stock])
        .groupBy(*SNAPSHOT_COLUMNS)
        .agg(
            F.max("first_label").alias("first_label"),
            F.max(LABEL_COLUMN).alias(LABEL_COLUMN),
        )
    )
    recomputed = with_stockout_label(snapshots, all_stockouts, "verdict")
    relabelled = recomputed.withColumn(
        LABEL_COLUMN, greatest(LABEL_COLUMN, "verdict")
    ).drop("verdict")
    labels.replace_parts(affected_months, relabelled)
