"""Reconciliation of inventory snapshots against deliveries and sales to detect shrinkage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lag, lit, max_by

from gondola.operators.joins import lookup, union_all
from gondola.plans.models import Tables
from gondola.sources.schemas import SERIES_KEYS


def reconcile_inventory(tables: Tables) -> DataFrame:
    """Compute the unexplained stock change between consecutive snapshots of each series.

    Stock is on-hand plus backroom units from each day's last complete snapshot. Duplicate rows
    count once. A period runs from the day after one snapshot through the day of the next; negative
    units indicate a loss. Movements are aggregated per day and period totals are differences of
    running totals, which avoids double counting and limits each window to one row per day.
    """
    date_column = "snapshot_date"
    stock_units = col("units_on_hand") + col("units_in_backroom")
    snapshots = tables["fact_inventory"].select(
        *SERIES_KEYS, date_column, "snapshot_id", stock_units.alias("stock")
    )
    deliveries = tables["raw_replenishment_logs"].distinct()
    sales = tables["fact_sales"].select(
        "transaction_id", *SERIES_KEYS, "sale_date", "units_sold"
    )
    movements = [
        snapshots.dropna(),
        deliveries.select(
            *SERIES_KEYS, col("replenishment_date").alias(date_column), "units_received"
        ),
        sales.distinct().select(
            *SERIES_KEYS, col("sale_date").alias(date_column), "units_sold"
        ),
    ]
    movement_columns = ("units_received", "units_sold")
    window = Window.partitionBy(*SERIES_KEYS).orderBy(date_column)

    def diff_from_previous(total_column: str) -> Column:
        return col(total_column) - lag(total_column).over(window)

    periods = (
        union_all(movements)
        .dropna(subset=[*SERIES_KEYS, date_column])
        .groupBy(*SERIES_KEYS, date_column)
        .agg(
            max_by("stock", "snapshot_id").alias("stock"),
            *(F.sum(name).alias(name) for name in movement_columns),
        )
        .withColumns(
            {
                name: coalesce(F.sum(name).over(window), lit(0))
                for name in movement_columns
            }
        )
        .dropna(subset="stock")
        .select(
            *SERIES_KEYS,
            date_column,
            lag(date_column).over(window).alias("previous_date"),
            lag("stock").over(window).alias("opening_units"),
            diff_from_previous("units_received").alias("received_units"),
            diff_from_previous("units_sold").alias("sold_units"),
            col("stock").alias("closing_units"),
        )
        .dropna(subset="previous_date")
    )
    unexplained_units = expr(
        "closing_units - opening_units - received_units + sold_units"
    )
    return lookup(periods, tables["dim_products"], "sku_id", "unit_cost").select(
        *periods.columns,
        unexplained_units.alias("unexplained_units"),
        (unexplained_units * col("unit_cost")).alias("unexplained_cost"),
    )
