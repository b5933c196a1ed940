"""Fact tables of the star schema. Each has exactly one row per source row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from gondola.operators.joins import lookup
from gondola.sources.schemas import SERIES_KEYS


def with_supplier(
    df: DataFrame, products: DataFrame, suppliers: DataFrame, *columns: str
) -> DataFrame:
    """Add the given supplier columns by joining through each row's product."""
    with_supplier_id = lookup(df, products, "sku_id", "supplier_id")
    return lookup(with_supplier_id, suppliers, "supplier_id", *columns).drop(
        "supplier_id"
    )


def is_stocked_out() -> Column:
    """Flag rows with zero units on hand. Negative stock is a counting error, not a stock-out."""
    return col("units_on_hand") == 0


def is_phantom() -> Column:
    """Flag phantom inventory: a stock-out on the shelf with units still in the backroom."""
    return is_stocked_out() & (col("units_in_backroom") > 0)


def sales(lines: DataFrame, products: DataFrame, *more_columns: str) -> DataFrame:
    """Build the sales fact, with gross margin based on the product's unit cost."""
    margin = (col("unit_price_actual") - col("unit_cost")) * col("units_sold")
    return lookup(lines, products, "sku_id", "unit_cost").select(
        "transaction_id",
        *SERIES_KEYS,
        "sale_date",
        "units_sold",
        "unit_price_actual",
        "revenue",
        margin.alias("gross_margin"),
        "is_promoted",
        "promotion_id",
        *more_columns,
    )


def inventory(snapshots: DataFrame, products: DataFrame) -> DataFrame:
    """Build the inventory fact, with reorder, stock-out and phantom flags (null if unknown)."""
    return lookup(snapshots, products, "sku_id", "reorder_point").select(
        "snapshot_id",
        *SERIES_KEYS,
        "snapshot_date",
        "units_on_hand",
        "units_in_backroom",
        "days_of_supply",
        "expiry_nearest_date",
        (col("units_on_hand") <= col("reorder_point")).alias("below_reorder_point"),
        is_stocked_out().alias("is_stocked_out"),
        is_phantom().alias("is_phantom_inventory"),
    )


def replenishment(
    orders: DataFrame, products: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Build the replenishment fact, with variance in days from the supplier's average lead time."""
    return with_supplier(orders, products, suppliers, "lead_time_days_avg").select(
        "replenishment_id",
        *SERIES_KEYS,
        "replenishment_date",
        "trigger_type",
        "units_ordered",
        "units_received",
        "had_shortfall",
        "replenishment_cost",
        "lead_time_actual",
        (col("lead_time_actual") - col("lead_time_days_avg")).alias(
            "lead_time_variance"
        ),
    )
