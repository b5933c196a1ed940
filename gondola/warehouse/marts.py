"""Reporting marts. Unknown stores, products and suppliers are grouped under null, not dropped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, trunc, when

from gondola.functions.numbers import percent
from gondola.operators.joins import join_aggregates, lookup
from gondola.sources.schemas import SERIES_KEYS
from gondola.warehouse.features import SUPPLIER_CONTEXT

# Chainwide units sold above which a product is considered to have proven demand.
PROVEN_UNITS = 1000

SALES_GROUP_KEYS = ("region", "category", "sale_month")
SALES_TOTALS = (
    "total_units_sold",
    "total_revenue",
    "total_gross_margin",
    "promo_revenue",
)


def with_region_and_category(
    df: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Add the store and product attributes that the marts use as grouping keys."""
    enriched = lookup(df, stores, "store_id", "region", "store_format")
    return lookup(
        enriched, products, "sku_id", "category", "is_perishable", "supplier_id"
    )


def sales_per_sku(
    sales: DataFrame, stores: DataFrame, products: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Pre-aggregate sales mart totals by SKU. Unlike distinct counts, they are additive across loads."""
    promo_revenue = when(col("is_promoted"), col("revenue")).otherwise(0.0)
    return (
        with_region_and_category(sales, stores, products)
        .withColumn("sale_month", trunc("sale_date", "month"))
        .groupBy(*SALES_GROUP_KEYS, "sku_id")
        .agg(
            F.sum("units_sold").alias("total_units_sold"),
            F.sum("revenue").alias("total_revenue"),
            F.sum("gross_margin").alias("total_gross_margin"),
            F.sum(promo_revenue).alias("promo_revenue"),
            *extra_aggs,
        )
    )


def roll_up_skus(sku_totals: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Roll up SKU totals into the sales mart. At this grain, a plain count gives distinct SKUs."""
    return sku_totals.groupBy(*SALES_GROUP_KEYS).agg(
        *(F.sum(name).alias(name) for name in SALES_TOTALS),
        count("sku_id").alias("distinct_skus_sold"),
        *extra_aggs,
    )


def sales_performance(
    sales: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate units, revenue, margin, promo revenue and SKUs sold by region, category and month."""
    return roll_up_skus(sales_per_sku(sales, stores, products))


def inventory_health(
    inventory: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate days of supply and stock status flags by region, category and perishability."""
    return (
        with_region_and_category(inventory, stores, products)
        .groupBy("region", "category", "is_perishable")
        .agg(
            count("*").alias("snapshot_count"),
            avg("days_of_supply").alias("avg_days_of_supply"),
            count_if("below_reorder_point").alias("below_reorder_count"),
            count_if("is_stocked_out").alias("stocked_out_count"),
            count_if("is_phantom_inventory").alias("phantom_inventory_count"),
        )
        .withColumn(
            "phantom_inventory_pct",
            percent("phantom_inventory_count", "snapshot_count", 2),
        )
    )


def stockout_summary(
    stockouts: DataFrame, stores: DataFrame, products: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Aggregate stock-outs, losses and supplier metrics by region, store format, category and cause."""
    enriched = with_region_and_category(stockouts, stores, products)
    return (
        lookup(enriched, suppliers, "supplier_id", *SUPPLIER_CONTEXT)
        .groupBy("region", "store_format", "category", "root_cause")
        .agg(
            count("*").alias("stockout_events"),
            F.sum("estimated_lost_units").alias("total_lost_units"),
            F.sum("estimated_lost_revenue").alias("total_lost_revenue"),
            avg("duration_days").alias("avg_duration_days"),
            avg("reliability_score").alias("avg_supplier_reliability"),
            avg("lead_time_days_avg").alias("avg_supplier_lead_time"),
        )
    )


def replenishment_performance(
    orders: DataFrame, stores: DataFrame, products: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Aggregate orders, fulfillment, delay and cost by region, category, supplier name and trigger."""
    enriched = with_region_and_category(orders, stores, products)
    total_ordered = F.sum("units_ordered")
    total_received = F.sum("units_received")
    return (
        lookup(enriched, suppliers, "supplier_id", "supplier_name")
        .groupBy("region", "category", "supplier_name", "trigger_type")
        .agg(
            count("*").alias("order_count"),
            total_ordered.alias("total_units_ordered"),
            total_received.alias("total_units_received"),
            percent(total_received, total_ordered, 2).alias("fulfillment_rate_pct"),
            avg("lead_time_variance").alias("avg_lead_time_variance"),
            F.sum("replenishment_cost").alias("total_cost"),
            count_if("had_shortfall").alias("shortfall_orders"),
        )
    )


def shelf_swaps(slots: DataFrame, sales: DataFrame) -> DataFrame:
    """Recommend removing dead stock that sells well chainwide and expanding undersized slots.

    Only the metrics that support each recommendation are populated; the others are null.
    """
    chainwide_sales = sales.groupBy("sku_id").agg(
        F.sum("units_sold").alias("chainwide_units")
    )
    status = col("shelf_status")
    chainwide_units = col("chainwide_units")
    is_dead_stock = status == "dead_stock"
    is_undersized = status == "high_velocity_undersized"
    recommendation = when(is_dead_stock, "removal_candidate").otherwise(
        "expansion_candidate"
    )
    return (
        join_aggregates(
            slots.filter(is_dead_stock | is_undersized), chainwide_sales, ["sku_id"]
        )
        .filter(is_undersized | (chainwide_units > PROVEN_UNITS))
        .select(
            *SERIES_KEYS,
            "aisle_name",
            "shelf_id",
            "slot_id",
            "capacity_units",
            "facing_count",
            "category",
            recommendation.alias("recommendation_type"),
            when(is_dead_stock, chainwide_units).alias("evidence_chainwide_units"),
            when(is_undersized, col("avg_daily_units_sold")).alias(
                "avg_daily_units_sold"
            ),
            when(is_undersized, col("sales_per_capacity_unit")).alias(
                "sales_per_capacity_unit"
            ),
        )
    )
