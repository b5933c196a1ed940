"""Feature tables: daily sales, supply risk, replenishment signals and shelf efficiency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    dayofweek,
    greatest,
    lit,
    stddev_samp,
    when,
)

from gondola.functions.numbers import as_double, percent, ratio
from gondola.operators.joins import join_aggregates, lookup
from gondola.sources.schemas import SERIES_KEYS

# Business settings. Weekdays are numbered from Sunday = 0, so the weekend is Friday and Saturday.
WEEKEND_DAYS = (5, 6)
HOLIDAY_MONTHS = (11, 12)
RELIABLE_SUPPLIER_SCORE = 0.85
# Daily units sold per unit of capacity. A slot is oversized below this range and undersized above.
SLOW_SLOT_THRESHOLD = 0.05
FAST_SLOT_THRESHOLD = 0.5

STORE_CONTEXT = ("region", "foot_traffic_tier", "store_format")
PRODUCT_CONTEXT = ("category", "subcategory", "is_perishable")
STOCKING_CONTEXT = ("reorder_point", "safety_stock", "is_perishable", "category")
SUPPLIER_CONTEXT = ("reliability_score", "lead_time_days_avg")


def with_day_context(
    daily: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    weekend_days: Sequence[int] = WEEKEND_DAYS,
) -> DataFrame:
    """Add calendar features (null if the date is missing) and store and product attributes."""
    month = F.month("sale_date")
    weekday = dayofweek("sale_date") - 1
    calendar_cols = {
        "month": month,
        "day_of_week": weekday,
        "is_weekend": weekday.isin(*weekend_days),
        "is_december": month == 12,
        "is_holiday_season": month.isin(*HOLIDAY_MONTHS),
    }
    enriched = lookup(
        daily.withColumns(calendar_cols), stores, "store_id", *STORE_CONTEXT
    )
    enriched = lookup(enriched, products, "sku_id", *PRODUCT_CONTEXT)
    return enriched.select(
        *daily.columns, *calendar_cols, *STORE_CONTEXT, *PRODUCT_CONTEXT
    )


def sales_daily(sales: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate sales by store, SKU and date. Join attributes last to avoid shuffling them."""
    daily = sales.groupBy(*SERIES_KEYS, "sale_date").agg(
        F.sum("units_sold").alias("daily_units_sold"),
        F.sum("revenue").alias("daily_revenue"),
        avg("unit_price_actual").alias("avg_price"),
        F.max(when(col("is_promoted"), 1).otherwise(0)).alias("was_promoted"),
    )
    return with_day_context(daily, stores, products)


def inventory_risk(
    inventory: DataFrame, products: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Enrich each snapshot with product and supplier attributes and two supply-risk flags."""
    snapshots = inventory.drop("expiry_nearest_date")
    enriched = lookup(snapshots, products, "sku_id", "supplier_id", *STOCKING_CONTEXT)
    enriched = lookup(enriched, suppliers, "supplier_id", *SUPPLIER_CONTEXT)
    return enriched.select(
        *snapshots.columns, *STOCKING_CONTEXT, *SUPPLIER_CONTEXT
    ).withColumns(
        {
            "insufficient_supply_for_leadtime": (
                col("days_of_supply") < col("lead_time_days_avg")
            ),
            "low_reliability_supplier": col("reliability_score")
            < RELIABLE_SUPPLIER_SCORE,
        }
    )


def replenishment_signals(orders: DataFrame) -> DataFrame:
    """Aggregate lead times, shortfalls, emergency orders and cost by store and SKU.

    Cancelled orders (zero units) have a null shortfall percentage, which its aggregates ignore.
    """
    shortfall_units = col("units_ordered") - col("units_received")
    shortfall_pct = percent(shortfall_units, "units_ordered")
    return orders.groupBy(*SERIES_KEYS).agg(
        count("*").alias("replenishment_count"),
        avg("lead_time_actual").alias("avg_lead_time_actual"),
        avg("lead_time_variance").alias("avg_lead_time_variance"),
        stddev_samp("lead_time_actual").alias("lead_time_volatility"),
        avg(shortfall_units).alias("avg_shortfall_units"),
        avg(shortfall_pct).alias("avg_shortfall_pct"),
        stddev_samp(shortfall_pct).alias("shortfall_volatility"),
        count_if(col("trigger_type") == "Emergency").alias("emergency_order_count"),
        avg("replenishment_cost").alias("avg_replenishment_cost"),
        F.max("replenishment_date").alias("last_replenishment_date"),
    )


def shelf_efficiency(
    layout: DataFrame, daily: DataFrame, products: DataFrame
) -> DataFrame:
    """Classify each assigned slot by its product's average daily units relative to capacity."""
    sales_totals = daily.groupBy(*SERIES_KEYS).agg(
        F.sum("daily_units_sold").alias("units"),
        count("daily_units_sold").alias("days"),
    )
    slots = layout.withColumnRenamed("assigned_sku_id", "sku_id").dropna(
        subset="sku_id"
    )
    slots = join_aggregates(slots, sales_totals, SERIES_KEYS)

    units = coalesce("units", lit(0))
    days = as_double(greatest("days", lit(1)))
    velocity = units / days
    turnover_rate = ratio(velocity, "capacity_units")
    status = (
        when(units == 0, "dead_stock")
        .when(turnover_rate < SLOW_SLOT_THRESHOLD, "underperforming")
        .when(turnover_rate > FAST_SLOT_THRESHOLD, "high_velocity_undersized")
        .otherwise("balanced")
    )

    def normalize_velocity(space_col: str) -> Column:
        # Divide once so intermediate floating-point error doesn't change how exact ties round.
        return F.round(ratio(units, days * col(space_col)), 4)

    return lookup(slots, products, "sku_id", "category", "is_perishable").select(
        *SERIES_KEYS,
        "aisle_name",
        "shelf_id",
        "slot_id",
        "capacity_units",
        "facing_count",
        velocity.alias("avg_daily_units_sold"),
        normalize_velocity("capacity_units").alias("sales_per_capacity_unit"),
        normalize_velocity("facing_count").alias("sales_per_facing"),
        "category",
        "is_perishable",
        status.alias("shelf_status"),
    )
