"""Supplier performance and assortment breadth metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_format,
    explode,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
    xxhash64,
)

from gondola.functions.numbers import percent, ratio
from gondola.operators.joins import lookup, union_all
from gondola.plans.models import Tables
from gondola.sources.schemas import SERIES_KEYS
from gondola.warehouse.marts import with_region_and_category

# A sketch keeps 2^14 hashes: exact up to that cardinality, with a 0.8% standard error above it.
SKETCH_BITS = 14


def build_supplier_scorecard(tables: Tables) -> DataFrame:
    """Summarise sales, deliveries, stockouts and lost revenue for each supplier.

    Each fact table is aggregated by SKU and the results are unioned to avoid fact-to-fact joins.
    """
    aggs_by_fact = {
        "fact_sales": {"sales_revenue": F.sum("revenue")},
        "fact_replenishment": {
            "order_count": count("*"),
            "ordered": F.sum("units_ordered"),
            "received": F.sum("units_received"),
            "delay_days": F.sum("lead_time_variance"),
            "timed_orders": count("lead_time_variance"),
        },
        "fact_inventory": {
            "snapshot_count": count("*"),
            "stocked_out_count": count_if("is_stocked_out"),
        },
        "fact_stockouts": {
            "stockout_events": count("*"),
            "lost_revenue": F.sum("estimated_lost_revenue"),
        },
    }
    sku_totals = union_all(
        tables[fact]
        .groupBy("sku_id")
        .agg(*(expr.alias(name) for name, expr in aggs.items()))
        for fact, aggs in aggs_by_fact.items()
    )
    supplier_totals = (
        lookup(sku_totals, tables["dim_products"], "sku_id", "supplier_id")
        .groupBy("supplier_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for aggs in aggs_by_fact.values()
                for name in aggs
            )
        )
    )
    return (
        tables["dim_suppliers"]
        .join(supplier_totals, "supplier_id", "left")
        .fillna(
            0, ["order_count", "snapshot_count", "stocked_out_count", "stockout_events"]
        )
        .select(
            "supplier_id",
            "supplier_name",
            "reliability_score",
            "sales_revenue",
            "order_count",
            percent("received", "ordered").alias("fulfillment_rate_pct"),
            ratio("delay_days", "timed_orders").alias("avg_lead_time_variance"),
            "snapshot_count",
            "stocked_out_count",
            "stockout_events",
            "lost_revenue",
        )
    )


def estimate_assortment_breadth(
    sales: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Estimate distinct SKUs and store-SKU pairs sold per region and category, monthly and overall.

    Monthly sketches are merged for the overall totals, so sales are scanned only once. A merged
    theta sketch depends only on the set of values and is unaffected by order or duplicates.
    """
    group_keys = ("region", "category")
    has_both_keys = col("store_id").isNotNull() & col("sku_id").isNotNull()
    metrics = {
        "approx_skus": col("sku_id"),
        "approx_listings": when(has_both_keys, xxhash64(*SERIES_KEYS)),
    }

    def estimate_distinct(name: str) -> Column:
        return theta_sketch_estimate(theta_union_agg(name, sketch_bits)).alias(name)

    month = coalesce(date_format("month", "yyyy-MM"), lit("undated"))
    # Pre-aggregate duplicate keys, since sketch aggregation is much slower per row than counting.
    monthly_sales = sales.groupBy(
        *SERIES_KEYS, trunc("sale_date", "month").alias("month")
    ).count()
    return (
        with_region_and_category(monthly_sales, stores, products)
        .groupBy(*group_keys, "month")
        .agg(
            F.sum("count").alias("line_count"),
            *(
                theta_sketch_agg(key, sketch_bits).alias(name)
                for name, key in metrics.items()
            ),
        )
        .withColumn("period", explode(array(month, lit("all"))))
        .groupBy(*group_keys, "period")
        .agg(F.sum("line_count").alias("line_count"), *map(estimate_distinct, metrics))
    )
