"""Revenue breakdowns and negative-margin analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    get,
    lit,
    row_number,
    trunc,
    weekday,
    when,
)

from gondola.functions.numbers import percent, ratio
from gondola.operators.joins import lookup
from gondola.operators.ordering import nulls_last
from gondola.sources.schemas import SERIES_KEYS

WEEKDAYS = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]
TOP_LOSSES_LIMIT = 15


def aggregate_by_traffic_tier(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Return mean line revenue by foot-traffic tier, highest first, excluding unknown stores."""
    store_totals = sales.groupBy("store_id").agg(
        count("*").alias("lines"),
        count("revenue").alias("priced_lines"),
        F.sum("revenue").alias("revenue"),
    )
    return (
        store_totals.join(stores, "store_id")
        .groupBy("foot_traffic_tier")
        .agg(
            F.sum("lines").alias("line_count"),
            ratio(F.sum("revenue"), F.sum("priced_lines")).alias("avg_revenue"),
        )
        .orderBy(desc("avg_revenue"))
    )


def aggregate_by_month(sales: DataFrame) -> DataFrame:
    """Return total revenue by calendar month, with null dates grouped in the last row."""
    return (
        sales.groupBy(trunc("sale_date", "month").alias("sale_month"))
        .agg(F.sum("revenue").alias("revenue"))
        .orderBy(*nulls_last("sale_month"))
    )


def aggregate_by_weekday(sales: DataFrame) -> DataFrame:
    """Return mean line revenue by day of the week, starting with Monday."""
    weekday_name = get(lit(WEEKDAYS), col("day_no") - 1)
    return (
        sales.groupBy((weekday("sale_date") + 1).alias("day_no"))
        .agg(avg("revenue").alias("avg_revenue"))
        .select(weekday_name.alias("day_of_week"), "*")
        .orderBy(*nulls_last("day_no"))
    )


def get_largest_losses(
    sales: DataFrame, products: DataFrame, limit: int = TOP_LOSSES_LIMIT
) -> DataFrame:
    """Return the lines with the most negative margin. Only `limit` rows reach the global window."""
    sort_columns = ("gross_margin", "transaction_id")
    top_losses = (
        sales.filter(col("gross_margin") < 0).orderBy(*sort_columns).limit(limit)
    )
    return lookup(top_losses, products, "sku_id", "category", "unit_cost").select(
        row_number().over(Window.orderBy(*sort_columns)).alias("loss_rank"),
        "transaction_id",
        *SERIES_KEYS,
        "category",
        "unit_price_actual",
        "unit_cost",
        "units_sold",
        "gross_margin",
        "is_promoted",
    )


def summarise_losses(sales: DataFrame) -> DataFrame:
    """Return the count, percentage and total margin of negative-margin sales lines."""
    negative_margin = when(col("gross_margin") < 0, col("gross_margin"))
    return sales.agg(
        count(negative_margin).alias("negative_margin_txns"),
        percent(count(negative_margin), count("*"), 3).alias("pct_of_all_txns"),
        F.sum(negative_margin).alias("total_negative_margin_impact"),
    )
