"""Reorder quantities for inventory at risk of a stock-out."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, greatest, lit, pmod, when

from gondola.alerts.rules import get_at_risk_inventory
from gondola.operators.joins import lookup, union_all
from gondola.plans.models import Tables
from gondola.sources.schemas import SERIES_KEYS

DEMAND_LOOKBACK_DAYS = 30
COVER_DAYS = 14


def propose_orders(
    tables: Tables, run_date: date, cover_days: int = COVER_DAYS
) -> DataFrame:
    """Compute an order quantity and cost for each stock-out alert with a non-null store ID.

    The net requirement is demand over the lead time and `cover_days`, at the sales rate of the 30
    days before `run_date`, plus safety stock, minus current stock and open orders. It is rounded up
    to the supplier's minimum order quantity and to whole packs. Series without recent sales get a
    quantity of 0. Sales and open orders are deduplicated, and null quantities are treated as 0.
    """
    is_recent = col("sale_date").between(
        run_date - timedelta(DEMAND_LOOKBACK_DAYS), run_date - timedelta(1)
    )
    sales = (
        tables["fact_sales"]
        .filter(is_recent)
        .select("transaction_id", *SERIES_KEYS, "units_sold")
    )
    open_orders = (
        tables["raw_replenishment_logs"].filter(col("receive_date").isNull()).distinct()
    )
    unit_totals = (
        union_all([sales.distinct(), open_orders.select(*SERIES_KEYS, "units_ordered")])
        .groupBy(*SERIES_KEYS)
        .agg(
            F.sum("units_sold").alias("sold_units"),
            F.sum("units_ordered").alias("open_units"),
        )
    )
    alerts = (
        get_at_risk_inventory(tables)
        .dropna(subset="store_id")
        .join(unit_totals, list(SERIES_KEYS), "left")
    )
    purchasing_columns = ("supplier_id", "pack_size", "unit_cost")
    alerts = lookup(alerts, tables["dim_products"], "sku_id", *purchasing_columns)
    alerts = lookup(alerts, tables["dim_suppliers"], "supplier_id", "min_order_qty")
    quantity_columns = [
        "units_in_backroom",
        "sold_units",
        "open_units",
        "safety_stock",
        "min_order_qty",
    ]

    sold_units = col("sold_units")
    stock_units = col("units_on_hand") + col("units_in_backroom")
    days_to_cover = col("lead_time_days_avg") + cover_days
    demand = _ceil_div(sold_units * days_to_cover, lit(DEMAND_LOOKBACK_DAYS))
    net_requirement = demand + col("safety_stock") - stock_units - col("open_units")
    pack_size = greatest("pack_size", lit(1))
    pack_count = _ceil_div(greatest(net_requirement, "min_order_qty"), pack_size)
    order_units = when(
        (sold_units > 0) & (net_requirement > 0), pack_count * pack_size
    ).otherwise(0)
    return alerts.fillna(0, quantity_columns).select(
        *SERIES_KEYS,
        "supplier_id",
        "severity",
        "snapshot_date",
        stock_units.alias("stock_units"),
        sold_units,
        "open_units",
        net_requirement.alias("need_units"),
        order_units.alias("order_units"),
        (order_units * col("unit_cost")).alias("order_cost"),
    )


def _ceil_div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend + pmod(-dividend, divisor), divisor)
