"""Inventory insights: phantom inventory, reorder points, expiry risk and unreported stockouts."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lead,
    lit,
    max_by,
    sqrt,
    when,
)

from gondola.alerts.rules import latest_counts
from gondola.functions.numbers import as_double, percent, ratio
from gondola.incremental.stockouts import current_reports
from gondola.operators.intervals import intervals_to_deltas, with_running_balances
from gondola.operators.joins import lookup
from gondola.sources.schemas import SERIES_KEYS
from gondola.warehouse.facts import is_phantom

# Target fraction of replenishment cycles without a stockout.
SERVICE_LEVEL = 0.95


def find_phantom_inventory_periods(snapshots: DataFrame) -> DataFrame:
    """Find periods of consecutive snapshots with an empty shelf but stock in the backroom.

    Uses the last snapshot of each day. Periods are found with a gaps-and-islands approach:
    snapshots in the same period share the same running count of non-phantom snapshots.
    """
    daily_keys = [*SERIES_KEYS, "snapshot_date"]
    phantom_units = when(is_phantom(), col("units_in_backroom"))
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("snapshot_date")
    return (
        snapshots.dropna(subset=daily_keys)
        .groupBy(*daily_keys)
        .agg(max_by(phantom_units, "snapshot_id").alias("stranded"))
        .withColumns(
            {
                "spell": count_if(col("stranded").isNull()).over(series_window),
                "next_date": lead("snapshot_date").over(series_window),
            }
        )
        .dropna(subset="stranded")
        .groupBy(*SERIES_KEYS, "spell")
        .agg(
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
            count("*").alias("snapshot_count"),
            F.max("stranded").alias("max_backroom_units"),
            max_by("next_date", "snapshot_date").alias("next_count_date"),
        )
        .drop("spell")
    )


def compute_reorder_points(
    daily: DataFrame,
    signals: DataFrame,
    products: DataFrame,
    service_level: float = SERVICE_LEVEL,
) -> DataFrame:
    """Compute each series' required reorder point and compare it with the product-level setting.

    The required reorder point is mean lead-time demand plus safety stock for variability in both
    demand and lead time. Demand is measured per calendar day from the first sale to the last, so
    missing days count as 0. Series with no sales or no measured lead time are excluded.
    """
    units = as_double("daily_units_sold")
    num_days = datediff(F.max("sale_date"), F.min("sale_date")) + 1
    demand = (
        daily.dropna(subset=["sale_date", "daily_units_sold"])
        .groupBy(*SERIES_KEYS)
        .agg(
            (F.sum(units) / num_days).alias("daily_demand"),
            (F.sum(units * units) / num_days).alias("square"),
        )
    )
    avg_demand = col("daily_demand")
    lead_days = col("avg_lead_time_actual")
    supply_std = avg_demand * coalesce("lead_time_volatility", lit(0.0))
    variance = (
        lead_days * (col("square") - avg_demand * avg_demand) + supply_std * supply_std
    )
    safety_stock = NormalDist().inv_cdf(service_level) * sqrt(
        greatest(variance, lit(0.0))
    )
    required_reorder_point = avg_demand * lead_days + safety_stock
    series_stats = demand.join(signals.filter(lead_days.isNotNull()), list(SERIES_KEYS))
    return lookup(series_stats, products, "sku_id", "reorder_point").select(
        *SERIES_KEYS,
        avg_demand,
        lead_days,
        safety_stock.alias("needed_safety_stock"),
        required_reorder_point.alias("needed_reorder_point"),
        "reorder_point",
        (required_reorder_point - col("reorder_point")).alias("units_too_low"),
    )


def find_expiring_stock(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Find series whose latest snapshot has more days of supply than days to its nearest expiry.

    Snapshots record only the nearest expiry date, so units and cost at risk are upper bounds that
    assume all shelf stock expires on that date. A series' latest snapshot may be stale, so its age
    is reported in days relative to the most recent snapshot in the table.
    """
    days_left = greatest(datediff("expiry_nearest_date", "snapshot_date"), lit(0))
    max_snapshot_date = inventory.agg(F.max("snapshot_date")).scalar()
    units_at_risk = col("units_on_hand") * (1 - ratio(days_left, "days_of_supply"))
    at_risk = (
        latest_counts(inventory)
        .dropna(subset=["expiry_nearest_date", "snapshot_date"])
        .filter((col("units_on_hand") > 0) & (col("days_of_supply") > days_left))
    )
    return lookup(at_risk, products, "sku_id", "category", "unit_cost").select(
        *SERIES_KEYS,
        "category",
        "snapshot_date",
        datediff(max_snapshot_date, "snapshot_date").alias("count_age_days"),
        days_left.alias("days_to_expiry"),
        "days_of_supply",
        "units_on_hand",
        units_at_risk.alias("units_at_risk"),
        (units_at_risk * col("unit_cost")).alias("cost_at_risk"),
    )


def count_unreported_stockouts(inventory: DataFrame, stockouts: DataFrame) -> DataFrame:
    """Count the empty-shelf days per store that are not covered by a stockout report.

    The classifiers are trained on reports, so stores with a high unreported rate introduce false
    negative labels.
    """
    daily_keys = [*SERIES_KEYS, "snapshot_date"]
    empty_days = (
        inventory.filter("is_stocked_out").select(*daily_keys).dropna().distinct()
    )
    reports = current_reports(stockouts)
    report_deltas = intervals_to_deltas(
        reports,
        SERIES_KEYS,
        "stockout_date",
        "restock_date",
        "snapshot_date",
        "reports",
    )
    unreported_count = count_if(col("reports") == 0)
    return (
        with_running_balances(
            empty_days, report_deltas, SERIES_KEYS, "snapshot_date", ["reports"]
        )
        .groupBy("store_id")
        .agg(
            count("*").alias("empty_shelf_days"),
            unreported_count.alias("unreported_days"),
            percent(unreported_count, count("*"), 2).alias("unreported_pct"),
        )
    )
