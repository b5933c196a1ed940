"""Cross-fact analysis jobs over the source tables and any materialised models in `data_dir`."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gondola.alerts.jobs import DEFAULT_RUN_TIMESTAMP
from gondola.insights import demand, ordering, reconciliation, stock, supply
from gondola.plans.models import ModelTables
from gondola.session import resolve_output_dir
from gondola.sources.tables import store


def promotion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each promotion's observed sales lift with its planned lift."""
    tables = ModelTables(spark, data_dir)
    return demand.compute_promotion_lift(tables["stg_promotions"], tables["fact_sales"])


def planned_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the planning system's forecasts against actual sales, by forecast method."""
    tables = ModelTables(spark, data_dir)
    return demand.compute_forecast_accuracy(
        tables["raw_demand_forecasts"], tables["feat_sales_daily"]
    )


def sales_anomaly_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the active promotions and stock-outs that may explain each sales anomaly."""
    tables = ModelTables(spark, data_dir)
    return demand.add_anomaly_context(
        tables["anomaly_sales"], tables["stg_promotions"], tables["fact_stockouts"]
    )


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise sales, deliveries, stock-outs and lost revenue per supplier."""
    return supply.build_supplier_scorecard(ModelTables(spark, data_dir))


def phantom_inventory_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a shelf was empty despite available backroom stock."""
    return stock.find_phantom_inventory_periods(
        ModelTables(spark, data_dir)["fact_inventory"]
    )


def approx_distinct_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct SKUs and listings sold per region and category, monthly and overall."""
    tables = ModelTables(spark, data_dir)
    return supply.estimate_assortment_breadth(
        tables["fact_sales"], tables["dim_stores"], tables["dim_products"]
    )


def reorder_point_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare current reorder points with those derived from each store's demand and lead times."""
    tables = ModelTables(spark, data_dir)
    return stock.compute_reorder_points(
        tables["feat_sales_daily"],
        tables["feat_replenishment_signals"],
        tables["dim_products"],
    )


def expiry_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock in the latest snapshots that is expected to expire unsold, and the cost at risk."""
    tables = ModelTables(spark, data_dir)
    return stock.find_expiring_stock(tables["fact_inventory"], tables["dim_products"])


def unreported_stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each store's out-of-stock snapshots that have no matching stock-out report."""
    tables = ModelTables(spark, data_dir)
    return stock.count_unreported_stockouts(
        tables["fact_inventory"], tables["fact_stockouts"]
    )


def inventory_reconciliation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the unit and cost variances between snapshots, net of deliveries and sales."""
    reconciled = reconciliation.reconcile_inventory(ModelTables(spark, data_dir))
    path = f"{resolve_output_dir(spark, out_dir)}/inventory_reconciliation"
    return store(reconciled, path, "snapshot_date")


def reorder_proposals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stamp: datetime = DEFAULT_RUN_TIMESTAMP,
) -> DataFrame:
    """Write a proposed order quantity per stock-out alert to a table named after the run date."""
    proposals = ordering.propose_orders(ModelTables(spark, data_dir), stamp.date())
    return store(
        proposals,
        f"{resolve_output_dir(spark, out_dir)}/reorder_proposals/{stamp.date()}",
    )
