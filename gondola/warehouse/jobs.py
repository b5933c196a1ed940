"""Jobs that build individual warehouse models from the sources and built models in `data_dir`.

Table models are written under `out_dir`, overwriting the previous version, and then read back.
If `out_dir` is omitted, they are written to a new directory under `spark.checkpoint.dir`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gondola.plans.models import MODELS, ModelTables, model_table
from gondola.session import resolve_output_dir
from gondola.warehouse import quality


def _build_model(
    name: str, spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame:
    df = MODELS[name].compute(ModelTables(spark, data_dir))
    return (
        model_table(spark, resolve_output_dir(spark, out_dir), name).replace(df).read()
    )


def stg_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return promotions with parsed start and end dates; invalid dates become null."""
    return ModelTables(spark, data_dir)["stg_promotions"]


def stg_demand_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planning system's forecasts with their creation dates."""
    return ModelTables(spark, data_dir)["stg_demand_forecasts"]


def dim_stores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the store dimension with a parsed opening date."""
    return _build_model("dim_stores", spark, data_dir, out_dir)


def fact_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the sales fact with gross margin per transaction."""
    return _build_model("fact_sales", spark, data_dir, out_dir)


def fact_inventory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the inventory snapshot fact with reorder, stock-out and phantom inventory flags."""
    return _build_model("fact_inventory", spark, data_dir, out_dir)


def fact_replenishment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the replenishment fact with a shortfall flag and lead time variance per order."""
    return _build_model("fact_replenishment", spark, data_dir, out_dir)


def fact_stockouts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the stock-out fact with ongoing events flagged."""
    return _build_model("fact_stockouts", spark, data_dir, out_dir)


def feat_sales_daily(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build daily sales per store and SKU with calendar, store and product attributes."""
    return _build_model("feat_sales_daily", spark, data_dir, out_dir)


def feat_inventory_risk(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enrich inventory snapshots with product and supplier attributes and two supply-risk flags."""
    return _build_model("feat_inventory_risk", spark, data_dir, out_dir)


def feat_replenishment_signals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate lead times, delivery shortfalls, emergency orders and cost by store and SKU."""
    return _build_model("feat_replenishment_signals", spark, data_dir, out_dir)


def feat_shelf_efficiency(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify assigned shelf slots by sales velocity relative to capacity."""
    return _build_model("feat_shelf_efficiency", spark, data_dir, out_dir)


def anomaly_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each sales day against the previous 30 and flag spikes and drops."""
    return _build_model("anomaly_sales", spark, data_dir, out_dir)


def anomaly_inventory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score inventory changes against the previous 30. Only the stored table has `snapshot_id`."""
    return _build_model("anomaly_inventory", spark, data_dir, out_dir).drop(
        "snapshot_id"
    )


def mart_sales_performance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate units, revenue, margin and promotion revenue by region, category and month."""
    return _build_model("mart_sales_performance", spark, data_dir, out_dir)


def mart_inventory_health_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate days of supply, low stock and stock-outs by region, category and perishability."""
    return _build_model("mart_inventory_health_summary", spark, data_dir, out_dir)


def mart_stockout_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate stock-outs, losses and supplier metrics by region, store format, category and cause."""
    return _build_model("mart_stockout_summary", spark, data_dir, out_dir)


def mart_replenishment_performance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate orders, fulfillment, delay and cost by region, category, supplier and trigger."""
    return _build_model("mart_replenishment_performance", spark, data_dir, out_dir)


def mart_shelf_swap_recommendations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recommend removing dead stock that sells well chainwide and expanding undersized slots."""
    return _build_model("mart_shelf_swap_recommendations", spark, data_dir, out_dir)


def warehouse_tests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all declared key and relationship tests and store one result per test."""
    return quality.run_tests(
        ModelTables(spark, data_dir), resolve_output_dir(spark, out_dir)
    ).results


def warehouse_test_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate, null and orphaned keys that cause test failures."""
    return quality.find_failing_values(ModelTables(spark, data_dir))
