"""Jobs that run an initial load and incremental updates from the source tables in `data_dir`.

Each job writes its table under `out_dir`, by default a new directory under `spark.checkpoint.dir`,
and returns the stored result.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gondola.incremental import labels, sales, stockouts
from gondola.incremental.sales_mart import SalesMart
from gondola.ml.datasets import TEST_PERIOD_START
from gondola.plans.models import ModelTables
from gondola.session import resolve_output_dir
from gondola.sources.tables import Table
from gondola.warehouse import facts

# The first load date of each incremental load after the initial load.
INCREMENTAL_LOAD_DATES = (date(2025, 12, 1), date(2026, 1, 1))


def merge_sales_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the sales lines, then upsert the late-arriving lines and corrections from stores."""
    tables = ModelTables(spark, data_dir)
    out_dir = resolve_output_dir(spark, out_dir)
    target = sales.create_sales_table(
        tables["stg_sales_transactions"], f"{out_dir}/sales"
    )
    quarantine = Table(spark, f"{out_dir}/sales_quarantine")
    sales.apply_corrections(target, quarantine, tables["raw_sales_files"])
    return sales.read_current_sales(target)


def merge_stockout_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the open stock-out reports, then upsert the closing ones, keeping one row per event."""
    reports = ModelTables(spark, data_dir)["fact_stockouts"]
    path = f"{resolve_output_dir(spark, out_dir)}/stockout_events"
    events = stockouts.create_event_table(reports.filter("is_ongoing"), path)
    stockouts.upsert_reports(events, reports.filter("not is_ongoing"))
    return events.current()


def refresh_sales_performance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    later_loads: Sequence[date] = INCREMENTAL_LOAD_DATES,
) -> DataFrame:
    """Refresh the monthly sales mart with unprocessed sales lines, one load at a time."""
    tables = ModelTables(spark, data_dir)
    stores = tables["dim_stores"]
    products = tables["dim_products"]
    mart = SalesMart(spark, resolve_output_dir(spark, out_dir))
    load_number = sum(
        ((col("load_date") >= start).cast("int") for start in later_loads), lit(1)
    )
    lines = facts.sales(tables["stg_sales_transactions"], products, "load_date")
    for cutoff_date in [*later_loads, None]:
        mart.refresh(
            lines.withColumn("load", load_number), stores, products, before=cutoff_date
        )
    return mart.mart.read()


def refresh_stockout_labels(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    built_on: date = TEST_PERIOD_START,
) -> DataFrame:
    """Build labels from the data available before `built_on`, then refresh them with later data."""
    tables = ModelTables(spark, data_dir)
    snapshots = tables["stg_inventory_snapshots"]
    events = tables["fact_stockouts"]
    is_loaded = col("load_date") < built_on
    is_reported = col("stockout_date") < built_on
    table = labels.open_label_table(
        spark, f"{resolve_output_dir(spark, out_dir)}/stockout_labels"
    )
    labels.build_labels(table, snapshots.filter(is_loaded), events.filter(is_reported))
    labels.refresh_labels(
        table, snapshots.filter(~is_loaded), events.filter(~is_reported), events
    )
    return table.read()
