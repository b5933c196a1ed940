"""Incremental refresh of the monthly sales mart without re-aggregating the full sales history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gondola.functions.dates import to_month_key
from gondola.sources.tables import Table
from gondola.warehouse.marts import (
    SALES_GROUP_KEYS,
    SALES_TOTALS,
    roll_up_skus,
    sales_per_sku,
)


class SalesMart:
    """The sales mart and the per-SKU aggregates used to recompute its distinct counts.

    Both tables are partitioned by month and record the line count per load date in their metadata.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        month_key = to_month_key("sale_month")
        self.per_sku = Table(spark, f"{out_dir}/sales_per_sku_month", month_key)
        self.mart = Table(spark, f"{out_dir}/sales_performance", month_key)

    def applied_loads(self) -> dict[str, int]:
        return self.mart.notes().get("lines", {})

    def refresh(
        self,
        sales: DataFrame,
        stores: DataFrame,
        products: DataFrame,
        before: date | None = None,
    ) -> None:
        """Apply lines loaded `before` a date (all by default), overwriting only affected months.

        `sales` is the full fact table with each line's `load_date` and `load` number. New load
        dates are merged into the stored aggregates. If an already applied load date has gained
        lines, its months are recomputed. Any interrupted refresh is completed first.
        """
        self._roll_up()
        load_date = col("load_date")
        last_load = F.max("load").alias("last_load")
        eligible_sales = sales if before is None else sales.filter(load_date < before)
        source_counts = dict(
            eligible_sales.groupBy(load_date.cast("string")).count().collect()
        )
        applied_counts = self.applied_loads()
        pending_dates = [
            day
            for day, line_count in source_counts.items()
            if applied_counts.get(day) != line_count
        ]
        if not pending_dates and self.mart.exists():
            return

        def filter_by_load_dates(dates: list[str]) -> DataFrame:
            return sales.filter(load_date.isin(*map(date.fromisoformat, dates)))

        lines = (
            eligible_sales
            if len(pending_dates) == len(source_counts)
            else filter_by_load_dates(pending_dates)
        )
        affected_months = self.per_sku.parts_of(
            lines.withColumnRenamed("sale_date", "sale_month")
        )
        metadata = {"lines": applied_counts | source_counts, "months": affected_months}
        if applied_counts.keys().isdisjoint(pending_dates):
            sku_totals = sales_per_sku(lines, stores, products, last_load)
            self.per_sku.merge(sku_totals, _merge_aggregates, metadata, affected_months)
        else:
            lines = filter_by_load_dates(list(metadata["lines"])).filter(
                to_month_key("sale_date").isin(affected_months)
            )
            sku_totals = sales_per_sku(lines, stores, products, last_load)
            self.per_sku.replace_parts(affected_months, sku_totals, metadata)
        self._roll_up()

    def _roll_up(self) -> None:
        """Roll up the per-SKU aggregates into the mart if it is stale."""
        metadata = self.per_sku.notes()
        if metadata != self.mart.notes():
            sku_totals = self.per_sku.read(metadata["months"])
            refreshed = roll_up_skus(sku_totals, F.max("last_load").alias("last_load"))
            self.mart.replace_parts(metadata["months"], refreshed, metadata)


def _merge_aggregates(stored: DataFrame, new: DataFrame) -> DataFrame:
    totals = (F.sum(name).alias(name) for name in SALES_TOTALS)
    combined = stored.unionByName(new)
    return combined.groupBy(*SALES_GROUP_KEYS, "sku_id").agg(
        *totals, F.max("last_load").alias("last_load")
    )
