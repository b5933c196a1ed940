"""Staging models that parse dates and add row-level flags. All rows are kept, even invalid ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gondola.functions.dates import parse_iso_date


def unchanged(rows: DataFrame) -> DataFrame:
    """Pass through a table whose source schema needs no type conversion."""
    return rows


def _with_dates(rows: DataFrame, *date_cols: str) -> DataFrame:
    return rows.withColumns({name: parse_iso_date(name) for name in date_cols})


def stores(raw: DataFrame) -> DataFrame:
    return _with_dates(raw, "open_date")


def suppliers(raw: DataFrame) -> DataFrame:
    return _with_dates(raw, "contract_start")


def promotions(raw: DataFrame) -> DataFrame:
    return _with_dates(raw, "start_date", "end_date")


def demand_forecasts(raw: DataFrame) -> DataFrame:
    """Cast `created_at` to a date. It is timezone-naive, so the session time zone has no effect."""
    return raw.withColumn("created_at", col("created_at").cast("date"))


def stockout_events(raw: DataFrame) -> DataFrame:
    return raw.withColumn("is_ongoing", col("restock_date").isNull())


def replenishment_logs(raw: DataFrame) -> DataFrame:
    """Add a shortfall flag. It is null for open orders, which have no `units_received` yet."""
    return raw.withColumn("had_shortfall", col("units_received") < col("units_ordered"))
