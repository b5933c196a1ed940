"""Exploration jobs over the source tables and any built models in `data_dir`."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gondola.exploration import revenue, signals
from gondola.exploration.profiles import (
    OUTLIER_MEASURES,
    NumericProfiler,
    profile_missing_values,
)
from gondola.exploration.report import write_report
from gondola.operators.sampling import sample_join, sample_rows
from gondola.plans.models import ModelTables
from gondola.session import log_rows, resolve_output_dir
from gondola.sources.schemas import SERIES_KEYS

log = logging.getLogger(__name__)

SALES_SAMPLE_SIZE = 200_000
PAIR_SAMPLE_SIZE = 100_000
PLOT_SAMPLE_SIZE = 5_000
SEED = 42


def exploration_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all nine sections of the data profiling report and return a listing of them."""
    return write_report(
        spark, ModelTables(spark, data_dir), resolve_output_dir(spark, out_dir)
    )


def missing_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values in every column of the four fact and three dimension tables."""
    return profile_missing_values(ModelTables(spark, data_dir))


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, dispersion, min, max and exact quartiles of the key measures."""
    return NumericProfiler(ModelTables(spark, data_dir)).profile()


def approx_numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of the key measures in one scan, with bounded rank error."""
    return NumericProfiler(ModelTables(spark, data_dir)).approximate_quartiles()


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 50 equal-width bins for each key measure."""
    return NumericProfiler(ModelTables(spark, data_dir)).histograms()


def numeric_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a smooth density curve for each key measure, to overlay on its histogram."""
    return NumericProfiler(ModelTables(spark, data_dir)).densities()


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers in units sold, stock-out duration and lead time using the IQR rule."""
    return NumericProfiler(ModelTables(spark, data_dir), OUTLIER_MEASURES).outliers()


def lead_time_stockout_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate delivery delays with stock-out duration for the same store and SKU."""
    tables = ModelTables(spark, data_dir)
    return signals.correlate_delays_with_stockouts(
        tables["fact_replenishment"], tables["fact_stockouts"]
    )


def revenue_by_traffic_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean revenue per sales line by store foot-traffic tier."""
    tables = ModelTables(spark, data_dir)
    return revenue.aggregate_by_traffic_tier(tables["fact_sales"], tables["dim_stores"])


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate chainwide revenue by month."""
    return revenue.aggregate_by_month(ModelTables(spark, data_dir)["fact_sales"])


def revenue_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean revenue per sales line by day of the week."""
    return revenue.aggregate_by_weekday(ModelTables(spark, data_dir)["fact_sales"])


def negative_margin_worst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 sales lines with the largest losses."""
    tables = ModelTables(spark, data_dir)
    return revenue.get_largest_losses(tables["fact_sales"], tables["dim_products"])


def negative_margin_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total loss of negative-margin sales lines."""
    return revenue.summarise_losses(ModelTables(spark, data_dir)["fact_sales"])


def shortfall_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count short, complete and unknown deliveries, and log ten example orders."""
    orders = ModelTables(spark, data_dir)["fact_replenishment"]
    log_rows(log, "example orders", signals.get_shortfall_examples(orders))
    return signals.count_shortfalls(orders)


def shortfall_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten orders by ID, with the values used to derive their shortfall flag."""
    return signals.get_shortfall_examples(
        ModelTables(spark, data_dir)["fact_replenishment"]
    )


def lead_time_volatility_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the distributions of lead-time volatility and mean shortfall across series."""
    return signals.profile_volatility(ModelTables(spark, data_dir))


def shortfall_cost_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate delivery shortfalls with replenishment cost and emergency orders."""
    return signals.correlate_shortfalls_with_cost(
        ModelTables(spark, data_dir)[signals.SIGNALS_TABLE]
    )


def shortfall_revalidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the distributions of both shortfall signals and correlate them with stock-outs."""
    return signals.shortfalls_against_empty_shelves(ModelTables(spark, data_dir))


def feature_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether risk flags, calendar flags and lead-time volatility have the expected effects.

    Also logs the distributions of the two correlated measures, volatility and shortfall.
    """
    tables = ModelTables(spark, data_dir)
    log_rows(log, "volatility and shortfall", signals.profile_volatility(tables))
    return signals.feature_effects(tables)


def sample_sales(
    spark: SparkSession, data_dir: str, size: int = SALES_SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Return a reproducible uniform sample of sales lines, small enough for a notebook."""
    sales = ModelTables(spark, data_dir)["fact_sales"].drop(
        "is_promoted", "promotion_id"
    )
    return sample_rows(sales, "transaction_id", size, seed)


def sample_lead_time_pairs(
    spark: SparkSession, data_dir: str, size: int = PAIR_SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Uniformly sample orders joined to stock-outs on store and SKU, flagging a subset for plots."""
    tables = ModelTables(spark, data_dir)
    orders = tables["fact_replenishment"].select(
        *SERIES_KEYS, "replenishment_id", "lead_time_variance"
    )
    stockouts = tables["fact_stockouts"].select(
        *SERIES_KEYS, "stockout_id", "duration_days"
    )
    return sample_join(orders, stockouts, SERIES_KEYS, size, seed).select(
        "replenishment_id",
        "stockout_id",
        *SERIES_KEYS,
        "lead_time_variance",
        "duration_days",
        (col("draw_no") < PLOT_SAMPLE_SIZE).alias("for_plot"),
    )
