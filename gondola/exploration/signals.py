"""Association of engineered flags and replenishment signals with their target outcomes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, struct

from gondola.exploration.profiles import NumericProfiler
from gondola.functions.numbers import percent, ratio
from gondola.operators.correlation import (
    count_complete_pairs,
    moments_by_key,
    pearson,
    pearson_over_pairs,
)
from gondola.operators.joins import aggregate_to_rows, union_all
from gondola.operators.ordering import nulls_last
from gondola.plans.models import Tables
from gondola.sources.schemas import SERIES_KEYS

SIGNALS_TABLE = "feat_replenishment_signals"
RISK_FLAGS = ["insufficient_supply_for_leadtime", "low_reliability_supplier"]
CALENDAR_FLAGS = ["is_weekend", "is_holiday_season"]
VOLATILITY_AND_SHORTFALL = ["lead_time_volatility", "avg_shortfall_pct"]
SHORTFALL_SIGNALS = ["avg_shortfall_pct", "shortfall_volatility"]
COST_CORRELATION_PAIRS = (
    ("avg_shortfall_pct", "avg_replenishment_cost"),
    ("shortfall_volatility", "avg_replenishment_cost"),
    ("avg_shortfall_pct", "emergency_order_count"),
)


def _aggregate_by_flag(
    df: DataFrame, flags: list[str], outcome: str, *aggregations: Column
) -> DataFrame:
    return (
        df.unpivot(outcome, flags, "feature", "flag_value")
        .groupBy("feature", "flag_value")
        .agg(count("*").alias("row_count"), *aggregations)
    )


def feature_effects(tables: Tables) -> DataFrame:
    """Compute an `effect` metric for each feature.

    The metric is the stock-out percentage for risk flags, mean daily units sold for calendar
    flags, and the correlation with mean shortfall for lead-time volatility.
    """
    stocked_out_count = count_if("is_stocked_out")
    risk_effects = _aggregate_by_flag(
        tables["feat_inventory_risk"],
        RISK_FLAGS,
        "is_stocked_out",
        stocked_out_count.alias("stocked_out_count"),
        percent(stocked_out_count, count("*"), 2).alias("effect"),
    )
    calendar_effects = _aggregate_by_flag(
        tables["feat_sales_daily"],
        CALENDAR_FLAGS,
        "daily_units_sold",
        avg("daily_units_sold").alias("effect"),
    )
    volatility_effect = tables[SIGNALS_TABLE].agg(
        lit("lead_time_volatility").alias("feature"),
        count_complete_pairs(*VOLATILITY_AND_SHORTFALL).alias("row_count"),
        pearson(*VOLATILITY_AND_SHORTFALL).alias("effect"),
    )
    return union_all([risk_effects, calendar_effects, volatility_effect])


def profile_volatility(tables: Tables) -> DataFrame:
    """Profile lead-time volatility and mean shortfall over rows where neither is missing."""
    complete_cases = tables[SIGNALS_TABLE].dropna(subset=VOLATILITY_AND_SHORTFALL)
    return NumericProfiler(
        {SIGNALS_TABLE: complete_cases}, {SIGNALS_TABLE: VOLATILITY_AND_SHORTFALL}
    ).profile()


def shortfalls_against_empty_shelves(tables: Tables) -> DataFrame:
    """Profile both shortfall signals and correlate them with the snapshots' stock-out flag."""
    profile = NumericProfiler(tables, {SIGNALS_TABLE: SHORTFALL_SIGNALS}).profile()
    unpivoted = tables[SIGNALS_TABLE].unpivot(
        list(SERIES_KEYS), SHORTFALL_SIGNALS, "measure", "value"
    )
    signal, stockout = col("signal"), col("shelf")

    def compute_weighted_mean(weight: Column) -> Column:
        return ratio(F.sum(signal["sum"] * weight), F.sum(signal["n"] * weight))

    stockout_moments = moments_by_key(
        tables["fact_inventory"], SERIES_KEYS, col("is_stocked_out"), "shelf"
    )
    correlations = (
        moments_by_key(unpivoted, [*SERIES_KEYS, "measure"], col("value"), "signal")
        .join(stockout_moments, list(SERIES_KEYS))
        .groupBy("measure")
        .agg(
            F.sum(signal["n"] * stockout["n"]).alias("pair_count"),
            compute_weighted_mean(stockout["sum"]).alias("mean_stocked_out"),
            compute_weighted_mean(stockout["n"] - stockout["sum"]).alias(
                "mean_in_stock"
            ),
            pearson_over_pairs(signal, stockout).alias("correlation"),
        )
    )
    return (
        profile.drop("table_name")
        .withColumnRenamed("column_name", "measure")
        .join(correlations, "measure", "left")
        .fillna({"pair_count": 0})
    )


def correlate_shortfalls_with_cost(
    signals: DataFrame, column_pairs: Sequence[tuple[str, str]] = COST_CORRELATION_PAIRS
) -> DataFrame:
    """Compute the correlation across series for each pair of signal columns in a single pass."""
    correlations = [
        struct(
            lit(x).alias("x_name"),
            lit(y).alias("y_name"),
            count_complete_pairs(x, y).alias("pair_count"),
            pearson(x, y).alias("correlation"),
        )
        for x, y in column_pairs
    ]
    return aggregate_to_rows(signals, correlations)


def correlate_delays_with_stockouts(
    orders: DataFrame, stockouts: DataFrame
) -> DataFrame:
    """Correlate delivery delay with stock-out duration over all pairs within a store and SKU."""
    delay = col("delay")
    duration = col("duration")
    return (
        moments_by_key(orders, SERIES_KEYS, col("lead_time_variance"), "delay")
        .join(
            moments_by_key(stockouts, SERIES_KEYS, col("duration_days"), "duration"),
            list(SERIES_KEYS),
        )
        .agg(
            F.sum(delay["rows"] * duration["rows"]).alias("pair_count"),
            F.sum(delay["n"] * duration["n"]).alias("complete_pairs"),
            pearson_over_pairs(delay, duration).alias("correlation"),
        )
        .fillna(0, ["pair_count", "complete_pairs"])
    )


def count_shortfalls(orders: DataFrame) -> DataFrame:
    """Count orders by `had_shortfall` value: true, false or null."""
    return orders.groupBy("had_shortfall").agg(count("*").alias("order_count"))


def get_shortfall_examples(orders: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first orders by ID with their ordered and received units and shortfall flag."""
    columns = ("replenishment_id", "units_ordered", "units_received", "had_shortfall")
    return orders.select(*columns).orderBy(*nulls_last(*columns)).limit(limit)
