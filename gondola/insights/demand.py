"""Promotion lift, forecast accuracy and context for sales anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    desc,
    lit,
    posexplode,
    when,
)

from gondola.functions.numbers import ratio
from gondola.incremental.stockouts import current_reports
from gondola.ml.metrics import mean_absolute_error, mean_absolute_percentage_error
from gondola.operators.intervals import (
    flag_covered_days,
    intervals_to_deltas,
    with_running_balances,
)
from gondola.operators.joins import union_all
from gondola.operators.ordering import top_n_per_group
from gondola.session import checkpoint_frame
from gondola.sources.schemas import SERIES_KEYS

BASELINE_DAYS = 30


def compute_promotion_lift(promotions: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute each valid promotion's mean daily units relative to the preceding 30-day baseline.

    Both totals are differences of the series' cumulative units at three cutoff dates, which avoids
    a range join with sales lines regardless of promotion length or overlap. Lines outside every
    promotion and baseline period cancel out of these differences, so they are filtered out first.
    """
    start = col("start_date")
    end = col("end_date")
    promo_columns = [
        "promotion_id",
        *SERIES_KEYS,
        "start_date",
        "end_date",
        "demand_lift_factor",
    ]
    cutoff_dates = array(date_sub(start, BASELINE_DAYS + 1), date_sub(start, 1), end)
    promo_dates = (
        promotions.dropna(subset=list(SERIES_KEYS))
        .filter(start <= end)
        .select(*promo_columns)
        .distinct()
    )
    periods = promo_dates.select(
        *SERIES_KEYS,
        date_sub(start, BASELINE_DAYS).alias("first_day"),
        end.alias("last_day"),
    )
    sales = flag_covered_days(
        sales, "sale_date", periods, SERIES_KEYS, "counts"
    ).filter("counts")
    promo_dates = promo_dates.select(
        "*", posexplode(cutoff_dates).alias("reading", "sale_date")
    )
    total_before_baseline, total_before_start, total_at_end = (
        F.max(when(col("reading") == index, col("units_sold"))) for index in range(3)
    )
    promo_days = datediff(end, start) + 1
    promo_units = total_at_end - total_before_start
    baseline_units = total_before_start - total_before_baseline
    lift = when(
        baseline_units > 0,
        ratio(promo_units / promo_days, baseline_units / BASELINE_DAYS),
    )
    metrics = {
        "promo_days": promo_days,
        "promo_units": promo_units,
        "baseline_units": baseline_units,
        "observed_lift": lift,
    }
    return (
        with_running_balances(
            promo_dates, sales, SERIES_KEYS, "sale_date", ["units_sold"]
        )
        .groupBy(*promo_columns)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select("promotion_id", *SERIES_KEYS, *metrics, "demand_lift_factor")
    )


def compute_forecast_accuracy(
    forecasts: DataFrame, daily_sales: DataFrame
) -> DataFrame:
    """Compute error metrics and prediction interval coverage per forecast method.

    Each date uses the latest forecast created before it, so `forecasts` must include `created_at`.
    Days without sales count as 0 units.
    """
    valid_forecasts = (
        forecasts.dropna(subset=[*SERIES_KEYS, "forecast_units"])
        .filter(col("created_at").cast("date") < col("forecast_date"))
        .withColumnRenamed("forecast_date", "sale_date")
    )
    join_keys = [*SERIES_KEYS, "sale_date"]
    latest_forecasts = top_n_per_group(
        valid_forecasts, join_keys, [desc("created_at"), desc("forecast_id")]
    )
    predicted = col("forecast_units")
    actual = coalesce("daily_units_sold", lit(0))
    lower = col("lower_bound_90")
    upper = col("upper_bound_90")
    is_covered = when(
        lower.isNotNull() & upper.isNotNull(), actual.between(lower, upper).cast("int")
    )
    return (
        latest_forecasts.join(daily_sales, join_keys, "left")
        .groupBy("forecast_method")
        .agg(
            count("*").alias("forecast_count"),
            mean_absolute_error(actual, predicted).alias("mae"),
            avg(predicted - actual).alias("bias"),
            mean_absolute_percentage_error(actual, predicted).alias("mape"),
            avg(is_covered).alias("coverage"),
        )
    )


def add_anomaly_context(
    scored_sales: DataFrame, promotions: DataFrame, stockouts: DataFrame
) -> DataFrame:
    """Return each sales anomaly with the number of promotions and stock-outs active on its date."""
    anomalies = scored_sales.filter("is_anomaly").select(
        *SERIES_KEYS, "sale_date", "anomaly_type", "z_score"
    )
    promo_periods = promotions.select(
        "promotion_id", *SERIES_KEYS, "start_date", "end_date"
    )
    intervals = {
        "active_promotions": (
            promo_periods.dropna().distinct(),
            "start_date",
            "end_date",
        ),
        "active_stockouts": (
            current_reports(stockouts),
            "stockout_date",
            "restock_date",
        ),
    }
    deltas = union_all(
        intervals_to_deltas(
            df, SERIES_KEYS, start_column, end_column, "sale_date", name
        )
        for name, (df, start_column, end_column) in intervals.items()
    )
    return with_running_balances(
        checkpoint_frame(anomalies), deltas, SERIES_KEYS, "sale_date", list(intervals)
    )
