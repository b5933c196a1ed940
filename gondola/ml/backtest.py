"""Backtest stock-out warnings against supplier lead times and estimate the recoverable revenue."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    greatest,
    lit,
    sequence,
    struct,
    trunc,
    when,
)

from gondola.alerts.rules import has_insufficient_supply
from gondola.functions.numbers import percent
from gondola.ml.datasets import (
    HORIZON_DAYS,
    LABEL_COLUMN,
    STOCKOUT_DATASET,
    TEST_PERIOD_START,
)
from gondola.ml.metrics import compute_classification_metrics
from gondola.ml.models import ModelStore
from gondola.operators.joins import aggregate_to_rows, join_aggregates, union_all
from gondola.plans.models import Tables
from gondola.session import resolve_output_dir, run_concurrently, ensure_min_parallelism
from gondola.sources.schemas import SERIES_KEYS
from gondola.sources.tables import store
from gondola.warehouse.facts import with_supplier

WARNING_THRESHOLD = 0.5
DEFAULT_LEAD_DAYS = 7
# Assumed reorder success rates in percent, since a timely warning may not prevent the stock-out.
SUCCESS_PCTS = (40, 50, 60)
SWEEP_PCTS = range(0, 100, 10)


def compute_rule_scores(
    inventory_risk: DataFrame, test_start: date = TEST_PERIOD_START
) -> DataFrame:
    """Return the supply rule's test-period warnings as model-style risk scores of 1.0."""
    warnings = inventory_risk.filter(
        (col("snapshot_date") >= test_start) & has_insufficient_supply()
    )
    return warnings.select(*SERIES_KEYS, "snapshot_date", lit(1.0).alias("risk_score"))


def score_events(
    tables: Tables, scores: DataFrame, test_start: date = TEST_PERIOD_START
) -> DataFrame:
    """Return test-period stock-outs with `best_score`, the highest risk score in the warning window.

    The window runs from 14 days to one supplier lead time before the event. Both join inputs are
    reduced to one row per series and day, and each event day is exploded into its window's dates
    for an equi-join.
    """
    events = with_supplier(
        tables["fact_stockouts"].filter(col("stockout_date") >= test_start),
        tables["dim_products"],
        tables["dim_suppliers"],
        "lead_time_days_avg",
    ).select(
        "stockout_id",
        *SERIES_KEYS,
        "stockout_date",
        "estimated_lost_revenue",
        coalesce("lead_time_days_avg", lit(DEFAULT_LEAD_DAYS)).alias("lead_days"),
    )
    event_day_keys = [*SERIES_KEYS, "stockout_date"]
    notice_days = sequence(col("lead_days").cast("int"), lit(HORIZON_DAYS))
    daily_scores = scores.groupBy(*SERIES_KEYS, "snapshot_date").agg(
        F.max("risk_score").alias("score")
    )
    best_scores = (
        events.filter(col("lead_days") <= HORIZON_DAYS)
        .select(*event_day_keys, "lead_days")
        .distinct()
        .withColumn("notice", explode(notice_days))
        .withColumn("snapshot_date", date_sub("stockout_date", "notice"))
        .join(daily_scores, [*SERIES_KEYS, "snapshot_date"])
        .groupBy(*event_day_keys)
        .agg(F.max("score").alias("best_score"))
    )
    return join_aggregates(events, best_scores, event_day_keys).select(
        *events.columns, "best_score"
    )


def flag_catchable(
    events: DataFrame, threshold: float = WARNING_THRESHOLD
) -> DataFrame:
    """Replace `best_score` with a `catchable` flag, true when the score is at least `threshold`."""
    is_catchable = coalesce(col("best_score") >= threshold, lit(False))
    return events.withColumn("catchable", is_catchable).drop("best_score")


def _sum_lost_revenue(condition: Column) -> Column:
    return coalesce(F.sum(when(condition, col("estimated_lost_revenue"))), lit(0.0))


def estimate_recapture_scenarios(
    flagged_events: DataFrame, success_pcts: Sequence[int] = SUCCESS_PCTS
) -> DataFrame:
    """Estimate test-period and annualised revenue recaptured from catchable events per success rate."""
    span_days = datediff(F.max("stockout_date"), F.min("stockout_date"))
    event_count = count("*")
    catchable_count = count_if("catchable")
    total_loss = _sum_lost_revenue(lit(True))
    catchable_loss = _sum_lost_revenue(col("catchable"))
    totals = flagged_events.agg(
        event_count.alias("event_count"),
        total_loss.alias("total_loss"),
        coalesce(span_days, lit(0)).alias("test_days"),
        catchable_count.alias("catchable_events"),
        percent(catchable_count, event_count, 2).alias("catchable_event_pct"),
        catchable_loss.alias("catchable_loss"),
        percent(catchable_loss, total_loss, 2).alias("catchable_loss_pct"),
    )
    recaptured = col("catchable_loss") * col("success_pct") / 100
    scenarios = totals.select(
        explode(lit(list(success_pcts))).alias("success_pct"), "*"
    )
    return scenarios.withColumns(
        {
            "recaptured": recaptured,
            "recaptured_pct": percent(recaptured, "total_loss", 2),
            "annualized": recaptured * 365 / greatest("test_days", lit(1)),
        }
    )


def sweep_thresholds(
    scores: DataFrame, events: DataFrame, threshold_pcts: Sequence[int] = SWEEP_PCTS
) -> DataFrame:
    """Compute warning counts, catchable events and catchable loss per threshold in one aggregation."""

    def build_threshold_metrics(threshold_pct: int) -> Column:
        is_warning = col("risk_score") >= threshold_pct / 100
        is_catchable = col("best_score") >= threshold_pct / 100
        return struct(
            lit(threshold_pct).alias("threshold_pct"),
            count("risk_score").alias("scored_snapshots"),
            count("stockout_date").alias("event_count"),
            count_if(is_warning).alias("warnings"),
            count_if(is_warning & (col(LABEL_COLUMN) == 1)).alias("true_warnings"),
            count_if(is_catchable).alias("catchable_events"),
            _sum_lost_revenue(is_catchable).alias("catchable_loss"),
        )

    return aggregate_to_rows(
        union_all([scores, events]), map(build_threshold_metrics, threshold_pcts)
    )


def run_monthly_backtest(
    tables: Tables,
    model_store: ModelStore,
    model_names: Sequence[str],
    test_start: date = TEST_PERIOD_START,
    threshold: float = WARNING_THRESHOLD,
) -> DataFrame:
    """Compute warning counts, ROC AUC and catchable stock-outs per saved model and test month.

    No models are trained, and a missing model fails fast. Snapshots and events are each grouped by
    their own date, so a warning may fall in an earlier month than its event.
    """
    models = {name: model_store.load(name) for name in model_names}
    snapshots = (
        STOCKOUT_DATASET.rows(tables)
        .filter(col("snapshot_date") >= test_start)
        .drop("snapshot_id")
    )
    spark = snapshots.sparkSession
    # Score the snapshots with all models in a single pass.
    score_columns = {name: f"score_{index}" for index, name in enumerate(models)}
    scored = ensure_min_parallelism(store(snapshots, resolve_output_dir(spark)))
    for name, column in score_columns.items():
        scored = models[name].predict(scored, column)
    base_columns = (*SERIES_KEYS, "snapshot_date", LABEL_COLUMN)
    scored = store(
        scored.select(*base_columns, *score_columns.values()), resolve_output_dir(spark)
    )
    is_warning = col("risk_score") >= threshold
    is_catchable = col("catchable")

    def compute_monthly_metrics(name: str) -> DataFrame:
        scores = scored.select(
            *base_columns, col(score_columns[name]).alias("risk_score")
        )
        events = flag_catchable(score_events(tables, scores, test_start), threshold)
        scores = scores.withColumn("test_month", trunc("snapshot_date", "month"))
        events = events.withColumn("test_month", trunc("stockout_date", "month"))
        model_scores = {name: col("risk_score")}
        metrics = compute_classification_metrics(
            scores, LABEL_COLUMN, model_scores, threshold, by=["test_month"]
        )
        return (
            union_all([scores, events, metrics.select("test_month", "roc_auc")])
            .groupBy(lit(name).alias("model"), "test_month")
            .agg(
                count("risk_score").alias("scored_snapshots"),
                count_if(col(LABEL_COLUMN) == 1).alias("positives"),
                count_if(is_warning).alias("warnings"),
                count_if(is_warning & (col(LABEL_COLUMN) == 1)).alias("true_warnings"),
                F.max("roc_auc").alias("roc_auc"),
                count("stockout_date").alias("event_count"),
                _sum_lost_revenue(lit(True)).alias("total_loss"),
                count_if(is_catchable).alias("catchable_events"),
                _sum_lost_revenue(is_catchable).alias("catchable_loss"),
            )
        )

    return union_all(run_concurrently(spark, compute_monthly_metrics, models))
