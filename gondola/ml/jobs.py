"""Machine learning jobs that read the source tables and any materialised models in `data_dir`.

Training sets, models and predictions are written to `out_dir`, which defaults to a new directory
under `spark.checkpoint.dir`.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from gondola.functions.numbers import percent
from gondola.ml import backtest, demand, drift, encoding, outlook, stockout
from gondola.ml.datasets import (
    FORECAST_DATASET,
    LABEL_COLUMN,
    STOCKOUT_DATASET,
    TEST_PERIOD_START,
    DatasetSpec,
)
from gondola.ml.models import FULL_SIZE, ModelStore, Sizes
from gondola.operators.joins import union_all
from gondola.plans.models import ModelTables, Tables
from gondola.session import log_rows, resolve_output_dir, run_concurrently
from gondola.sources.tables import store

log = logging.getLogger(__name__)

FORECAST_START = date(2026, 1, 1)


def _materialise_dataset(
    spec: DatasetSpec, tables: Tables, *features: str
) -> DataFrame:
    """Write a dataset with only the given features to scratch space, as splitting takes several passes."""
    columns = (spec.day, *spec.tie_breakers, spec.target, *features)
    df = spec.rows(tables).select(*columns)
    return store(df, resolve_output_dir(df.sparkSession))


def build_stockout_training_set(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all in-stock snapshots, labelled by whether a stock-out follows within 14 days."""
    training_set = STOCKOUT_DATASET.store(
        ModelTables(spark, data_dir), resolve_output_dir(spark, out_dir)
    )
    row_count = count("*")
    positives = count_if(col(LABEL_COLUMN) == 1)
    class_balance = training_set.agg(
        row_count.alias("rows"),
        (row_count - positives).alias("negatives"),
        positives.alias("positives"),
        percent(positives, row_count, 2).alias("positive_pct"),
    )
    log_rows(log, "stock-out training set", class_balance)
    return training_set


def build_forecast_set(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write daily sales with calendar, dimension, lag and rolling mean features for the demand models."""
    forecast_set = FORECAST_DATASET.store(
        ModelTables(spark, data_dir), resolve_output_dir(spark, out_dir)
    )
    log.info("forecast set: %d rows", forecast_set.count())
    return forecast_set


def category_codes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the integer encodings of the categorical features in both training sets."""
    tables = ModelTables(spark, data_dir)
    codes = union_all(
        encoding.category_codes(spec.rows(tables), spec.text_features).select(
            lit(spec.name).alias("data_set"), "*"
        )
        for spec in (STOCKOUT_DATASET, FORECAST_DATASET)
    )
    return store(codes, f"{resolve_output_dir(spark, out_dir)}/category_codes")


def time_split_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts and date ranges for each dataset's chronological 80/20 train/test split."""
    tables = ModelTables(spark, data_dir)

    def summarise_split(spec: DatasetSpec) -> DataFrame:
        return spec.describe_sides(spec.split(_materialise_dataset(spec, tables)))

    return union_all(
        run_concurrently(spark, summarise_split, (STOCKOUT_DATASET, FORECAST_DATASET))
    )


def stockout_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock-out label distribution and the class weights used by the classifiers."""
    labels = _materialise_dataset(STOCKOUT_DATASET, ModelTables(spark, data_dir))
    return stockout.compute_class_weights(STOCKOUT_DATASET.split(labels))


def stockout_scaled_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Standardise the stock-out features with train split statistics and save the scaling parameters."""
    out_dir = resolve_output_dir(spark, out_dir)
    training_set = STOCKOUT_DATASET.store(ModelTables(spark, data_dir), out_dir)
    split = STOCKOUT_DATASET.split(training_set)
    encoder = encoding.Encoder.fit(STOCKOUT_DATASET, split.train, coded=training_set)
    store(encoder.scaling(spark), f"{out_dir}/feature_scaling")
    encoded = encoder.with_codes(split.both)
    return encoded.select("snapshot_id", "side", LABEL_COLUMN, *encoder.standardised())


def supply_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rule-based stock-out baselines with the same metrics as the classifiers."""
    df = _materialise_dataset(
        STOCKOUT_DATASET, ModelTables(spark, data_dir), *stockout.RULE_FEATURES
    )
    return stockout.compute_rule_metrics(STOCKOUT_DATASET.split(df).test)


def stockout_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the class-balanced logistic regression to convergence and return its coefficients."""
    df = _materialise_dataset(
        STOCKOUT_DATASET, ModelTables(spark, data_dir), *STOCKOUT_DATASET.features
    )
    return stockout.logistic_coefficients(df)


def train_stockout_baselines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sizes: Sizes = FULL_SIZE,
) -> DataFrame:
    """Train logistic regression and a random forest and compare them with a majority-class baseline."""
    out_dir = resolve_output_dir(spark, out_dir)
    training_set = STOCKOUT_DATASET.store(ModelTables(spark, data_dir), out_dir)
    return stockout.train_classifiers(
        training_set, stockout.BASELINE_MODELS, out_dir, sizes
    )


def train_stockout_boosted(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sizes: Sizes = FULL_SIZE,
) -> DataFrame:
    """Train two boosted classifiers with different class weights and compare them."""
    out_dir = resolve_output_dir(spark, out_dir)
    training_set = STOCKOUT_DATASET.store(ModelTables(spark, data_dir), out_dir)
    return stockout.train_classifiers(
        training_set, stockout.BOOSTED_MODELS, out_dir, sizes
    )


def stockout_feature_importances(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sizes: Sizes = FULL_SIZE,
) -> DataFrame:
    """Rank the stock-out features by importance in the random forest and the boosted trees."""
    training_set = STOCKOUT_DATASET.store(
        ModelTables(spark, data_dir), resolve_output_dir(spark, out_dir)
    )
    return stockout.feature_importances(training_set, sizes)


def score_inventory_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sizes: Sizes = FULL_SIZE,
    models_dir: str | None = None,
) -> DataFrame:
    """Score the test-period snapshots with the saved random forest and write the risk scores.

    The model is loaded from `models_dir`. If that is not set, a model is trained and saved first.
    """
    tables = ModelTables(spark, data_dir)
    out_dir = resolve_output_dir(spark, out_dir)
    model_store = ModelStore(spark, models_dir or f"{out_dir}/models")
    if models_dir:
        return stockout.store_test_scores(
            STOCKOUT_DATASET.rows(tables), model_store, out_dir
        )
    training_set = STOCKOUT_DATASET.store(tables, out_dir)
    stockout.train_risk_model(training_set, model_store, sizes=sizes)
    return stockout.store_test_scores(training_set, model_store, out_dir)


def reorder_backtest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sizes: Sizes = FULL_SIZE,
    models_dir: str | None = None,
) -> DataFrame:
    """Estimate the lost revenue that the `score_inventory_risk` model flagged in time to reorder."""
    scores = score_inventory_risk(spark, data_dir, out_dir, sizes, models_dir)
    # Scores below the threshold cannot make an event catchable, so drop them before the shuffle.
    warnings = scores.filter(col("risk_score") >= backtest.WARNING_THRESHOLD)
    events = backtest.score_events(ModelTables(spark, data_dir), warnings)
    return backtest.estimate_recapture_scenarios(backtest.flag_catchable(events))


def backtest_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sizes: Sizes = FULL_SIZE,
    models_dir: str | None = None,
) -> DataFrame:
    """Report the trade-off between warning volume and catchable stock-outs across risk thresholds."""
    scores = score_inventory_risk(spark, data_dir, out_dir, sizes, models_dir)
    events = backtest.score_events(ModelTables(spark, data_dir), scores)
    return backtest.sweep_thresholds(scores, events)


def stockout_feature_drift(
    spark: SparkSession, data_dir: str, test_start: date = TEST_PERIOD_START
) -> DataFrame:
    """Compute the monthly drift (PSI) of each classifier feature relative to the training period."""
    in_stock = ModelTables(spark, data_dir)["feat_inventory_risk"].filter(
        "not is_stocked_out"
    )
    return drift.compute_psi(
        in_stock, STOCKOUT_DATASET.day, STOCKOUT_DATASET.features, test_start
    )


def backtest_catchable_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each test-period stock-out by whether the supply rule warned in time to reorder."""
    tables = ModelTables(spark, data_dir)
    warnings = backtest.compute_rule_scores(tables["feat_inventory_risk"])
    return backtest.flag_catchable(backtest.score_events(tables, warnings))


def backtest_recapture_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the revenue recaptured by the supply rule at 40%, 50% and 60% reorder success rates."""
    return backtest.estimate_recapture_scenarios(
        backtest_catchable_events(spark, data_dir)
    )


def naive_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test errors of three naive forecasts as baselines for the demand models."""
    forecast_columns = demand.NAIVE_FORECASTS.values()
    return demand.naive_errors(
        _materialise_dataset(
            FORECAST_DATASET, ModelTables(spark, data_dir), *forecast_columns
        )
    )


def seasonal_naive_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a seasonal naive forecast (same weekday 52 weeks earlier) on test-period daily sales."""
    return demand.seasonal_errors(ModelTables(spark, data_dir)["fact_sales"])


def train_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sizes: Sizes = FULL_SIZE,
) -> DataFrame:
    """Train the boosted demand model and compare its errors with three naive forecasts."""
    out_dir = resolve_output_dir(spark, out_dir)
    forecast_set = FORECAST_DATASET.store(ModelTables(spark, data_dir), out_dir)
    return demand.compare_forecasts(forecast_set, out_dir, sizes)


def demand_forecast_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sizes: Sizes = FULL_SIZE,
) -> DataFrame:
    """Train, save and reload the demand model, and write its forecast for every test day."""
    out_dir = resolve_output_dir(spark, out_dir)
    forecast_set = FORECAST_DATASET.store(ModelTables(spark, data_dir), out_dir)
    return demand.store_forecasts(forecast_set, out_dir, sizes)


def demand_forecast_ahead(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sizes: Sizes = FULL_SIZE,
    models_dir: str | None = None,
    start: date = FORECAST_START,
    days: int = outlook.DAYS_AHEAD,
) -> DataFrame:
    """Forecast each series' demand for `days` days from `start` and write the results.

    The model is loaded from `models_dir`. If that is not set, a model is first trained on all
    history before `start`.
    """
    tables = ModelTables(spark, data_dir)
    out_dir = resolve_output_dir(spark, out_dir)
    model_store = ModelStore(spark, models_dir or f"{out_dir}/models")
    if not models_dir:
        history = outlook.history_before(FORECAST_DATASET.store(tables, out_dir), start)
        demand.train_demand_model(history, model_store, sizes)
    forecasts = outlook.forecast_ahead(
        tables, model_store.load(demand.DEMAND_MODEL), start, days
    )
    return store(forecasts, f"{out_dir}/demand_ahead")
