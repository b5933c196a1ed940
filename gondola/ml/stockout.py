"""Classifiers that predict a stock-out within 14 days of an inventory snapshot."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from gondola.functions.numbers import percent, ratio
from gondola.ml.datasets import LABEL_COLUMN, STOCKOUT_DATASET, TEST_PERIOD_START
from gondola.ml.metrics import RATE_METRICS, compute_classification_metrics
from gondola.ml.models import FULL_SIZE, Estimator, Model, ModelStore, Sizes, Trainer
from gondola.ml.trees import Boosting, Forest
from gondola.operators.joins import union_all
from gondola.operators.time_split import TRAIN, TrainTestSplit
from gondola.session import (
    checkpoint_frame,
    log_rows,
    run_concurrently,
    small_frame,
    ensure_min_parallelism,
)
from gondola.sources.schemas import SERIES_KEYS
from gondola.sources.tables import Table, store

log = logging.getLogger(__name__)

BASELINE_MODELS = ("logistic", "forest", "majority")
BOOSTED_MODELS = ("boosted_ratio", "boosted_balanced")
RISK_MODEL = "risk_forest"
DECISION_THRESHOLD = 0.5
LOGISTIC_ITERATIONS = 1000
RULE_FEATURES = (
    "insufficient_supply_for_leadtime",
    "below_reorder_point",
    "lead_time_days_avg",
    "days_of_supply",
)


class StockoutTrainer(Trainer):
    """Trainer for the stock-out classifiers, which all use class weights because stock-outs are rare."""

    def __init__(
        self,
        train_df: DataFrame,
        sizes: Sizes = FULL_SIZE,
        coded: DataFrame | None = None,
    ):
        super().__init__(STOCKOUT_DATASET, train_df, coded)
        self.sizes = sizes
        self.positives = self.target_sum
        self.negatives = self.row_count - self.positives
        if self.positives:
            log.info("%.2f negatives per positive", self.negatives / self.positives)

    def fit_named(self, name: str) -> Model:
        """Fit 'logistic', 'forest', 'boosted_ratio' or 'boosted_balanced'.

        Both classes get the same total weight: half the row count, or for 'boosted_ratio' the
        number of negatives, which gives each negative a weight of 1.
        """
        total_class_weight = (
            self.negatives if name == "boosted_ratio" else self.row_count / 2
        )
        class_size = when(col(LABEL_COLUMN) == 1, self.positives).otherwise(
            self.negatives
        )
        return self.fit(self._estimator(name), (total_class_weight or 1) / class_size)

    def fit_all(self, names: Iterable[str]) -> dict[str, Model]:
        names = list(names)
        return dict(
            zip(names, run_concurrently(self.spark, self.fit_named, names), strict=True)
        )

    def _estimator(self, name: str) -> Estimator:
        if name == "logistic":
            # MLlib averages the loss, so 1/n equals an L2 penalty of ||w||^2 / 2 on the summed loss.
            reg_param = 1 / max(self.row_count, 1)
            return LogisticRegression(
                maxIter=LOGISTIC_ITERATIONS,
                regParam=reg_param,
                standardization=False,
                tol=1e-6,
            )
        if name == "forest":
            return Forest(self.sizes.forest.trees, self.sizes.forest.depth)
        if name in BOOSTED_MODELS:
            return Boosting(**vars(self.sizes.boosted), classifies=True)
        raise ValueError(f"unknown classifier: {name}")


def compute_class_weights(split: TrainTestSplit) -> DataFrame:
    """Compute each class's share of the dataset and its weight under both weighting schemes."""
    # An unpartitioned window is safe here because the aggregate has only one row per label.
    global_window = Window.partitionBy()
    train_rows = col("train_rows")
    is_negative = col(LABEL_COLUMN) == 0
    train_negatives = F.sum(when(is_negative, train_rows).otherwise(0)).over(
        global_window
    )
    ratio_weight = when(is_negative, 1.0).otherwise(ratio(train_negatives, train_rows))
    return (
        split.both.groupBy(LABEL_COLUMN)
        .agg(
            count("*").alias("row_count"),
            count_if(col("side") == TRAIN).alias("train_rows"),
        )
        .select(
            LABEL_COLUMN,
            "row_count",
            percent("row_count", F.sum("row_count").over(global_window), 2).alias(
                "share_pct"
            ),
            train_rows,
            ratio(F.sum(train_rows).over(global_window), 2 * train_rows).alias(
                "balanced_weight"
            ),
            ratio_weight.alias("ratio_weight"),
        )
    )


def compute_rule_metrics(test_df: DataFrame) -> DataFrame:
    """Compute classification metrics for simple supply rules, as baselines for the models."""

    def flag_to_int(name: str) -> Column:
        return when(col(name), 1).otherwise(0)

    rules = {
        "majority": lit(0),
        "insufficient_supply": flag_to_int("insufficient_supply_for_leadtime"),
        "below_reorder": flag_to_int("below_reorder_point"),
        "supply_gap": col("lead_time_days_avg") - col("days_of_supply"),
    }
    return compute_classification_metrics(
        test_df, LABEL_COLUMN, rules, 0
    ).withColumnRenamed("model", "scorer")


def logistic_coefficients(training_set: DataFrame) -> DataFrame:
    """Return coefficients in log odds per standard deviation; empty unless training has both classes."""
    trainer = StockoutTrainer(
        STOCKOUT_DATASET.split(training_set).train, coded=training_set
    )
    terms = []
    if trainer.positives and trainer.negatives:
        model = trainer.fit_named("logistic").predictor
        iterations = model.summary.totalIterations
        if iterations < LOGISTIC_ITERATIONS:
            log.info("the logistic fit converged after %d iterations", iterations)
        else:
            log.warning(
                "the logistic fit did not converge in %d iterations", iterations
            )
        coefficients = zip(
            STOCKOUT_DATASET.features,
            model.coefficients.toArray().tolist(),
            strict=True,
        )
        terms = [*coefficients, ("intercept", model.intercept)]
    return small_frame(
        training_set.sparkSession, terms, "term string, coefficient double"
    )


def feature_importances(training_set: DataFrame, sizes: Sizes = FULL_SIZE) -> DataFrame:
    """Fit the random forest and boosted trees on the train split and rank features for each model."""
    trainer = StockoutTrainer(STOCKOUT_DATASET.split(training_set).train, sizes)
    return union_all(
        model.importances(training_set.sparkSession).select(
            lit(name).alias("model"), "*"
        )
        for name, model in trainer.fit_all(["forest", "boosted_ratio"]).items()
    )


def train_classifiers(
    training_set: DataFrame,
    model_names: Iterable[str],
    out_dir: str,
    sizes: Sizes = FULL_SIZE,
) -> DataFrame:
    """Train classifiers on the earliest 80% of the dataset and evaluate them on the rest.

    'majority' is the baseline that never predicts a stock-out. The models are saved under `models`,
    and their metrics are upserted into the `model_comparison` table by model name.
    """
    spark, model_names = training_set.sparkSession, list(model_names)
    split = STOCKOUT_DATASET.split(training_set)
    log_rows(log, "split", STOCKOUT_DATASET.describe_sides(split))
    trainer = StockoutTrainer(split.train, sizes)
    models = trainer.fit_all(name for name in model_names if name != "majority")

    model_store = ModelStore(spark, f"{out_dir}/models")
    run_concurrently(spark, lambda name: model_store.save(name, models[name]), models)
    for name, model in models.items():
        if not model.standardised:
            log_rows(log, f"importance in {name}", model.importances(spark))

    metrics = checkpoint_frame(
        _evaluate_on_test_set(split.test, model_names, models, trainer.row_count)
    )
    Table(spark, f"{out_dir}/model_comparison").merge(
        metrics,
        lambda existing, updates: existing.filter(
            ~col("model").isin(model_names)
        ).unionByName(updates),
    )
    return metrics


def _evaluate_on_test_set(
    test_df: DataFrame,
    model_names: list[str],
    models: Mapping[str, Model],
    train_rows: int,
) -> DataFrame:
    test_df = ensure_min_parallelism(test_df)
    for name, model in models.items():
        test_df = model.predict(test_df, name)
    scores = {name: col(name) if name in models else lit(0) for name in model_names}
    positives = col("true_positives") + col("false_negatives")
    return compute_classification_metrics(
        test_df, LABEL_COLUMN, scores, DECISION_THRESHOLD
    ).select(
        "model",
        lit(train_rows).cast("bigint").alias("train_rows"),
        (positives + col("false_positives") + col("true_negatives")).alias("test_rows"),
        positives.alias("test_positives"),
        "true_positives",
        "false_positives",
        *RATE_METRICS,
    )


def train_risk_model(
    training_set: DataFrame,
    model_store: ModelStore,
    test_start: date = TEST_PERIOD_START,
    sizes: Sizes = FULL_SIZE,
) -> Model:
    """Train the risk-scoring random forest on snapshots before the test period and save it."""
    train_df = training_set.filter(col("snapshot_date") < test_start)
    forest = StockoutTrainer(train_df, sizes).fit_named("forest")
    model_store.save(RISK_MODEL, forest)
    return forest


def store_test_scores(
    training_set: DataFrame,
    model_store: ModelStore,
    out_dir: str,
    test_start: date = TEST_PERIOD_START,
) -> DataFrame:
    """Write the saved risk model's stock-out probability for each in-stock test-period snapshot."""
    test_df = training_set.filter(col("snapshot_date") >= test_start)
    scored = model_store.load(RISK_MODEL).predict(
        ensure_min_parallelism(test_df), "risk_score"
    )
    scored = scored.select(
        "snapshot_id", *SERIES_KEYS, "snapshot_date", LABEL_COLUMN, "risk_score"
    )
    risk_scores = store(scored, f"{out_dir}/risk_scores")
    log.info("scored %d snapshots", risk_scores.count())
    return risk_scores
