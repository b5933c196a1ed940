"""Tests for ML models: reference solutions, holdout evaluation and save/load round trips."""

import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from gondola.definitions import load_sql_definitions
from gondola.ml import backtest, jobs, stockout
from gondola.ml.datasets import LABEL_COLUMN, STOCKOUT_DATASET, TEST_PERIOD_START
from gondola.ml.metrics import compute_classification_metrics
from gondola.plans.models import ModelTables
from gondola.session import small_frame
from gondola.sources.tables import Table
from tests.support import assert_same_rows, data_folder, collect_sorted, run_sql

STATEMENTS = load_sql_definitions()


@pytest.fixture(scope="module")
def odd_set(spark, odd_dir, tmp_path_factory):
    return STOCKOUT_DATASET.store(
        ModelTables(spark, odd_dir), str(tmp_path_factory.mktemp("set"))
    )


def test_roc_auc_equals_fraction_of_concordant_pairs(spark):
    rng = random.Random(6)
    rows = [
        (rng.randrange(2), rng.choice([None, 0.5, 0.5, rng.random()]))
        for _ in range(300)
    ]
    df = small_frame(spark, rows, "label int, score double")
    metrics = compute_classification_metrics(
        df, "label", {"model": col("score")}, 0.5
    ).first()
    scores = [
        np.array([score or -1 for label, score in rows if label == class_id])
        for class_id in (0, 1)
    ]
    concordance = (np.sign(scores[1][:, None] - scores[0]) + 1) / 2
    assert metrics.roc_auc == pytest.approx(concordance.mean())
    assert [metrics.false_positives, metrics.true_positives] == [
        (s > 0.5).sum() for s in scores
    ]
    single_class_metrics = compute_classification_metrics(
        df.where("label = 0"), "label", {"model": lit(0)}, 0.5
    )
    assert collect_sorted(single_class_metrics, "f1_score", "accuracy", "roc_auc") == [
        (0.0, 1.0, None)
    ]


def newton_logistic(features, labels):
    design_matrix = np.column_stack([features, np.ones(len(labels))])
    sample_weights = len(labels) / (2 * np.bincount(labels)[labels])
    l2_penalty = np.diag([1.0] * features.shape[1] + [0.0])
    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(50):
        probs = 1 / (1 + np.exp(-design_matrix @ coefficients))
        gradient = (
            design_matrix.T @ (sample_weights * (probs - labels))
            + l2_penalty @ coefficients
        )
        hessian = (
            design_matrix.T * (sample_weights * probs * (1 - probs))
        ) @ design_matrix + l2_penalty
        coefficients -= np.linalg.solve(hessian, gradient)
    return coefficients


@pytest.mark.parametrize("scale", ["sf0.001", None], ids=["sample chain", "odd rows"])
def test_logistic_fit_matches_newton_solution(spark, odd_dir, scale, job_log):
    data_dir = data_folder(scale) if scale else odd_dir
    scaled_pdf = run_sql(data_dir, STATEMENTS["stockout_scaled_features"]).to_pandas()
    train_pdf = scaled_pdf[scaled_pdf.side == "train"]
    coefficients = newton_logistic(
        train_pdf[list(STOCKOUT_DATASET.features)].to_numpy(),
        train_pdf[LABEL_COLUMN].to_numpy(),
    )
    expected = dict(
        zip([*STOCKOUT_DATASET.features, "intercept"], coefficients, strict=True)
    )
    actual = dict(jobs.stockout_logistic_fit(spark, data_dir).collect())
    assert actual == pytest.approx(expected, rel=1e-3, abs=2e-4)
    assert "converged after" in job_log.text


def test_threshold_sweep_matches_brute_force_search(spark, odd_dir, odd_set):
    scores_df = odd_set.where(col("snapshot_date") >= TEST_PERIOD_START)
    scores_df = scores_df.withColumn("risk_score", col("snapshot_id") % 11 / 10)
    events_df = backtest.score_events(ModelTables(spark, odd_dir), scores_df)
    reference_sql = f"""
        WITH thresholds AS (SELECT unnest(range(0, 100, 10))::INT AS threshold_pct),
        caught AS (
            SELECT threshold_pct, estimated_lost_revenue AS loss, EXISTS (
                SELECT * FROM scores
                WHERE scores.store_id = gap.store_id AND scores.sku_id = gap.sku_id
                  AND gap.stockout_date - snapshot_date BETWEEN gap.lead_days AND 14
                  AND risk_score >= threshold_pct / 100) AS in_time
            FROM thresholds, ({STATEMENTS["backtest_catchable_events"]}) gap)
        SELECT * FROM (
            SELECT threshold_pct, count(*) AS event_count,
                   count(*) FILTER (in_time) AS catchable_events,
                   coalesce(sum(loss) FILTER (in_time), 0) AS catchable_loss
            FROM caught GROUP BY ALL
        ) JOIN (
            SELECT threshold_pct, count(*) AS scored_snapshots,
                   count(*) FILTER (risk_score >= threshold_pct / 100) AS warnings,
                   count(*) FILTER (risk_score >= threshold_pct / 100 AND {LABEL_COLUMN} = 1)
                       AS true_warnings
            FROM thresholds, scores GROUP BY ALL
        ) USING (threshold_pct)"""
    sweep_df = backtest.sweep_thresholds(scores_df, events_df)
    assert_same_rows(sweep_df, run_sql(odd_dir, reference_sql, scores=scores_df))


def test_dataset_jobs_log_row_counts_and_save_scaling_params(
    spark, odd_dir, tmp_path, job_log
):
    labels = jobs.build_stockout_training_set(spark, odd_dir).toPandas()[LABEL_COLUMN]
    assert f"'rows': {len(labels)}, 'negatives': {(labels == 0).sum()}" in job_log.text
    assert (
        f"forecast set: {jobs.build_forecast_set(spark, odd_dir).count()} rows"
        in job_log.text
    )
    jobs.stockout_scaled_features(spark, odd_dir, str(tmp_path))
    scaling_df = Table(spark, f"{tmp_path}/feature_scaling").read()
    scaling_params = {feature: params for feature, *params in scaling_df.collect()}
    train_pdf = run_sql(
        odd_dir, STATEMENTS["stockout_split"] + " WHERE side = 'train'"
    ).to_pandas()
    assert scaling_params.keys() == set(STOCKOUT_DATASET.features)
    units = train_pdf.units_on_hand
    assert scaling_params["units_on_hand"] == pytest.approx(
        [units.mean(), units.std(ddof=0)]
    )


@pytest.fixture
def checkpointed(odd_set, monkeypatch):
    """Record the names of columns checkpointed (and so written uncompressed) during a test."""
    column_names = set()
    original_checkpoint = type(odd_set).checkpoint

    def checkpoint_spy(df):
        column_names.update(df.columns)
        return original_checkpoint(df)

    monkeypatch.setattr(type(odd_set), "checkpoint", checkpoint_spy)
    return column_names


def test_logistic_fit_does_not_checkpoint_feature_vectors(odd_set, checkpointed):
    model = stockout.StockoutTrainer(odd_set).fit_named("logistic").predictor
    assert checkpointed == set()
    total_weight = model.summary.predictions.agg(F.sum("weight")).first()[0]
    assert total_weight == pytest.approx(odd_set.count())
