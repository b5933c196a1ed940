"""Evaluation metrics for multiple models, computed in a single pass over their predictions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, struct, when

from gondola.functions.numbers import as_double, ratio
from gondola.operators.joins import aggregate_to_rows, union_all
from gondola.operators.ordering import running_total
from gondola.session import small_frame

RATE_METRICS = ("precision_score", "recall_score", "f1_score", "accuracy", "roc_auc")


def compute_classification_metrics(
    df: DataFrame,
    label_col: str,
    scores: Mapping[str, Column],
    threshold: float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the confusion matrix, precision, recall, F1, accuracy and ROC AUC per model in `scores`.

    A score above `threshold` predicts 1, and null scores tie for the lowest rank. The AUC is exact,
    with ties counting half. It uses a distributed cumulative count of the negatives below each
    distinct score, avoiding pairwise comparison and binning. `by` lists extra grouping columns.
    """
    is_positive = col(label_col) == 1
    score_counts = (
        df.select(
            label_col,
            *by,
            *(as_double(score).alias(name) for name, score in scores.items()),
        )
        .unpivot([label_col, *by], list(scores), "model", "score")
        .groupBy("model", *by, "score")
        .agg(
            count_if(is_positive).alias("positives"),
            count_if(~is_positive).alias("negatives"),
        )
    )
    if not by:
        all_models = small_frame(
            df.sparkSession, ([name] for name in scores), "model string"
        )
        score_counts = union_all([score_counts, all_models]).fillna(
            0, ["positives", "negatives"]
        )

    positives = col("positives")
    negatives = col("negatives")
    prediction = coalesce(col("score") > threshold, lit(False)).cast("int")
    confusion_counts = {
        "true_positives": F.sum(prediction * positives),
        "false_positives": F.sum(prediction * negatives),
        "false_negatives": F.sum((1 - prediction) * positives),
        "true_negatives": F.sum((1 - prediction) * negatives),
    }
    tp, fp, fn, tn = confusion_counts.values()
    mann_whitney_u = F.sum(positives * (col("before") + negatives / 2))
    rates = {
        "precision_score": _ratio_or_zero(tp, tp + fp),
        "recall_score": _ratio_or_zero(tp, tp + fn),
        "f1_score": _ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        "accuracy": _ratio_or_zero(tp + tn, F.sum(positives + negatives)),
        "roc_auc": ratio(
            mann_whitney_u, as_double(F.sum(positives)) * F.sum(negatives)
        ),
    }
    return (
        running_total(score_counts, ["model", *by], ["score"], "negatives")
        .groupBy("model", *by)
        .agg(*(value.alias(name) for name, value in (confusion_counts | rates).items()))
    )


def _ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(ratio(numerator, denominator), lit(0.0))


def mean_absolute_error(actual: Column, predicted: Column) -> Column:
    return avg(F.abs(actual - predicted))


def mean_absolute_percentage_error(actual: Column, predicted: Column) -> Column:
    """Compute MAPE with both inputs clipped to at least 1, so zero-sales days do not divide by zero."""
    actual, predicted = (
        when(units < 1, 1).otherwise(units) for units in (actual, predicted)
    )
    return 100 * avg(F.abs(actual - predicted) / actual)


def compute_forecast_errors(
    df: DataFrame, actual_col: str, forecast_columns: Mapping[str, str]
) -> DataFrame:
    """Compute MAE and MAPE for each model's forecast column, ignoring rows with a null actual value."""
    model_metrics = [
        struct(
            lit(model).alias("model"),
            count("*").alias("test_rows"),
            mean_absolute_error(col(actual_col), col(column)).alias("mae"),
            mean_absolute_percentage_error(col(actual_col), col(column)).alias("mape"),
        )
        for model, column in forecast_columns.items()
    ]
    return aggregate_to_rows(df.dropna(subset=actual_col), model_metrics)
