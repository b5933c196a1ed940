"""Measure feature drift relative to a model's training period."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    lit,
    log,
    sequence,
    size,
    struct,
    trunc,
    when,
)

from gondola.functions.numbers import as_double
from gondola.operators.joins import join_aggregates, join_null_safe
from gondola.operators.ordering import running_total
from gondola.session import checkpoint_frame

# Lower bound on bin shares, which keeps the PSI finite when a bin is empty in either period.
MIN_SHARE = 0.0001


def compute_psi(
    df: DataFrame, date_col: str, features: Sequence[str], test_start: date
) -> DataFrame:
    """Compute the population stability index (PSI) per feature and month from `test_start` onwards.

    Earlier rows form the baseline; the PSI is null if there are none. Numeric features are binned
    at the baseline's exact deciles, while null and each boolean or string value get their own bin.
    Rows with a null date are dropped. By convention, a PSI above 0.1 warrants investigation and
    one above 0.25 warrants retraining.
    """
    value_counts = checkpoint_frame(
        _count_values(df.dropna(subset=date_col), date_col, features, test_start)
    )
    edges_below = F.filter(coalesce("cuts", array()), lambda edge: edge < col("number"))
    numeric_bin = when(col("number").isNotNull(), size(edges_below).cast("string"))
    bin_counts = (
        join_aggregates(
            value_counts,
            _compute_deciles(value_counts.filter("month is null")),
            ["feature"],
        )
        .groupBy("month", "feature", coalesce("text", numeric_bin).alias("bin"))
        .agg(F.sum("rows").alias("rows"))
    )
    totals = bin_counts.groupBy("month", "feature").agg(
        F.sum("rows").alias("row_count")
    )
    share = greatest(col("rows") / col("row_count"), lit(MIN_SHARE))
    shares = checkpoint_frame(
        join_null_safe(bin_counts, totals, ["month", "feature"]).withColumn("p", share)
    )
    baseline = shares.filter("month is null").select(
        "feature", "bin", col("p").alias("q")
    )

    def compute_psi_term(p: Column) -> Column:
        q = coalesce("q", lit(MIN_SHARE))
        return (p - q) * log(p / q)

    # Compute the PSI as if every bin were empty, then correct for each month's non-empty bins.
    empty_bin_term = compute_psi_term(lit(MIN_SHARE))
    empty_month_psi = baseline.groupBy("feature").agg(
        F.sum(empty_bin_term).alias("all_empty")
    )
    monthly_stats = (
        join_null_safe(
            shares.filter("month is not null"), baseline, ["feature", "bin"], "left"
        )
        .groupBy(col("month").alias("snapshot_month"), "feature", "row_count")
        .agg(
            F.sum(when(col("bin").isNull(), col("rows")).otherwise(0)).alias(
                "null_count"
            ),
            F.sum(compute_psi_term(col("p")) - empty_bin_term).alias("correction"),
        )
    )
    psi = F.abs(col("all_empty") + col("correction"))
    return monthly_stats.join(empty_month_psi, "feature", "left").select(
        "snapshot_month", "feature", "row_count", "null_count", psi.alias("psi")
    )


def _count_values(
    df: DataFrame, date_col: str, features: Sequence[str], test_start: date
) -> DataFrame:
    """Count rows by month (null for the baseline), feature and value (`number` or `text`)."""

    def build_feature_struct(name: str) -> Column:
        is_numeric = dict(df.dtypes)[name] not in ("string", "boolean")
        number, text = (col(name), lit(None)) if is_numeric else (lit(None), col(name))
        value_fields = as_double(number).alias("number"), text.cast("string").alias(
            "text"
        )
        return struct(lit(name).alias("feature"), *value_fields)

    month = when(col(date_col) >= test_start, trunc(date_col, "month"))
    unpivoted = df.select(
        month.alias("month"), inline(array(*map(build_feature_struct, features)))
    )
    return unpivoted.groupBy(*unpivoted.columns).agg(count("*").alias("rows"))


def _compute_deciles(baseline: DataFrame) -> DataFrame:
    cumulative_counts = running_total(
        baseline.dropna(subset="number"), ["feature"], ["number"], "rows"
    )
    return (
        cumulative_counts.withColumn("tenth", explode(sequence(lit(1), lit(9))))
        .filter("(tenth * total + 9) div 10 - before between 1 and rows")
        .groupBy("feature")
        .agg(collect_list("number").alias("cuts"))
    )
