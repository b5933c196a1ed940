"""Declarative uniqueness, not-null and referential integrity tests for the staging models."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from gondola.operators.joins import lookup, union_all
from gondola.sources.tables import store

log = logging.getLogger(__name__)

UNIQUE = "unique"
NOT_NULL = "not_null"
RELATIONSHIPS = "relationships"


@dataclass(frozen=True)
class ColumnTests:
    """Tests for one column. `parent` is the referenced model, joined on the same column name."""

    model: str
    column: str
    tests: tuple[str, ...]
    parent: str | None = None


def primary_key(model: str, column: str) -> ColumnTests:
    return ColumnTests(model, column, (UNIQUE, NOT_NULL))


def foreign_key(model: str, column: str, parent: str) -> ColumnTests:
    return ColumnTests(model, column, (NOT_NULL, RELATIONSHIPS), parent)


DECLARED_TESTS = (
    primary_key("stg_stores", "store_id"),
    primary_key("stg_products", "sku_id"),
    primary_key("stg_suppliers", "supplier_id"),
    primary_key("stg_stockout_events", "stockout_id"),
    primary_key("stg_replenishment_logs", "replenishment_id"),
    primary_key("stg_sales_transactions", "transaction_id"),
    foreign_key("stg_products", "supplier_id", "stg_suppliers"),
    foreign_key("stg_stockout_events", "store_id", "stg_stores"),
    foreign_key("stg_stockout_events", "sku_id", "stg_products"),
)


@dataclass(frozen=True)
class QualityReport:
    results: DataFrame
    all_passed: bool


def _count_column_values(
    tables: Mapping[str, DataFrame], spec: ColumnTests
) -> DataFrame:
    """Count rows per column value, so all tests on the column share one shuffle."""
    counts = tables[spec.model].groupBy(spec.column).agg(count("*").alias("row_count"))
    if spec.parent:
        parent = tables[spec.parent].withColumn("in_parent", lit(True))
        counts = lookup(counts, parent, spec.column, "in_parent")
    return counts.withColumnRenamed(spec.column, "bad_value")


def _failure_condition(test: str) -> Column:
    value = col("bad_value")
    return {
        UNIQUE: value.isNotNull() & (col("row_count") > 1),
        NOT_NULL: value.isNull(),
        RELATIONSHIPS: value.isNotNull() & col("in_parent").isNull(),
    }[test]


def _test_target_columns(spec: ColumnTests) -> list[Column]:
    return [lit(spec.model).alias("model"), lit(spec.column).alias("column_name")]


def find_failing_values(
    tables: Mapping[str, DataFrame], test_specs: Sequence[ColumnTests] = DECLARED_TESTS
) -> DataFrame:
    """Return one row per test and duplicate, null or orphaned value, with its row count."""

    def find_column_failures(spec: ColumnTests) -> DataFrame:
        failed_test = coalesce(
            *(when(_failure_condition(test), test) for test in spec.tests)
        )
        return (
            _count_column_values(tables, spec)
            .select(
                failed_test.alias("test_name"),
                *_test_target_columns(spec),
                "bad_value",
                "row_count",
            )
            .dropna(subset="test_name")
        )

    return union_all(map(find_column_failures, test_specs))


def failure_counts(
    tables: Mapping[str, DataFrame], test_specs: Sequence[ColumnTests] = DECLARED_TESTS
) -> DataFrame:
    """Count failures per test. Uniqueness tests count duplicated values; the others count rows."""

    def build_failure_count(test: str) -> Column:
        weight = lit(1) if test == UNIQUE else col("row_count")
        return coalesce(F.sum(when(_failure_condition(test), weight)), lit(0)).alias(
            test
        )

    def count_column_failures(spec: ColumnTests) -> DataFrame:
        return (
            _count_column_values(tables, spec)
            .agg(*map(build_failure_count, spec.tests))
            .unpivot([], list(spec.tests), "test_name", "failures")
            .select("test_name", *_test_target_columns(spec), "failures")
        )

    return union_all(map(count_column_failures, test_specs)).withColumn(
        "passed", col("failures") == 0
    )


def run_tests(
    tables: Mapping[str, DataFrame],
    out_dir: str,
    test_specs: Sequence[ColumnTests] = DECLARED_TESTS,
) -> QualityReport:
    """Run all tests, write the results to `test_report` and report whether they all passed."""
    results = store(failure_counts(tables, test_specs), f"{out_dir}/test_report")
    failed_tests = results.filter(~col("passed")).collect()
    for row in failed_tests:
        log.warning("%s of %s.%s: %d failures", *row[:4])
    return QualityReport(results, all_passed=not failed_tests)
