"""Signal, shortfall, margin and seasonality checks for a built warehouse."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct
from pyspark.sql.types import NumericType

from gondola.exploration import revenue, signals
from gondola.functions.numbers import as_double
from gondola.ml.demand import seasonal_errors
from gondola.operators.joins import aggregate_to_rows, union_all
from gondola.plans.models import Tables
from gondola.plans.warehouse import Warehouse
from gondola.session import run_concurrently
from gondola.sources.tables import store

CHECKS: dict[str, Callable[[Tables], DataFrame]] = {
    "feature_validation_report": signals.feature_effects,
    "shortfall_revalidation": signals.shortfalls_against_empty_shelves,
    "shortfall_cost_correlations": (
        lambda tables: signals.correlate_shortfalls_with_cost(
            tables[signals.SIGNALS_TABLE]
        )
    ),
    "shortfall_flag_counts": lambda tables: signals.count_shortfalls(
        tables["fact_replenishment"]
    ),
    "negative_margin_worst": (
        lambda tables: revenue.get_largest_losses(
            tables["fact_sales"], tables["dim_products"]
        )
    ),
    "negative_margin_summary": lambda tables: revenue.summarise_losses(
        tables["fact_sales"]
    ),
    "seasonal_naive_check": lambda tables: seasonal_errors(tables["fact_sales"]),
}


def run_checks(
    warehouse: Warehouse, out_dir: str, check_names: Iterable[str] = CHECKS
) -> DataFrame:
    """Overwrite each check's table under `out_dir` and return summary statistics of its measures.

    Only materialised tables are read. A missing table raises an error that includes its name.
    """

    def run_check(name: str) -> DataFrame:
        return _summarise_measures(
            name, store(CHECKS[name](warehouse), f"{out_dir}/{name}")
        )

    return union_all(run_concurrently(warehouse.spark, run_check, check_names))


def _summarise_measures(section: str, df: DataFrame) -> DataFrame:
    def summarise_column(name: str) -> Column:
        return struct(
            lit(section).alias("section"),
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count(name).alias("value_count"),
            as_double(F.min(name)).alias("min_value"),
            as_double(F.max(name)).alias("max_value"),
        )

    numeric_cols = (
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    )
    measure_cols = (name for name in numeric_cols if not name.endswith("_id"))
    return aggregate_to_rows(df, map(summarise_column, measure_cols))
