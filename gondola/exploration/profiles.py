"""Missing-value and numeric distribution profiling over full tables, without sampling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, get, lit

from gondola.functions.numbers import percent
from gondola.operators.distributions import Distributions, approx_quartiles
from gondola.operators.joins import union_all
from gondola.plans.models import DIMENSIONS, Tables

# The measures to profile, and the subset that is screened for outliers.
KEY_MEASURES = {
    "fact_sales": ("units_sold", "unit_price_actual", "revenue", "gross_margin"),
    "fact_stockouts": (
        "duration_days",
        "estimated_lost_units",
        "estimated_lost_revenue",
    ),
    "fact_inventory": ("days_of_supply", "units_on_hand", "units_in_backroom"),
    "fact_replenishment": (
        "lead_time_actual",
        "lead_time_variance",
        "replenishment_cost",
    ),
}
OUTLIER_MEASURES = {
    "fact_sales": ("units_sold",),
    "fact_stockouts": ("duration_days",),
    "fact_replenishment": ("lead_time_actual",),
}
STAR_SCHEMA = (*KEY_MEASURES, *DIMENSIONS)
HISTOGRAM_BINS = 50
DENSITY_POINTS = 200


def profile_missing_values(
    tables: Tables, table_names: Sequence[str] = STAR_SCHEMA
) -> DataFrame:
    """Return the null count and percentage of each column with nulls, in one scan per table."""

    def count_nulls(table_name: str) -> DataFrame:
        columns = tables[table_name].columns
        null_counts = [(count("*") - count(column)).alias(column) for column in columns]
        return (
            tables[table_name]
            .agg(
                lit(table_name).alias("table_name"),
                count("*").alias("total_rows"),
                *null_counts,
            )
            .unpivot(["table_name", "total_rows"], columns, "column_name", "null_count")
        )

    return (
        union_all(map(count_nulls, table_names))
        .filter(col("null_count") > 0)
        .select("table_name", "column_name", "total_rows", "null_count")
        .withColumn("null_pct", percent("null_count", "total_rows", 2))
    )


class NumericProfiler:
    """Profiles numeric columns of several tables together, reporting by table and column."""

    def __init__(
        self, tables: Tables, columns: Mapping[str, Sequence[str]] = KEY_MEASURES
    ):
        self._names = [
            (table, name) for table, names in columns.items() for name in names
        ]
        self._tables = [
            tables[table].select(*names) for table, names in columns.items()
        ]

    @cached_property
    def _exact(self) -> Distributions:
        return Distributions(self._tables)

    def _named(self, measure_stats: DataFrame) -> DataFrame:
        table_names, column_names = (
            lit(list(names)) for names in zip(*self._names, strict=True)
        )
        return measure_stats.select(
            get(table_names, "measure").alias("table_name"),
            get(column_names, "measure").alias("column_name"),
            *measure_stats.drop("measure").columns,
        )

    def profile(self) -> DataFrame:
        return self._named(self._exact.profile())

    def outliers(self) -> DataFrame:
        return self._named(self._exact.outliers())

    def histograms(self, bins: int = HISTOGRAM_BINS) -> DataFrame:
        return self._named(self._exact.histograms(bins))

    def densities(self, points: int = DENSITY_POINTS) -> DataFrame:
        return self._named(self._exact.densities(points))

    def approximate_quartiles(self) -> DataFrame:
        return self._named(approx_quartiles(self._tables))
