"""The exploratory data analysis report, written as one table per section for charting tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gondola.exploration import revenue, signals
from gondola.exploration.profiles import (
    OUTLIER_MEASURES,
    NumericProfiler,
    profile_missing_values,
)
from gondola.plans.models import Tables
from gondola.session import run_concurrently, small_frame
from gondola.sources.tables import store

CHAPTERS = {
    "missing_value_audit": 1,
    "numeric_profile": 2,
    "numeric_histograms": 2,
    "numeric_density": 2,
    "iqr_outliers": 3,
    "lead_time_stockout_correlation": 4,
    "revenue_by_traffic_tier": 4,
    "monthly_revenue_trend": 5,
    "revenue_by_weekday": 5,
}


def build_report_sections(tables: Tables) -> dict[str, DataFrame]:
    profiler = NumericProfiler(tables)
    sales = tables["fact_sales"]
    outlier_columns = [name for names in OUTLIER_MEASURES.values() for name in names]
    return {
        "missing_value_audit": profile_missing_values(tables),
        "numeric_profile": profiler.profile(),
        "numeric_histograms": profiler.histograms(),
        "numeric_density": profiler.densities(),
        "iqr_outliers": profiler.outliers().filter(
            col("column_name").isin(outlier_columns)
        ),
        "lead_time_stockout_correlation": signals.correlate_delays_with_stockouts(
            tables["fact_replenishment"], tables["fact_stockouts"]
        ),
        "revenue_by_traffic_tier": revenue.aggregate_by_traffic_tier(
            sales, tables["dim_stores"]
        ),
        "monthly_revenue_trend": revenue.aggregate_by_month(sales),
        "revenue_by_weekday": revenue.aggregate_by_weekday(sales),
    }


def write_report(spark: SparkSession, tables: Tables, out_dir: str) -> DataFrame:
    """Overwrite every section under `out_dir` and return each section's chapter and row count."""
    sections = build_report_sections(tables)

    def write_section(name: str) -> tuple[str, int, int]:
        return name, CHAPTERS[name], store(sections[name], f"{out_dir}/{name}").count()

    summary_rows = run_concurrently(spark, write_section, sections)
    return small_frame(
        spark, summary_rows, "section string, chapter int, row_count bigint"
    )
