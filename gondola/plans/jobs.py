"""Build the warehouse from the source tables in `data_dir`."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from gondola.plans.models import MODELS
from gondola.plans.warehouse import Warehouse
from gondola.session import resolve_output_dir


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models: Iterable[str] = MODELS,
    run_id: str | None = None,
) -> DataFrame:
    """Build `models` (all by default) and their upstream dependencies, and return their row counts.

    Pass the `run_id` of an interrupted build to resume it.
    """
    warehouse = Warehouse(spark, resolve_output_dir(spark, out_dir), data_dir)
    return warehouse.row_counts(warehouse.build(models, run_id))
