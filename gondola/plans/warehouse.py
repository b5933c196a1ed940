"""The persisted warehouse: staging views over the sources, and a table for every other model."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from gondola.operators.joins import union_all
from gondola.plans.models import MODELS, ModelTables, model_table, with_upstream
from gondola.session import run_concurrently
from gondola.sources.raw import validate_source_schema
from gondola.sources.schemas import SOURCE_SCHEMAS
from gondola.sources.tables import Table

log = logging.getLogger(__name__)


class Warehouse(ModelTables):
    """The models materialized under `location`.

    Source tables are read from `data_dir`. It defaults to the warehouse location, where the
    extract loader writes them.
    """

    def __init__(self, spark: SparkSession, location: str, data_dir: str | None = None):
        super().__init__(spark, data_dir or location)
        self.location = location

    def stored(self, name: str) -> Table | None:
        """Return the model's table, or None for a view.

        An unbuilt table is never computed on the fly; reading it raises an error.
        """
        return None if MODELS[name].is_view else self.table(name)

    def table(self, name: str) -> Table:
        return model_table(self.spark, self.location, name)

    def build(
        self, models: Iterable[str] = MODELS, run_id: str | None = None
    ) -> list[str]:
        """Build the models and their upstream dependencies, and return their names.

        Each model reads from the materialized tables upstream of it. Every table records the run
        that wrote it, so calling again with the same `run_id` resumes an interrupted build. The
        models are also registered as temporary views for SQL.
        """
        required = with_upstream(models)
        if unknown := required - set(self):
            raise ValueError(f"unknown models: {', '.join(sorted(unknown))}")
        run_id = run_id or uuid.uuid4().hex
        log.info("building %s as run %s", self.location, run_id)
        self._plans.clear()
        run_concurrently(
            self.spark, self._check_source, sorted(required & SOURCE_SCHEMAS.keys())
        )

        futures: dict[str, Future] = {}

        def build_after_inputs(name: str) -> None:
            for upstream in MODELS[name].inputs:
                if upstream in MODELS:
                    futures[upstream].result()
            self._build_one(name, run_id)

        # MODELS is in topological order, so a model only waits on tasks submitted before it.
        names = [name for name in MODELS if name in required]
        with ThreadPoolExecutor(max_workers=len(MODELS)) as pool:
            for name in names:
                task = inheritable_thread_target(self.spark)(build_after_inputs)
                futures[name] = pool.submit(task, name)
        for future in futures.values():
            future.result()
        return names

    def row_counts(self, models: Iterable[str] = MODELS) -> DataFrame:
        """Read each model back and return its layer, materialization type and row count."""
        return union_all(
            self[name].agg(
                lit(name).alias("model"),
                lit(MODELS[name].layer).alias("layer"),
                lit("view" if MODELS[name].is_view else "table").alias("stored_as"),
                count("*").alias("row_count"),
            )
            for name in models
        )

    def _check_source(self, name: str) -> None:
        validate_source_schema(self.spark, self.data_dir, name)

    def _build_one(self, name: str, run_id: str) -> None:
        model = MODELS[name]
        if not model.is_view:
            table = self.table(name)
            if table.notes().get("run") != run_id:
                table.replace(model.compute(self), {"run": run_id})
                log.info("stored %s", name)
        self[name].createOrReplaceTempView(name)
