"""The nightly job: load, build, test, alert and digest, restartable after any stage."""

from __future__ import annotations

import json
import logging
import time
import uuid
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gondola.alerts.digest import write_digest
from gondola.alerts.log import AlertLog, count_alerts, raise_alerts
from gondola.plans.warehouse import Warehouse
from gondola.sources.extracts import load_extracts
from gondola.sources.files import HadoopFileSystem
from gondola.warehouse.quality import run_tests

log = logging.getLogger(__name__)


class NightlyRun:
    """A nightly run, identified by its timestamp. Each stage reads earlier stages' persisted output.

    Tables are written to `warehouse_dir`. Alert logs and digests are written to `report_dir`, with
    the test report and each stage's result under `runs/<run_id>`.
    """

    def __init__(
        self,
        spark: SparkSession,
        extract_dir: str,
        warehouse_dir: str,
        report_dir: str,
        stamp: datetime,
    ):
        self.spark = spark
        self.extract_dir = extract_dir
        self.warehouse = Warehouse(spark, warehouse_dir)
        self.stamp = stamp
        self.run_id = f"{stamp:%Y%m%d_%H%M%S}"
        self.run_dir = f"{report_dir}/runs/{self.run_id}"
        self.log_dir = f"{report_dir}/alert_logs"
        self.digest_dir = f"{report_dir}/digests"
        self._files = HadoopFileSystem(spark, report_dir)

    def run(self) -> DataFrame:
        """Run any unfinished stages and return the counts of logged alerts."""
        for stage in (self.load, self.build, self.test, self.alert, self.digest):
            self._once(stage)
        return count_alerts(AlertLog(self.spark, self.log_dir).read(self.stamp))

    def load(self) -> dict:
        report = load_extracts(self.spark, self.extract_dir, self.warehouse.location)
        return {"rows": {row.table_name: row.rows_loaded for row in report.collect()}}

    def build(self) -> dict:
        return {"models": self.warehouse.build(run_id=self.run_id)}

    def test(self) -> dict:
        """Run data quality tests. Failures are recorded but non-blocking, as stores still need alerts."""
        return {"all_passed": run_tests(self.warehouse, self.run_dir).all_passed}

    def alert(self) -> dict:
        alerts = raise_alerts(self.spark, self.warehouse, self.log_dir, self.stamp)
        return {"alerts": alerts.count()}

    def digest(self) -> dict:
        digest = write_digest(self.spark, self.log_dir, self.digest_dir, self.stamp)
        return {"subject": digest.subject}

    def _once(self, stage: Callable[[], dict]) -> None:
        name = stage.__name__
        if self._files.exists(f"{self.run_dir}/{name}.json"):
            log.info("stage %s was finished before", name)
            return
        start_time = time.monotonic()
        try:
            result = stage()
        except Exception as error:
            self._record(
                f"{name}-failed-{uuid.uuid4().hex}", status="failed", error=str(error)
            )
            raise
        self._record(
            name, status="finished", seconds=time.monotonic() - start_time, **result
        )

    def _record(self, name: str, **result) -> None:
        log.info("stage %s: %s", name, result)
        self._files.create_text(f"{self.run_dir}/{name}.json", json.dumps(result))
