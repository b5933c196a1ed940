"""Alert log storage: one sorted CSV output per run timestamp, published atomically."""

from __future__ import annotations

import logging
import re
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count_distinct,
    lit,
    map_from_arrays,
)

from gondola.alerts.rules import SEVERITIES, TIERS, build_all_alerts
from gondola.operators.ordering import nulls_last
from gondola.plans.models import Tables
from gondola.sources.extracts import csv_reader, write_csv
from gondola.sources.files import HadoopFileSystem
from gondola.sources.schemas import SERIES_KEYS

log = logging.getLogger(__name__)

ALERT_SCHEMA = (
    "alert_type string, severity string, store_id bigint, sku_id bigint, "
    "category string, message string, run_date string"
)
TIMESTAMP_FORMAT = "%Y-%m-%d %H:%M:%S"
LOG_NAME_FORMAT = "alerts_%Y%m%d_%H%M%S.csv"
LOG_NAME_PATTERN = re.compile(r"alerts_\d{8}_\d{6}\.csv")
CRITICAL_PREVIEW_LIMIT = 5


class AlertLog:
    """A directory of per-run logs. Each log is an immutable record of the alerts raised."""

    def __init__(self, spark: SparkSession, log_dir: str):
        self.spark = spark
        self.folder = log_dir.rstrip("/")
        self._files = HadoopFileSystem(spark, log_dir)

    def path(self, run_ts: datetime) -> str:
        return f"{self.folder}/{run_ts.strftime(LOG_NAME_FORMAT)}"

    def is_complete(self, run_ts: datetime) -> bool:
        return self._files.exists(f"{self.path(run_ts)}/_SUCCESS")

    def newest_run(self) -> datetime:
        """Return the timestamp of the latest run with a complete log."""
        for name in reversed(self._files.names(self.folder)):
            if LOG_NAME_PATTERN.fullmatch(name):
                run_ts = datetime.strptime(name, LOG_NAME_FORMAT)
                if self.is_complete(run_ts):
                    return run_ts
        raise FileNotFoundError(f"there is no complete alert log in {self.folder}")

    def read(self, run_ts: datetime) -> DataFrame:
        return csv_reader(self.spark, ALERT_SCHEMA).csv(self.path(run_ts))

    def write(self, alerts: DataFrame, run_ts: datetime) -> None:
        """Write a new run's alerts as CSV, most severe first. Part file names follow row order."""
        run_alerts = alerts.withColumn(
            "run_date", lit(run_ts.strftime(TIMESTAMP_FORMAT))
        )
        staging_dir = self._files.draft_beside(self.path(run_ts))
        write_csv(
            run_alerts.orderBy(severity_rank(), *nulls_last(*SERIES_KEYS), "message"),
            staging_dir,
        )
        if not self._files.exists(f"{staging_dir}/_SUCCESS"):
            self._files.create_text(f"{staging_dir}/_SUCCESS", "")
        self._files.publish(staging_dir, self.path(run_ts))


def severity_rank() -> Column:
    return array_position(lit(list(SEVERITIES)), col("severity"))


def count_alerts(alerts: DataFrame) -> DataFrame:
    """Count alerts and affected stores per alert type and severity."""
    tier = map_from_arrays(lit(list(TIERS)), lit(list(TIERS.values())))[
        col("alert_type")
    ]
    return alerts.groupBy("alert_type", "severity", tier.alias("tier")).agg(
        F.count("*").alias("alert_count"),
        count_distinct("store_id").alias("store_count"),
    )


def get_top_critical_alerts(alerts: DataFrame, limit: int) -> DataFrame:
    """Return the first `limit` critical alerts in log order."""
    return (
        alerts.filter(col("severity") == "critical")
        .orderBy(*nulls_last(*SERIES_KEYS))
        .limit(limit)
    )


def raise_alerts(
    spark: SparkSession, tables: Tables, log_dir: str, run_ts: datetime
) -> DataFrame:
    """Apply all rules and write the run's log unless it is complete. Return the logged alerts."""
    alert_log = AlertLog(spark, log_dir)
    if alert_log.is_complete(run_ts):
        log.warning("this run is logged already; keeping %s", alert_log.path(run_ts))
    else:
        alert_log.write(build_all_alerts(spark, tables), run_ts)
    alerts = alert_log.read(run_ts)
    counts = alerts.groupingSets(
        [["severity"], ["alert_type"]], "severity", "alert_type"
    ).count()
    for severity, alert_type, count in sorted(
        counts.collect(), key=lambda row: -row["count"]
    ):
        log.info("%s: %d alerts", severity or alert_type, count)
    for alert in get_top_critical_alerts(alerts, CRITICAL_PREVIEW_LIMIT).collect():
        log.info("[CRITICAL] %s", alert.message)
    return alerts
